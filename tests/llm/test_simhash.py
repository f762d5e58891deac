"""Fingerprints against a plain computation; classes against all pairs."""

import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from marketlens.llm import simhash
from marketlens.llm.text import pieces


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(prints, distance):
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= distance:
                root[find(b)] = find(a)
    return {p: find(p) for p in prints}


def test_fingerprints_equal_plain_computation():
    rng = random.Random(3)
    texts = [None, "", " \t", "One", "one two\nTHREE", "é É two three four five", "x " * 70_000]
    texts += [" ".join(rng.choice(["a", "Bc", "def", "ñ", "longer-word-than-thirty-two-bytes-in-all"])
                       for _ in range(rng.randint(1, 60))) for _ in range(80)]
    got = []
    for _, _, data, offsets in pieces(pa.array(texts), 700):
        got += simhash.text_fingerprints(data, offsets).view(np.uint64).tolist()
    assert got == [plain_fingerprint(t) for t in texts]


def test_classes_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)  # large buckets are dealt out as blocks
    rng = random.Random(5)
    prints = set()
    for _ in range(40):
        p = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            prints.add(p)
            for _ in range(rng.randint(1, 6)):
                p ^= 1 << rng.randrange(64)
    crowd = rng.getrandbits(64)
    prints |= {crowd ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(80)}
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    df = spark.createDataFrame([(signed(p),) for p in prints], "fp long")
    got = {r.fp: r.root for r in simhash.fingerprint_classes(df).collect()}
    want = classes(sorted(prints), 4)
    members = {}
    for p, r in want.items():
        members.setdefault(r, set()).add(signed(p))
    for group in members.values():
        assert {got.get(p, p) for p in group} == {min(group)}


def test_odd_rows(spark):
    rows = [(5, "a b c d e", 1), (3, "A b  c d e", 2), (3, "a b c d e", 2), (None, None, 3), (9, "", 4), (None, "zz yy xx ww", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int").withColumn("fp", F.lit("x"))
    got = {(r.doc_id, r.fingerprint != 0, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(5, True, 3), (3, True, 3), (None, False, 9), (9, False, 9), (None, True, None)}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
