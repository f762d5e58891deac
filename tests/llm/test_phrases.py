"""Fingerprints survive shifts and partial edits; the next text follows the order of keys."""

import hashlib
import random

import pyarrow as pa

from marketlens.llm import phrases
from marketlens.llm.text import pieces


def prints(texts, limit=1 << 20):
    return [x for _, _, d, o in pieces(pa.array(texts), limit) for x in phrases.text_fingerprints(d, o)]


def prose(rng, n):
    return "".join(rng.choice("abcdefghij klmnop") for _ in range(n))


def test_shared_substrings_share_phrases():
    rng = random.Random(1)
    for n in (400, 3000, 20_000):
        text = prose(rng, n)
        shifted, half, other = "xyz" + text, text[:n // 2] + prose(rng, n - n // 2), prose(rng, n)
        a, b, c, d = prints([text, shifted, half, other])
        assert phrases.likeness(a, a) == 1
        assert phrases.likeness(a, b) > 0.7
        assert 0.05 < phrases.likeness(a, c) < 0.75
        assert phrases.likeness(a, d) < 0.1


def test_a_text_alone_equals_a_text_among_others():
    rng = random.Random(2)
    texts = ["", "a", "aa", "ab", "aaaa" * 99, None, "é"] + [prose(rng, rng.randint(1, 300)) for _ in range(60)]
    assert prints(texts) == [prints([t])[0] for t in texts] == prints(texts, 100)


def test_next_text_and_edits(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.randint(0, 90)), "x") for i in rng.sample(range(1000), 60)] + [(1001, None, "y"), (1002, "ñandú é", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(5)
    got = {r.doc_id: r for r in phrases.compare_with_next(docs).collect()}
    ordered = sorted(rows, key=lambda r: -r[0])
    assert len(got) == len(rows)
    for (i, t, _), (_, after, _) in zip(ordered, ordered[1:] + ordered[:1]):
        t, after = t or "", after or ""
        k = len(t) // 3
        assert got[i].n_chars == len(t)
        assert got[i].edited_sha256 == hashlib.sha256((t[:len(t) - k] + after[:k]).encode()).hexdigest()
        assert got[i].near_next == phrases.likeness(*prints([t, after]))
    assert phrases.compare_with_next(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "a"), (None, "b"), (1, "c"), (1, "c")], "doc_id long, text string")
    assert phrases.compare_with_next(odd).count() == 4
