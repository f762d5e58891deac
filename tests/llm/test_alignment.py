"""Overlaps, groups and corpus-wide counts equal those of a plain comparison of all tokens."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from marketlens.llm import alignment
from marketlens.llm.bpe import byte_letters


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(ids, raw):
    out, at = [], 0
    for i, b in zip(ids, raw):
        out.append((i, at, at + len(b)))
        at += len(b)
    return out


def plain(texts):
    a_file, b_file = files()
    one, two = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    one.encode_special_tokens = True
    byte_of = {c: b for b, c in enumerate(byte_letters())}
    links, rows = [], []
    for text in texts:
        whole = b" " + (text or "").encode()
        a_ids = one.encode(whole.decode(), add_special_tokens=False).ids if text else []
        b_ids = two.encode(text) if text else []
        a_raw = [bytes(byte_of[c] for c in one.id_to_token(i)) for i in a_ids]
        b_raw = [bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode()
                 for i in b_ids for p in [two.id_to_piece(i)]]
        if b"".join(a_raw) != whole or b"".join(b_raw) != whole:
            a_ids = b_ids = []
        a, b = spans(a_ids, a_raw), spans(b_ids, b_raw)
        ends = sorted({x[2] for x in a} & {x[2] for x in b})
        groups, begin = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, e in side if begin <= s and e <= end) for side in (a, b)))
            begin = end
        links.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
        rows.append([len(a), len(b), len(groups), len(links[-1]), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""])
    counts = Counter(pair for found in links for pair in set(found))
    highest = Counter()
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    return [(*r[:4], sum(counts[p] == highest[p[0]] for p in found), sum(counts[p] for p in found), r[4])
            for r, found in zip(rows, links)]


def test_equals_a_plain_comparison(spark, monkeypatch):
    rng = random.Random(3)
    parts = ["the ", "The", "  ", "\n", "\t", "naïve", "漢字", "😀", "don't ", "<|endoftext|>", "<s>", "1234", "▁", "é", "=="]
    texts = [None, "", " ", "x", "a" * 2000, " " * 500] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, "z", 7) for i, t in enumerate(texts)], "doc_id long, text string, batch string, slot int")
    got = alignment.align(docs.repartition(6), *files()).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == plain(texts)


def test_empty_table(spark):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files()).count() == 0


def test_packed_numbers_return():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**21, 2**28 + 5, 2**31])
    data, ends = alignment.pack(values)
    back, again = alignment.unpack(data)
    assert back.tolist() == values.tolist() and again.tolist() == ends.tolist()
