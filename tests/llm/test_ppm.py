"""Scores against a plain model that keeps every context in a dictionary."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.llm import ppm


def plain_stream(text):
    return b" ".join((text or "").encode().lower().split()) + b"\n"


def plain_score(learning, text):
    seen = defaultdict(Counter)
    for t in learning:
        s = b"\n" * ppm.ORDER + plain_stream(t)
        for i in range(ppm.ORDER, len(s)):
            for k in range(ppm.ORDER + 1):
                seen[s[i - k:i]][s[i]] += 1
    total, s = 0.0, b"\n" * ppm.ORDER + plain_stream(text)
    for i in range(ppm.ORDER, len(s)):
        excluded = set()
        for k in range(ppm.ORDER, -1, -1):
            counts = {c: n for c, n in seen[s[i - k:i]].items() if c not in excluded}
            weight = sum(counts.values()) + len(counts)
            if s[i] in counts:
                total += math.log10(counts[s[i]] / weight)
                break
            if counts:
                total += math.log10(len(counts) / weight)
            excluded |= set(counts)
        else:
            total -= math.log10(256 - len(excluded))
    return total


def plain_base(learning, text):
    tokens = lambda t: plain_stream(t).split() + [None]
    c = Counter(w for t in learning for w in tokens(t))
    n = sum(c.values())
    return sum(math.log10((c[w] + 0.5) / (n + 0.5 * (len(c) + 1))) for w in tokens(text)), sum(c[w] > 0 for w in tokens(text)), n


@pytest.mark.parametrize("piece", [60, 1 << 20])
def test_scores_equal_plain_model(spark, piece):
    rng = random.Random(2)
    texts = [None, "", " \n", "The the THE", "é ñandú", "unseen zebra?"]
    texts += [" ".join(rng.choice(["the", "then", "a", "other", "Ötter"]) for _ in range(rng.randint(1, 25))) for _ in range(14)]
    rows = [(i, t, i % 3 != 2, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learns boolean, score int").repartition(3)
    learning = [t for _, t, l, _ in rows if l]
    got = {r.doc_id: r for r in ppm.score_texts(docs, F.col("learns"), piece_bytes=piece).collect()}
    assert len(got) == len(rows)
    for i, t, l, _ in rows:
        base, known, n = plain_base(learning, t)
        assert (got[i].learnt, got[i].n_known, got[i].train_tokens) == (l, known, n)
        assert got[i].base_score == pytest.approx(base)
        assert got[i].score == pytest.approx(plain_score(learning, t))


def test_empty_and_untaught(spark):
    docs = spark.createDataFrame([(None, "abc"), (None, None)], "doc_id long, text string")
    got = [r.score for r in ppm.score_texts(docs, F.lit(False)).collect()]
    assert sorted(got) == pytest.approx([-4 * math.log10(256), -math.log10(256)])
    assert ppm.score_texts(docs.limit(0), F.lit(True)).count() == 0
