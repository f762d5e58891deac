"""Phrase counts, scores and ranks equal those of a plain count over all n-grams."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import collocations


def plain(rows, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i:i + size])] += 1
    found = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    out = []
    for lang in totals:
        kept = []
        for (of, words), a in found.items():
            if of != lang or any(
                    other == lang and len(longer) > len(words) and f >= a
                    and any(longer[i:i + len(words)] == words for i in range(len(longer)))
                    for (other, longer), f in found.items()):
                continue
            cuts = [(1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
        for rank, (s, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -s))
    return sorted(out)


def odd_rows():
    rng = np.random.default_rng(5)
    vocabulary = ["the", "The", "of", "naïve", "漢字", "new", "york", "city", "a", " x", "b\x1fc"]
    gaps = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "! "]
    rows = [("en", None), (None, None), ("en", ""), ("fr", " \n.,"), ("en", "alone"), ("fr", "a a a a a a a a")]
    for i in range(300):
        words = rng.choice(vocabulary, int(rng.integers(1, 40)))
        rows.append((["en", "fr", None][i % 3], "".join(w + gaps[rng.integers(len(gaps))] for w in words) + "new york city"))
    return rows + [("en", "one long text of new york city words " * 3000)] + rows[-3:]


@pytest.mark.parametrize("least, top", [(2, 10_000), (15, 25)])
def test_equals_a_plain_count(spark, least, top):
    rows = odd_rows()
    docs = spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows], "lang string, text string, phrase string, n int")
    got = collocations.collocations(docs.repartition(5), least, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, least, top)


def test_products_beyond_64_bits_stay_exact(spark):
    a, n, left, right = 10**12 + 7, 10**16 + 3, 10**12 + 9, 10**13 + 1
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long")
    assert row.select(collocations._score(*map(F.col, ("a", "n", "l", "r")))).first()[0] == 1000 * a * n // (left * right)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations.collocations(docs).count() == 0
