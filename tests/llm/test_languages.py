"""Languages are recognised on texts not learnt from; vectors equal those of a plain bundle."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import languages
from marketlens.llm.tables import fold_of, read_table


def plain(text):
    """Bundle of one text, letter by letter."""
    words = "".join(c.lower()[0] if c.isalpha() else " " for c in text).split()
    total = np.zeros(languages.DIMENSIONS)
    joined = [0, *(x for w in words for x in [*map(ord, w), 0])]
    for a, b, c in zip(joined, joined[1:], joined[2:]):
        if b:
            total += np.prod([np.roll(languages._letter_vector(x), k) for k, x in enumerate((a, b, c))], axis=0)
    return total / max(np.linalg.norm(total), 1e-9)


def test_bundles_equal_plain_ones():
    texts = ["", "a", "Hello, World 12 ok", "ÀÉ ß", "漢字 かな", "😀 x😀y", "  ..", "İstanbul " * 400]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0] + [len(t.encode()) for t in texts])
    assert np.allclose(languages.bundles(data, offsets), [plain(t) for t in texts], atol=1e-4)


def test_many_letters_in_one_text():
    text = "".join(chr(c) for c in random.Random(1).choices(range(0x4E00, 0x9FFF), k=30_000))
    data = np.frombuffer(text.encode(), np.uint8)
    assert np.allclose(languages.bundles(data, np.array([0, len(data)])), [plain(text)], atol=1e-4)


@pytest.mark.parametrize("snapshot", ["sf001"])
def test_held_out_accuracy(spark, request, snapshot):
    docs = read_table(spark, request.getfixturevalue(snapshot), "documents")
    held = fold_of(F.col("doc_id"), 3) == 1
    found = languages.with_language(docs.where(held), languages.fit(docs.where(~held)))
    right = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.98


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "", None),
            (5, "123 !?", "de"), (6, "the dog", None), (6, "the dog", None), (7, "und die " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("bundle", F.lit(1))
    got = languages.with_language(docs, languages.fit(docs), keep=["doc_id", "bundle"]).collect()
    assert {(r.doc_id, r.lang_pred) for r in got} == {(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (7, "de")}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and (r.score == 0) == (r.lang_pred == "und") for r in got)
    nothing = languages.fit(docs.where(F.lit(False)))
    assert {r.lang_pred for r in languages.with_language(docs, nothing).collect()} == {"und"}
    assert languages.with_language(docs.where(F.lit(False)), languages.fit(docs)).count() == 0
