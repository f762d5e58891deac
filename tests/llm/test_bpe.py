"""Ids and decoded texts equal those of the tokenizers library."""

import os
import random
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    rng = random.Random(4)
    alphabet = list("abcdefgh  THE'sΣςİßéñüÉ1²½٣_-!?\n\t  \x1c\x85é漢字かな😀") + ["the ", "'ll", "don't", "ing ", "<|endoftext|>", "<|"]
    return [None, "", "Hello World's BEST!!", "a" * 3000, "=-" * 2000, "ΟΔΟΣ ΟΔΟΣ"] + \
        [("inter" * 30)[:n] for n in range(98, 104)] + \
        ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 60))) for _ in range(400)]


def test_round_trip_equals_the_library(spark, path):
    library = Tokenizer.from_file(path)
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = bpe.decode(bpe.encode(docs, path), path).collect()
    assert len(got) == len(texts)
    for r in got:
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert list(array("I", r.tokens)) == want, texts[r.doc_id]
        assert r.decoded == library.decode(want, skip_special_tokens=False)
    assert bpe.encode(docs.where(F.lit(False)), path).count() == 0


def test_lexicon_holds_exactly_its_words(tmp_path):
    words = sorted({b"walk", b"walks", b"talk", b"talks", b"stalks", b"a", b"at"})
    outputs = [[i, i + 1][:1 + i % 2] for i in range(len(words))]
    (tmp_path / "x").write_bytes(bpe.compile_lexicon(words, outputs))
    lexicon = bpe.Lexicon(str(tmp_path / "x"))
    assert [lexicon.find(w) for w in words] == outputs
    assert [lexicon.find(w) for w in (b"", b"wal", b"walkss", b"stalk", b"b")] == [None] * 5
    assert len(lexicon.final) < sum(map(len, words)) / 2  # endings are shared
