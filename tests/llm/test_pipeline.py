"""Secrets are told from harmless tokens; the stages together clean a small corpus. Keys and insults are made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import secrets, simhash

rng = random.Random(8)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n):
    return " ".join("".join(rng.choice(["ta", "ro", "mi", "ken", "su"]) for _ in range(rng.randint(1, 5))) for _ in range(n))


def secret(i):
    return hashlib.sha1(str(i).encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    rows = []
    for i in range(300):
        text = prose(60)
        if i % 3 == 0:
            text += f' {["token", "api_key", "Password"][i % 9 // 3]} = "{secret(i)}" ' + prose(5)
        if i % 4 == 0:
            text += " " + "takenrosumi" * 3 + " 12345678901234567890123 " + prose(5)
        rows.append((i, text, "xx", f"src{i % 4}", len(text)))
    return spark.createDataFrame(rows, COLUMNS)


def test_secrets(spark, docs):
    model = secrets.fit(docs)
    got = {(r.id, r.token) for r in model.secrets(secrets.findings(docs)).collect()}
    assert got == {(i, secret(i)) for i in range(0, 300, 3)}
    odd = spark.createDataFrame([(None, f"token={secret(1)}", None, None, 0), (None, None, None, None, 0), (3, "", "x", "y", 1),
                                 (4, f'secret: "{secret(2)}" {secret(2)}', "x", "y", 1)], COLUMNS)
    masked = {(r.doc_id, r.text) for r in secrets.mask_secrets(odd, model).collect()}
    assert masked == {(None, "token=[SECRET]"), (None, None), (3, ""), (4, 'secret: "[SECRET]" [SECRET]')}
    assert secrets.fit(docs.limit(0)).secrets(secrets.findings(docs)).count() == 0


def test_one_of_each_group_stays(spark, docs):
    copies = docs.where("doc_id < 20").withColumn("doc_id", F.col("doc_id") + 1000)
    nulls = docs.where("doc_id < 5").withColumn("doc_id", F.lit(None).cast("long"))
    kept = simhash.keep_one(docs.union(copies).union(nulls).union(docs.where("doc_id = 7")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(300))


def test_pipeline(spark, docs, scratch):
    item = prose(40)
    rows = [(500, prose(30) + " " + item + " " + prose(9), "xx", "s", 1), (501, prose(30) + " grubnik " + prose(9), "xx", "s", 1)]
    toxic = [(600 + i, prose(40) + " grubnik", "xx", "s", 1) for i in range(80)]
    docs.union(spark.createDataFrame(rows + toxic, COLUMNS)).write.parquet(scratch + "/in/documents.parquet")
    spark.createDataFrame([(i, int(i >= 600)) for i in [*range(0, 300), *range(600, 680)]], "doc_id long, toxic int") \
        .write.parquet(scratch + "/in/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(scratch + "/in/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch + "/in").collect()}
    assert len(set(range(300)) - set(got)) <= 6
    assert not set(got) - set(range(300))
    assert all(r.n_tokens * 4 == len(r.tokens) for r in got.values())
