"""Jobs over a folder of corpus tables: each reads whole tables and returns its operator's result per row."""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import alignment, bpe, collocations, contamination, languages, phrases, ppm, pseudonyms, secrets, simhash, toxicity, url_templates, warc
from .tables import fold_of, read_table


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document: four-word shingles, at most four differing bits."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model learnt from four of five folds; fold 1 is held out."""
    docs = read_table(spark, folder, "documents")
    return ppm.score_texts(docs, fold_of(F.col("doc_id")) != 1) \
        .select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited copy and with the next document."""
    return phrases.compare_with_next(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; fold 0 is held out of all learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.fit(docs, labels.where(fold_of(F.col("doc_id")) != 0))
    scored = toxicity.with_score(docs, model, keep=["doc_id", "lang"])
    return scored.select("doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         model.rejected(F.col("score"), F.col("lang")).alias("rejected"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of every document and the text they decode to, as digests. TOKENIZER_DIR names the tokenizers' folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), path, keep=["doc_id"]), path)
    return decoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL, by ``URL_RULES`` or else by its path template."""
    return url_templates.judge(read_table(spark, folder, "pages"), URL_RULES)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, read them back and describe each capture."""
    pages, archives = read_table(spark, folder, "pages"), warc.archive_folder(spark)
    warc.write(warc.captures(pages, "page_id", "url", "html"), archives)
    response, about = F.col("response"), F.col("metadata.fields")
    digest = F.when(response["type"] == "revisit", response["payload_digest"]).otherwise(warc.base32_sha1(response["payload"]))
    return warc.assemble(warc.read(spark, archives)).select(
        about["id"].cast("long").alias("page_id"), response["fields"]["content-length"].cast("long").alias("payload_bytes"),
        digest.alias("payload_digest"), response["type"].alias("record_type"), about["refers-to"].cast("long").alias("refers_to"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, exactly or nearly: one row for each document and item."""
    found = contamination.with_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", F.inline("items")).withColumnRenamed("item", "item_id")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by pseudonyms.

    PSEUDONYM_KEY holds the secret key; without it each run draws a key of its own, which is then lost.
    """
    key = os.environ.get("PSEUDONYM_KEY") or token_hex(32)
    return pseudonyms.pseudonymise(read_table(spark, folder, "documents"), key, keep=["doc_id"])


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret in the documents that the forest keeps, with what it was assigned to and its probability."""
    docs = read_table(spark, folder, "documents")
    return secrets.fit(docs).secrets(secrets.findings(docs)).withColumnRenamed("id", "doc_id")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language, of phrases that occur 100 times or more."""
    return collocations.collocations(read_table(spark, folder, "documents"), least=100, top=2000)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; fold 1 of 3 is held out of all learning."""
    docs = read_table(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    return languages.with_language(docs, languages.fit(docs.where(~held_out)), keep=["doc_id"]) \
        .select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two public tokenizers cut every document. TOKENIZER_DIR names the tokenizers' folder."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align(read_table(spark, folder, "documents"), *files)
