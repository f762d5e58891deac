"""Secrets in texts: assigned values and long tokens, told from harmless ones by a random forest.

Whatever is assigned to a name such as ``token`` or ``password`` is a candidate,
at any length and with any characters. So is every other long unbroken token:
keys, but also long words, numbers, paths and identifiers. The forest removes the false positives. It looks
at the candidate's length and kinds of characters, how usual its character
transitions are, how much of it a dictionary covers, the path or source of the
text, and the words beside the candidate. All steps are DataFrame expressions.

Its dictionary and transition table are counted over all texts; the forest
learns from a bounded number of findings. Labelled ones may be given. Without any, clear cases serve
as labels: mixed tokens assigned to a name such as ``token`` or ``password``
against tokens made of letters or digits alone. Each is also learnt from in a
shortened form, so that a short password is not harmless for its length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import saved, unused_name

LEAST_LENGTH = 20
SAMPLE_FINDINGS = 20_000
DICTIONARY_WORDS = 1000
TREES, DEPTH = 15, 5
MASK = "[SECRET]"

_ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789"
_TOKEN = f"[A-Za-z0-9+/_-]{{{LEAST_LENGTH},}}+={{0,2}}"
_NAMES = "(?i)(token|secret|passw|passphrase|passcode|pwd|api[_-]?key|access[_-]?key|private[_-]?key|auth(?!or)|credential)"
_NAMED = rf"""(?i:{_NAMES[4:]})[A-Za-z0-9_-]*+["']?\s*+(?:=>|:=|[=:])\s*+"""
_ASSIGNED = rf"(?:(?<![A-Za-z0-9_-])[A-Za-z0-9_-]*?)?{_NAMED}"
# Up to the first quote on the line that has no backslash, or an even number of them, before it.
_QUOTED = "|".join(rf"{q}[^\n]*?(?<!\\)(?:\\\\)*+{q}" for q in "\"'")
_VALUE = rf"""(?:{_QUOTED}|["']?[^\s"']*[^\s"',;.)\]}}])"""
_LONG = rf"""(?<![A-Za-z0-9+/_-])(?:[A-Za-z_]{{2,}}+["']?\s*+[=:]\s*+["']?)?{_TOKEN}"""
_CANDIDATE = f"{_ASSIGNED}{_VALUE}|{_LONG}"
_FEATURES = ["length", "digits", "upper", "changes", "hex", "usual", "covered", "assigned", "named", "sample_path"]


def findings(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """``id``, ``path``, ``name`` (what the token is assigned to, or empty) and ``token`` of every candidate."""
    every = lambda pattern: F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
    # Names with all that stands before them take long to look for, and few texts assign to one.
    candidates = F.when(F.col(text).rlike(_NAMED), every(_CANDIDATE)).otherwise(every(_LONG))
    found = docs.select(F.col(key).alias("id"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
                        F.explode(candidates).alias("found"))
    value = F.regexp_replace("found", f"^{_ASSIGNED}", "")
    assigned = value != F.col("found")
    return found.select(
        "id", "path", F.when(assigned, F.regexp_extract("found", "^[A-Za-z0-9_-]+", 0)).otherwise(
            F.regexp_extract("found", r"^([A-Za-z_]{2,})[\"']?\s*[=:]", 1)).alias("name"),
        F.when(assigned, F.regexp_replace(value, "^[\"']|[\"']$", "")).otherwise(
            F.regexp_extract("found", f"({_TOKEN})$", 1)).alias("token")).where("token != ''")


def clear_cases(found: DataFrame) -> DataFrame:
    """Findings whose ``label`` is beyond doubt: 1 for a secret, 0 for none."""
    mixed = F.col("token").rlike("[0-9]") & F.col("token").rlike("[A-Za-z]")
    varied = mixed | F.col("token").rlike("[a-z][A-Z]")
    label = F.when(varied & F.col("name").rlike(_NAMES), 1.0).when(~mixed, 0.0)
    short = F.substr("token", F.lit(1), (F.pmod(F.xxhash64("token"), F.lit(13)) + 8).cast("int"))
    whole = found.withColumn("label", label).where("label is not null")
    cut = whole.withColumn("token", short).where((F.length("token") < LEAST_LENGTH) & (label == F.col("label")))
    return whole.union(cut)


@dataclass
class SecretModel:
    """The forest with the tables that its features need; ``forest`` is None if all labels were alike."""

    forest: RandomForestClassificationModel | None
    dictionary: list[str]
    transitions: list[float]
    constant: float = 0.0

    def features(self, found: DataFrame) -> DataFrame:
        token, lower = F.col("token"), F.lower("token")
        size = F.length("token")
        share = lambda pattern: F.length(F.regexp_replace(token, pattern, "")) / size
        place = lambda at: F.call_function("instr", F.lit(_ALPHABET), F.substr(lower, at, F.lit(1)))
        table = F.lit(self.transitions)
        usual = F.aggregate(F.sequence(F.lit(1), size - 1), F.lit(0.0), lambda total, i: total + F.element_at(
            table, place(i) * (len(_ALPHABET) + 1) + place(i + 1) + 1)) / size
        known = F.filter(F.regexp_extract_all(lower, F.lit("[a-z]{3,}"), F.lit(0)), lambda w: F.array_contains(F.lit(self.dictionary), w)) \
            if self.dictionary else F.array().cast("array<string>")
        columns = {
            "length": size.cast("double"), "digits": share("[^0-9]"), "upper": share("[^A-Z]"),
            "changes": F.length(F.regexp_replace(token, "[A-Za-z]+|[0-9]+|[^A-Za-z0-9]+", "x")) / size,
            "hex": token.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"), "usual": usual,
            "covered": F.aggregate(known, F.lit(0), lambda n, w: n + F.length(w)) / size,
            "assigned": (F.col("name") != "").cast("double"), "named": F.col("name").rlike(_NAMES).cast("double"),
            "sample_path": F.col("path").rlike("(?i)test|example|sample|fixture|doc").cast("double")}
        return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(found.withColumns(columns))

    def secrets(self, found: DataFrame) -> DataFrame:
        """The findings that the forest keeps, with their ``probability``."""
        if self.forest is None:
            return found.withColumn("probability", F.lit(self.constant)).where(F.col("probability") >= 0.5)
        scored = self.forest.transform(self.features(found))
        return scored.select(*found.columns, vector_to_array("probability")[1].alias("probability")).where("probability >= 0.5")


def fit(docs: DataFrame, labelled: DataFrame | None = None, key: str = "doc_id", text: str = "text",
        path: str = "source", sample_findings: int = SAMPLE_FINDINGS) -> SecretModel:
    """Count words and letter pairs over all texts, and fit on about ``sample_findings`` findings drawn by hash.

    ``labelled`` has the columns of ``findings`` and ``label`` (0 or 1).
    """
    draw = lambda column, n, total: F.pmod(F.xxhash64(column), F.lit(1_000_000)) < math.ceil(1e6 * min(1.0, n / max(1, total)))
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit("[a-z]{3,19}"), F.lit(0))).alias("word")) \
        .groupBy("word").agg(F.count("*").alias("n"))
    words = saved(words, "corpus-words")
    dictionary = [r.word for r in words.orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS).collect()]
    pairs = words.select("n", F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substr("word", i, F.lit(2)))).alias("pair"))
    width = len(_ALPHABET) + 1
    counts = [1.0] * width * width
    for r in pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect():  # at most 676
        counts[(_ALPHABET.index(r.pair[0]) + 1) * width + _ALPHABET.index(r.pair[1]) + 1] += r.n
    rows = [counts[i:i + width] for i in range(0, len(counts), width)]
    model = SecretModel(None, dictionary, [math.log(n / sum(row)) for row in rows for n in row])
    if labelled is None:
        labelled = clear_cases(saved(findings(docs, key, text, path), "findings"))
    labelled = saved(labelled, "labelled-findings")
    sizes = {r.label: r.n for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        model.constant = float(next(iter(sizes), 0.0))
        return model
    picked = [labelled.where((F.col("label") == y) & draw(F.struct("id", "token"), sample_findings / 2, n)) for y, n in sizes.items()]
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=5, labelCol="label")
    model.forest = forest.fit(saved(model.features(picked[0].union(picked[1])).select("features", "label"), "features"))
    return model


def masked(text: Column, tokens: Column) -> Column:
    """``text`` with every one of ``tokens`` replaced by ``MASK``, short ones only where they are no part of a word."""
    exact = lambda token: F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), F.replace(token, F.lit(r"\E"), F.lit(r"\E\\E\Q")),
                                   F.lit(r"\E(?![A-Za-z0-9])"))
    return F.aggregate(tokens, text, lambda t, token: F.when(F.length(token) >= LEAST_LENGTH, F.replace(t, token, F.lit(MASK)))
                       .otherwise(F.regexp_replace(t, exact(token), F.lit(MASK))))


def mask_secrets(docs: DataFrame, model: SecretModel, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """``docs`` with the secrets masked in their texts; columns and number of rows stay.

    Rows that share a key, NULL included, share their secrets. Longer secrets
    are masked before shorter ones.
    """
    same, tokens = unused_name("same_key", docs.columns), unused_name("tokens", docs.columns)
    found = saved(model.secrets(findings(docs, key, text, path)).groupBy(F.col("id").alias(same))
                  .agg(F.collect_set("token").alias(tokens)), "secrets")
    # A text has few secrets; rows without any pass unchanged.
    longest = F.array_sort(F.col(tokens), lambda a, b: F.length(b) - F.length(a))
    joined = docs.join(found, docs[f"`{key}`"].eqNullSafe(found[same]), "left")
    return joined.select(*[F.when(F.col(tokens).isNull(), docs[f"`{c}`"]).otherwise(masked(docs[f"`{c}`"], longest)).alias(c)
                           if c == text else docs[f"`{c}`"] for c in docs.columns])
