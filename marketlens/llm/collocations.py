"""Collocations: phrases whose words meet far more often than chance.

Each word opens one window of up to five words of its piece of text, padded
where the piece ends. Spark counts only these longest windows; a ROLLUP over
their columns sums them to the counts of all shorter phrases, so no other phrase
length is ever listed.

Most windows can be cut short before they are counted. A phrase is as rare as
its rarest part, so a window ends before the first two or three words that
together stay below the wanted count. Fixed-size tables of hashed counts tell
which: different words may share an entry, which only keeps a window longer than
needed. The counts that come out are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved
from .text import LOWER, U64, pieces, xxh64

LONGEST = 5
UNKNOWN_LANGUAGE = "und"
BUCKET_BITS = 27
_PIECE = 2 << 20
_BITMAP_BITS = 1 << 15  # of Spark's bitmap functions

_SOLID = np.ones(256, dtype=bool)
_SOLID[[9, 32]] = False
_STOP = np.zeros(256, dtype=np.int32)
_STOP[[10, 11, 12, 13, *b".,;:!?"]] = 1
_SOLID[_STOP > 0] = False
_MIX = U64(0x9E3779B97F4A7C15)


class _Words:
    """The words of some texts: ``text`` of each, ``hashes`` by language, and whether the ``next`` one continues the piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        solid = _SOLID[data]
        edge = np.diff(solid.astype(np.int8), prepend=0, append=0)
        first, last = edge[:-1] == 1, edge[1:] == -1
        inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        first[inner] |= solid[inner]
        last[inner - 1] |= solid[inner - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.text = np.searchsorted(offsets, starts, "right") - 1
        stops = np.cumsum(_STOP[data])
        self.next = np.zeros(len(starts), bool)
        self.next[:-1] = (self.text[1:] == self.text[:-1]) & (stops[starts[1:]] == stops[ends[:-1] - 1])
        self.bytes = LOWER[data[solid]]
        self.borders = np.concatenate([[0], np.cumsum(ends - starts)])
        with np.errstate(over="ignore"):
            self.hashes = xxh64(self.bytes, self.borders[:-1], self.borders[1:]) ^ languages[self.text] * _MIX

    def arrow(self) -> pa.Array:
        """The words, and after them an empty one."""
        borders = np.append(self.borders, self.borders[-1]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders), pa.py_buffer(self.bytes))

    def buckets(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where ``length`` words of one piece begin, and the bucket of each such phrase."""
        whole = np.ones(max(0, len(self.next) - length + 1), bool)
        mixed = np.zeros(len(whole), np.uint64)
        with np.errstate(over="ignore"):
            for k in range(length):
                if k < length - 1:
                    whole &= self.next[k:k + len(whole)]
                mixed = (mixed ^ self.hashes[k:k + len(whole)]) * _MIX
                mixed ^= mixed >> U64(31)
        at = np.flatnonzero(whole)
        return at, (mixed[at] >> U64(64 - BUCKET_BITS)).astype(np.int64)


def _by_piece(docs: DataFrame, schema: str, make: Callable[[_Words, pa.Array], dict]) -> DataFrame:
    """Rows that ``make`` derives from the words of some texts at a time and those texts' languages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang")
            coded = languages.dictionary_encode()
            names = b"".join(x.encode() for x in coded.dictionary.to_pylist())
            ends = np.cumsum([len(x.encode()) for x in coded.dictionary.to_pylist()], dtype=np.int64)
            hashes = xxh64(np.frombuffer(names, np.uint8), np.concatenate([[0], ends[:-1]]).astype(np.int64), ends) \
                if len(ends) else np.zeros(0, np.uint64)
            for a, b, data, offsets in pieces(batch.column("text"), _PIECE):
                found = _Words(data, offsets, hashes[coded.indices.to_numpy()[a:b]])
                if len(found.hashes):
                    yield pa.RecordBatch.from_pydict(make(found, languages.slice(a, b - a)))

    return docs.mapInArrow(run, schema)


def _word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``n`` of each single word."""
    def count(found: _Words, languages: pa.Array) -> dict:
        words = found.arrow().slice(0, len(found.hashes)).cast(pa.string())
        rows = pa.table({"lang": languages.take(pa.array(found.text)), "phrase": words})
        sums = rows.group_by(["lang", "phrase"]).aggregate([([], "count_all")]).combine_chunks()
        return {"lang": sums["lang"].chunk(0), "phrase": sums["phrase"].chunk(0), "n": sums["count_all"].chunk(0)}

    return _by_piece(docs, "lang string, phrase string, n long", count).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _frequent(docs: DataFrame, length: int, least: int, known: list[np.ndarray]) -> np.ndarray:
    """Bit per bucket: do its phrases of ``length`` words occur ``least`` times together?

    Spark packs the bits, so the driver receives ``2 ** BUCKET_BITS`` of them at
    most, however many phrases there are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(found: _Words, languages: pa.Array) -> dict:
        at, bucket = found.buckets(length)
        for k, bits in enumerate(shared.value, 2):
            good = _holds(found, k, bits)
            for shift in range(length - k + 1):
                keep = good[at + shift]
                at, bucket = at[keep], bucket[keep]
        values, n = np.unique(bucket, return_counts=True)
        return {"bucket": pa.array(values.astype(np.int32)), "n": pa.array(n.astype(np.int32))}

    full = _by_piece(docs, "bucket int, n int", count).groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    packed = full.groupBy((F.col("bucket") / _BITMAP_BITS).cast("int").alias("part")) \
        .agg(F.bitmap_construct_agg((F.col("bucket") % _BITMAP_BITS).cast("long")).alias("bits")).collect()
    out = np.zeros((1 << BUCKET_BITS) // 8, np.uint8)
    for part, bits in packed:
        out[part * _BITMAP_BITS // 8:][:len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _holds(found: _Words, length: int, bits: np.ndarray) -> np.ndarray:
    """For each word: does a phrase of ``length`` words that may be frequent begin there?"""
    at, bucket = found.buckets(length)
    out = np.zeros(len(found.hashes), bool)
    out[at] = bits[bucket >> 3] >> (bucket & 7).astype(np.uint8) & 1
    return out


def _windows(docs: DataFrame, known: list[np.ndarray]) -> DataFrame:
    """The longest window of each word that opens a possibly frequent phrase: ``lang``, ``w1`` … ``w5``, padded with ''."""
    shared = docs.sparkSession.sparkContext.broadcast(known)  # two tables of 2 ** BUCKET_BITS bits

    def cut(found: _Words, languages: pa.Array) -> dict:
        pairs, triples = (_holds(found, k, bits) for k, bits in enumerate(shared.value, 2))
        at = np.flatnonzero(pairs)
        words, padding = found.arrow(), len(found.hashes)
        columns, open_ = [at, at + 1], np.ones(len(at), bool)
        for k in range(2, LONGEST):
            begins = np.minimum(at + k - 2, padding - 1)
            open_ &= triples[begins] & pairs[np.minimum(begins + 1, padding - 1)]
            columns.append(np.where(open_, at + k, padding))
        return {"lang": languages.take(pa.array(found.text[at]))} | \
            {f"w{k}": words.take(pa.array(c)).cast(pa.string()) for k, c in enumerate(columns, 1)}

    return _by_piece(docs, ", ".join(["lang string"] + [f"w{k} string" for k in range(1, LONGEST + 1)]), cut)


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``size``, ``n`` of each phrase of two to five words found ``least`` times or more."""
    known: list[np.ndarray] = []
    for length in (2, 3):
        known.append(_frequent(docs, length, least, known))
    counted = docs.sparkSession.sql("""
        SELECT lang, w1, w2, w3, w4, w5, count(*) AS n FROM {windows}
        GROUP BY lang, w1, w2, ROLLUP (w3, w4, w5)""", windows=_windows(docs, known))
    words = [F.col(f"w{k}") for k in range(1, LONGEST + 1)]
    # A summed-up column is NULL; a phrase that ends in padding repeats a shorter one.
    return counted.where((F.col("n") >= least) & ~F.array_contains(F.array(*[F.coalesce(w, F.lit("-")) for w in words]), "")) \
        .select("lang", F.concat_ws(" ", *words).alias("phrase"),
                F.size(F.array_compact(F.array(*words))).alias("size"), "n")


def _score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """floor(1000 * a * n / (left * right)), exact: products are decimals of up to 38 digits."""
    a, n, left, right = (c.cast("decimal(17,0)") for c in (a, n, left, right))
    return F.call_function("div", a * F.lit(1000).cast("decimal(4,0)") * n, left * right)


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language, by how much more often their parts meet than chance would have it.

    Texts are lower-cased (A-Z) and cut into pieces at line breaks and at
    ``. , ; : ! ?``, and pieces into words at spaces and tabs. A phrase has two to
    five words and occurs ``a >= least`` times. Of its cuts into a first part
    (``l`` occurrences) and a rest (``r``), the one with the lowest
    ``score = floor(1000 * a * n / (l * r))`` counts, ``n`` being all words of the
    language. Phrases that occur only inside a longer one are left out.

    A NULL text counts as empty, a NULL language as ``und``; repeated rows count
    each time. Equal scores are ranked by ``a``, then by the phrase. Other columns
    are not read.
    """
    docs = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.coalesce(F.col(lang), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    words = saved(_word_counts(docs), "words")
    phrases = saved(phrase_counts(docs, least), "phrases")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    parts = words.where(F.col("n") >= least).unionByName(phrases.select("lang", "phrase", "n"))

    split = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.transform(
        F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
            k.alias("k"), F.concat_ws(" ", F.slice(split, 1, k)).alias("first"),
            F.concat_ws(" ", F.slice(split, k + 1, F.col("size") - k)).alias("rest")))).alias("cut")) \
        .select("lang", "phrase", "a", "cut.*")
    scored = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]) \
        .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]) \
        .join(totals, "lang")
    weakest = scored.withColumn("score", _score(F.col("a"), F.col("n"), F.col("l"), F.col("r"))) \
        .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("best")) \
        .select("lang", "phrase", "best.*")

    # A phrase one word longer and as frequent holds every occurrence of both its
    # parts; a still longer one implies it.
    inner = phrases.where(F.col("size") > 2).select("lang", F.explode(F.array(
        F.concat_ws(" ", F.slice(split, 1, F.col("size") - 1)), F.concat_ws(" ", F.slice(split, 2, F.col("size") - 1)))).alias("phrase"),
        F.col("n").alias("a")).distinct()
    ranked = weakest.join(inner, ["lang", "phrase", "a"], "left_anti") \
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return ranked.where(F.col("rank") <= top) \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
