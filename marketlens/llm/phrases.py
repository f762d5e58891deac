"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases, the phrases into longer phrases, and so on.
Where a phrase ends depends only on a few neighbours, chosen by deterministic
coin tossing: each symbol is relabelled by the lowest bit in which it differs
from its left neighbour until labels are below six, and a phrase starts at each
local maximum. Equal substrings therefore get equal phrases, apart from their
edges, wherever they stand. A phrase is named by a hash of its symbols.

The fingerprint holds the smallest names of each level; comparing two of them
estimates which share of phrases both texts have (Jaccard).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import U64, add_columns, pieces

LEVELS = (2, 3, 4, 5)  # phrases of roughly 9, 27, 80 and 240 bytes
NAMES = 16

_a, _b = np.meshgrid(np.arange(256), np.arange(256), indexing="ij")
_low = np.where(_a == _b, 0, np.bitwise_count(((_a ^ _b) & -(_a ^ _b)) - 1).astype(int) % 64)
TOSS = (2 * _low + (_a >> _low & 1)).astype(np.uint8)  # label of a symbol beside its left neighbour


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _tossed(labels: np.ndarray, first: np.ndarray, times: int) -> np.ndarray:
    for _ in range(times):
        left = np.concatenate([labels[:1], labels[:-1]])
        left[first] = labels[first] ^ 1
        labels = TOSS[labels, left]
    return labels


def _parsed(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level up: names of the phrases, and the index of each text's first phrase. No text is empty."""
    start = np.ones(len(names), bool)
    start[1:] = names[1:] != names[:-1]
    start[first] = True
    runs = np.flatnonzero(start)
    length = np.diff(np.append(runs, len(names))).astype(np.uint64)
    first = np.searchsorted(runs, first)
    names = names[runs]
    if names.dtype == np.uint8:
        labels = _tossed(names, first, 4)
        names = names.astype(np.uint64)
    else:
        left = np.concatenate([names[:1], names[:-1]])
        left[first] = names[first] ^ U64(1)
        low = (names ^ left) & (~(names ^ left) + U64(1))
        at = np.bitwise_count(low - U64(1))
        labels = _tossed((2 * at + ((names & low) != 0)).astype(np.uint8), first, 4)
    names = _mixed(names + length * U64(0x9E3779B97F4A7C15))
    peak = np.ones(len(names), bool)
    peak[1:] = labels[1:] > labels[:-1]
    peak[:-1] &= labels[:-1] > labels[1:]
    ends = np.append(first[1:], len(names)) - 1
    peak[ends] = False  # a last symbol joins the phrase before it
    inner = np.ones(len(names), bool)
    inner[first] = False
    peak[np.minimum(first + 1, len(names) - 1)] &= ~inner[np.minimum(first + 1, len(names) - 1)]
    peak[first] = True
    phrases = np.flatnonzero(peak)
    place = np.arange(len(names)) - np.repeat(phrases, np.diff(np.append(phrases, len(names))))
    return _mixed(np.add.reduceat(names * _mixed(place.astype(np.uint64) + U64(1)), phrases)), np.searchsorted(phrases, first)


def text_fingerprints(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Fingerprint of each text: for each level up to ``NAMES`` names of 8 hex digits, levels parted by dots."""
    some = np.flatnonzero(np.diff(offsets))
    levels = [[""] * (len(offsets) - 1) for _ in LEVELS]
    names, first = data, offsets[some]
    for level in range(1, max(LEVELS) + 1) if len(some) else ():
        names, first = _parsed(names, first)
        if level in LEVELS:
            text = np.repeat(np.arange(len(some), dtype=np.uint64), np.diff(np.append(first, len(names))))
            kept = np.unique(text << U64(32) | names >> U64(32))
            borders = np.searchsorted(kept >> U64(32), np.arange(len(some) + 1))
            hexed = kept.astype(np.uint32).astype(">u4").tobytes().hex()
            out = levels[LEVELS.index(level)]
            for i, (a, b) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist())):
                out[some[i]] = hexed[8 * a:8 * min(b, a + NAMES)]
    return [".".join(x) for x in zip(*levels)]


def likeness(a: str, b: str) -> float:
    """Estimated share of common phrases, 0 to 1, at the highest level of which both texts have enough."""
    one, two = a.split("."), b.split(".")
    level = max([0] + [i for i in range(len(LEVELS)) if min(len(one[i]), len(two[i])) == 8 * NAMES])
    one, two = ({x[i:i + 8] for i in range(0, len(x), 8)} for x in (one[level], two[level]))
    least = sorted(one | two)[:NAMES]
    return sum(x in one and x in two for x in least) / len(least) if least else 1.0


def with_fingerprint(docs: DataFrame, out: str = "fingerprint", text: str = "text",
                     keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the fingerprint of each text; NULL counts as empty, whose fingerprint has no names."""
    return add_columns(docs, text, f"`{out}` string", lambda data, offsets: [text_fingerprints(data, offsets)], keep)


def _fingerprints(texts: list[str]) -> list[str]:
    return [x for _, _, data, offsets in pieces(pa.array(texts, pa.string())) for x in text_fingerprints(data, offsets)]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None  # the last row waits for the one after it
    for batch in batches:
        for a, b, _, _ in pieces(batch.column("text")):
            rows = [(r["bucket"], r["borrowed"], r["id"], r["text"] or "") for r in batch.slice(a, b - a).to_pylist()]
            prints = _fingerprints([r[3] for r in rows])
            if held:
                rows, prints = [held[0]] + rows, [held[1]] + prints
            held = rows[-1], prints[-1]
            pairs = [(i, r, rows[i + 1][3]) for i, r in enumerate(rows[:-1]) if not r[1]]
            cuts = [len(r[3]) // 3 for _, r, _ in pairs]
            edited = [r[3][:len(r[3]) - k] + after[:k] for k, (_, r, after) in zip(cuts, pairs)]
            changed = _fingerprints(edited)
            yield pa.RecordBatch.from_pydict({
                "id": pa.array([r[2] for _, r, _ in pairs], batch.schema.field("id").type),
                "n_chars": pa.array([len(r[3]) for _, r, _ in pairs], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                "fingerprint": pa.array([prints[i] for i, _, _ in pairs], pa.string()),
                "edited_fingerprint": pa.array(changed, pa.string()),
                "near_edited": pa.array([likeness(prints[i], c) for (i, _, _), c in zip(pairs, changed)], pa.float64()),
                "near_next": pa.array([likeness(prints[i], prints[i + 1]) for i, _, _ in pairs], pa.float64())})


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, an edited copy of it and the next text, and compare them.

    The next text has the next smaller ``key``; after the smallest comes the
    greatest. The edited copy has its last third replaced by the next text's
    beginning. Rows go to ranges of keys, each range in order in one task, and
    the first row of a range is also sent to the range before it. Equal keys
    follow each other in the order of their texts, NULL keys come last, NULL
    texts count as empty and a lone row is its own next. Other columns are not
    read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    order = F.coalesce(F.col("id").cast("long"), F.lit(-(1 << 63)))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = rows.agg(F.percentile_approx(order, [i / n for i in range(n)], 10_000)).first()[0] or []
    bucket = F.size(F.filter(F.lit(sorted(set(bounds))) if bounds else F.array().cast("array<long>"), lambda b: b > order))
    heads = rows.groupBy(bucket.alias("bucket")).agg(F.max(order).alias("head")).orderBy("bucket").collect()  # at most n + 1
    before = F.create_map(*[F.lit(x) for i, r in enumerate(heads) for x in (r.head, heads[i - 1].bucket)]) \
        if heads else F.create_map().cast("map<long,int>")
    own = F.struct(bucket.alias("bucket"), F.lit(False).alias("borrowed"))
    lent = F.struct(F.element_at(before, order).alias("bucket"), F.lit(True).alias("borrowed"))
    dealt = rows.select("id", "text", F.inline(F.filter(F.array(own, lent), lambda x: x["bucket"].isNotNull())))
    return dealt.repartition(n, "bucket").sortWithinPartitions("bucket", "borrowed", F.desc_nulls_last("id"), "text") \
        .mapInArrow(_compared, f"id {rows.schema['id'].dataType.simpleString()}, n_chars long, edited_sha256 string, "
                    "fingerprint string, edited_fingerprint string, near_edited double, near_next double") \
        .withColumnRenamed("id", key)
