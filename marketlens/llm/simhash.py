"""Near duplicates by SimHash: fingerprints a few bits apart, found through one-wildcard segments.

A fingerprint has a bit set where more than half of the text's word shingles
have it set in their hash. Two fingerprints that differ in at most ``d`` bits
are cut into ``d // 2 + 1`` segments; then at least one segment differs in at
most one bit. Each fingerprint is indexed under every segment with one bit
left out, so that such a pair meets in a bucket by plain equality, and the
distance is then verified in full.

Equal fingerprints are one node, however many texts carry them. Inside a
bucket, pairs are compared but not returned: each node comes back once, tied
to a representative, which keeps the output linear in the bucket's size. A
bucket over ``BLOCK`` nodes is dealt out as pairs of blocks over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import components, saved, unused_name
from .text import U64, add_columns, words, xxh64

BLOCK = 2048
_RUN = 32768
_LANES = U64(0x0001000100010001)


def text_fingerprints(data: np.ndarray, offsets: np.ndarray, shingle: int = 4) -> np.ndarray:
    """SimHash of each text over its lower-cased word shingles, as signed 64-bit integers.

    A text with fewer words than a shingle counts as one shingle; one without words gets 0.
    """
    flat, starts, ends, bounds = words(data, offsets)
    n_words = np.diff(bounds)
    n = np.where(n_words >= shingle, n_words - shingle + 1, np.minimum(n_words, 1))
    out = np.zeros(len(n), np.uint64)
    if not len(starts):
        return out.view(np.int64)
    first = np.concatenate([[0], np.cumsum(n)[:-1]])
    word = np.repeat(bounds[:-1] - first, n) + np.arange(n.sum())
    last = np.minimum(word + shingle - 1, np.repeat(bounds[1:], n) - 1)
    hashes = xxh64(flat, starts[word], ends[last])
    # 16-bit counters, four to an integer, summed over runs short enough not to overflow.
    some = np.flatnonzero(n)
    runs = np.union1d(first[some], np.arange(0, len(hashes), _RUN))
    owner = some[np.searchsorted(first[some], runs, "right") - 1]
    for bit in range(16):
        lanes = np.add.reduceat((hashes >> U64(bit)) & _LANES, runs)
        for lane in range(4):
            ones = np.bincount(owner, ((lanes >> U64(16 * lane)) & U64(0xFFFF)).astype(np.float64), len(n))
            out |= (2 * ones > n).astype(np.uint64) << U64(16 * lane + bit)
    return out.view(np.int64)


def with_fingerprint(docs: DataFrame, out: str, text: str = "text", shingle: int = 4,
                     keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the SimHash of each text as a long column ``out``."""
    return add_columns(docs, text, f"`{out}` long", lambda data, offsets: [text_fingerprints(data, offsets, shingle)],
                       keep)


def _bucket_rows(prints: DataFrame, distance: int) -> DataFrame:
    """``fp``, ``bit``, ``segment``: each fingerprint under every segment with one bit left out."""
    count = distance // 2 + 1
    cuts = [64 * k // count for k in range(count + 1)]
    low, mask = F.lit(0), F.lit(0).cast("long")
    for a, b in zip(cuts, cuts[1:]):
        low = F.when(F.col("bit") >= a, a).otherwise(low)
        mask = F.when(F.col("bit") >= a, F.lit((1 << (b - a)) - 1)).otherwise(mask)
    segment = F.call_function("shiftrightunsigned", F.col("fp"), low).bitwiseAND(mask)
    wild = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit") - low)
    rest = segment.bitwiseAND(F.bitwise_not(wild))
    return prints.select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")) \
        .select("fp", "bit", rest.alias("segment"))


def _representatives(distance: int):
    """For sorted buckets: ties each node that has a neighbour within ``distance`` to a node of its component."""
    def tie(group: np.ndarray, fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nodes, at = np.unique(fp, return_inverse=True)
        root = np.arange(len(nodes))
        rows, step = np.arange(len(fp) - 1), 1
        while len(rows):
            rows = rows[rows + step < len(fp)]
            rows = rows[group[rows] == group[rows + step]]
            near = np.bitwise_count((fp[rows] ^ fp[rows + step]).view(np.uint64)) <= distance
            a, b = at[rows[near]], at[rows[near] + step]
            while len(a):
                ra, rb = root[a], root[b]
                apart = ra != rb
                a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
                np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
                while (root[root] != root).any():
                    root = root[root]
            step += 1
        tied = np.flatnonzero(root != np.arange(len(nodes)))
        return nodes[tied], nodes[root[tied]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(group, fp):
            a, b = tie(group, fp)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        held = None
        for batch in batches:
            fp = batch.column(0).to_numpy()
            group = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(1, 5)])
            if held:
                group, fp = np.concatenate([held[0], group], 1), np.concatenate([held[1], fp])
            if not len(fp):
                continue
            new = np.concatenate([[True], (group[:, 1:] != group[:, :-1]).any(0)])
            cut = np.flatnonzero(new)[-1]
            if cut:
                yield emit(np.cumsum(new[:cut]), fp[:cut])
            held = group[:, cut:], fp[cut:]
        if held:
            yield emit(np.zeros(len(held[1]), np.int64), held[1])

    return run


def fingerprint_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` whose components are those of all pairs within ``distance`` bits.

    ``prints`` has one distinct fingerprint per row, in the long column ``fp``.
    """
    rows = _bucket_rows(prints, distance)
    large = saved(rows.groupBy("bit", "segment").count().where(F.col("count") > BLOCK), "large-buckets")
    parts = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    dealt = rows.join(large, ["bit", "segment"], "left").withColumn("parts", parts) \
        .withColumn("own", F.pmod(F.xxhash64("fp"), "parts").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .select("fp", "bit", "segment", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"))
    key = ["bit", "segment", "p", "q"]
    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(_representatives(distance), "a long, b long")


def fingerprint_classes(prints: DataFrame, distance: int = 4) -> DataFrame:
    """``fp``, ``root``: the class of every fingerprint that has a neighbour within ``distance`` bits."""
    return components(fingerprint_links(prints, distance)).select(F.col("node").alias("fp"), "root")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """Class of each text: ``key``, ``fingerprint`` (long), ``component_id`` (smallest key in its class).

    Texts belong together when a chain of fingerprints, each within ``distance``
    bits of the next, connects them. NULL and empty texts share fingerprint 0.
    Repeated keys keep their rows. A NULL key is never the smallest; a class of
    only NULL keys has a NULL ``component_id``. Other columns are not read.
    """
    prints = saved(with_fingerprint(docs.select(F.col(key).alias("k"), F.col(text).alias("t")), "fp", "t", shingle,
                                    ["k"]), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("k").alias("k"))
    classes = fingerprint_classes(distinct.select("fp"), distance)
    rooted = distinct.join(classes, "fp", "left").select("fp", "k", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("k").alias("component_id"))
    named = saved(rooted.join(least, "root").select("fp", "component_id"), "components")
    return prints.join(named, "fp").select(F.col("k").alias(key), F.col("fp").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of each near-duplicate class: the one with the smallest key, columns unchanged.

    NULL keys come last. Among equal keys any one row stays.
    """
    fp, row = unused_name("fp", docs.columns), unused_name("row", docs.columns)
    rows = saved(with_fingerprint(docs, fp, text, shingle).withColumn(row, F.monotonically_increasing_id()), "fingerprinted")
    first = F.min(F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("k"), F.col(row).alias("row")))
    prints = rows.groupBy(F.col(fp).alias("fp")).agg(first.alias("first"))
    classes = fingerprint_classes(prints.select("fp"), distance)
    kept = saved(prints.join(classes, "fp", "left").groupBy(F.coalesce("root", "fp").alias("root"))
                 .agg(F.min("first").alias("first")).select(F.col("first.row").alias(row)), "kept-rows")
    # The list of kept rows grows with the corpus, so it is merged with the rows at every size, never broadcast.
    return rows.join(kept.hint("merge"), row, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
