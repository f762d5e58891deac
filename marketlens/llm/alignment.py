"""Alignment of two tokenizers: which token of one covers the same text as which of the other.

Both tokenizers cut the same bytes. For each token start on one side,
``merge_asof`` finds the token of the other side that covers it; both directions
together give every overlap, and byte offsets where tokens of both sides end cut
the text into groups.

How often two ids meet is counted over the whole corpus. To look the counts up
again, documents don't ask one by one: a batch of documents asks once for every
pair in it, and the answers return to the batch. So a pair that occurs everywhere
is one row per batch, and no table of pairs has to fit into one machine.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import byte_letters
from .tables import saved
from .text import pieces

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PIECE = 2 << 20
_BATCH = 32 << 20
_FIELDS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


class ByteLevel:
    """A byte-level BPE tokenizer whose ids are in the order of its merges, as its file must say."""

    def __init__(self, tokenizer_file: str):
        model = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))["model"]
        ids = model["vocab"]
        made = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if made != sorted(made):
            raise ValueError(f"{tokenizer_file}: ids are not in the order of the merges")
        byte_of = {c: b for b, c in enumerate(byte_letters())}
        merged = set(made)
        self.ranks = {bytes(byte_of[c] for c in token): i for token, i in ids.items() if len(token) == 1 or i in merged}

    def open(self) -> tuple[tiktoken.Encoding, dict[int, bytes]]:
        return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={}), \
            {i: token for token, i in self.ranks.items()}


def _piece_bytes(model: sentencepiece.SentencePieceProcessor) -> dict[int, bytes]:
    """The text that each piece stands for."""
    return {i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else
            model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())}


def _starts(tokens: list[list[int]], size: np.ndarray, origins: np.ndarray) -> pd.DataFrame:
    """One row per token: its document, its place in the joined texts and its id."""
    doc = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
    ids = np.fromiter((i for t in tokens for i in t), np.int64, len(doc))
    sizes = size[ids]
    before = np.cumsum(sizes) - sizes
    heads = np.searchsorted(doc, np.arange(len(tokens)))
    inner = before - np.append(before, 0)[heads][doc]
    return pd.DataFrame({"doc": doc, "at": origins[doc] + inner, "id": ids, "n": np.arange(len(doc))})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all tokens in ``a`` and ``b`` that share bytes. Both are in the order of ``at``."""
    under_a = pd.merge_asof(a, b, on="at", by="doc", suffixes=("_a", "_b"))
    under_b = pd.merge_asof(b, a, on="at", by="doc", suffixes=("_b", "_a"), allow_exact_matches=False)
    under_b = under_b[~np.isin(b["at"].to_numpy(), a["at"].to_numpy(), assume_unique=True)]
    return tuple(np.concatenate([under_a[c].to_numpy(np.int64), under_b[c].to_numpy(np.int64)]) for c in ("n_a", "n_b"))


def _groups(a: pd.DataFrame, b: pd.DataFrame, docs: int, names: list[str]) -> tuple[np.ndarray, list[str]]:
    """Number of groups of each document, and the digest of its groups written as ``a1,a2|b1;a3|b2,b3``."""
    a_at, b_at = a["at"].to_numpy(), b["at"].to_numpy()
    a_first, b_first = np.isin(a_at, b_at, assume_unique=True), np.isin(b_at, a_at, assume_unique=True)
    a_heads, b_heads = np.append(np.flatnonzero(a_first), len(a)), np.append(np.flatnonzero(b_first), len(b))
    a_group, b_group = np.cumsum(a_first) - 1, np.cumsum(b_first) - 1
    third = len(names) // 3  # names holds ",id", then "|id", then ";id"
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + b_heads[a_group]] = a["id"].to_numpy() + 2 * third * a_first
    order[np.arange(len(b)) + a_heads[b_group + 1]] = b["id"].to_numpy() + third * b_first
    ends = np.cumsum(np.bincount(a["doc"], minlength=docs) + np.bincount(b["doc"], minlength=docs))
    digests, begin = [], 0
    for end in ends.tolist():
        written = "".join(map(names.__getitem__, order[begin:end].tolist()))[1:]
        digests.append(hashlib.sha256(written.encode()).hexdigest() if written else "")
        begin = end
    return np.bincount(a["doc"].to_numpy()[a_first], minlength=docs), digests


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers as bytes, seven bits in each, and where each number ends."""
    size = 1 + sum((values >> shift > 0).astype(np.int64) for shift in (7, 14, 21, 28))
    ends = np.cumsum(size)
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for k in range(5):
        some = np.flatnonzero(size > k)
        out[ends[some] - size[some] + k] = values[some] >> 7 * k & 127 | (size[some] > k + 1) << 7
    return out, ends


def unpack(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that ``pack`` wrote, and where each ends."""
    ends = np.flatnonzero(data < 128) + 1
    if not len(ends):
        return np.zeros(0, np.int64), ends
    starts = np.concatenate([[0], ends[:-1]])
    place = np.arange(len(data)) - np.repeat(starts, ends - starts)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts), ends


def _slices(data: np.ndarray, borders: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(borders) - 1, [
        None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


class _Batch:
    """Aligned documents that will ask for their pairs together."""

    def __init__(self) -> None:
        self.rows: list[pa.Table] = []
        self.docs, self.size = 0, 0
        self.owner: list[np.ndarray] = []
        self.pairs: list[np.ndarray] = []
        self.times: list[np.ndarray] = []

    def add(self, rows: pa.Table, size: int, owner: np.ndarray, pair: np.ndarray) -> None:
        order = np.lexsort((pair, owner))
        owner, pair = owner[order], pair[order]
        new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (pair[1:] != pair[:-1]))[:len(pair)])
        self.rows.append(rows)
        self.owner.append(owner[new] + self.docs)
        self.pairs.append(pair[new])
        self.times.append(np.diff(np.append(new, len(pair))))
        self.docs, self.size = self.docs + rows.num_rows, self.size + size

    def finish(self, number: int) -> Iterator[pa.RecordBatch]:
        """One row per document with its pairs' places in the batch's list; the first row carries the list."""
        owner, pairs, times = map(np.concatenate, (self.owner, self.pairs, self.times))
        listed, slot, docs = np.unique(pairs, return_inverse=True, return_counts=True)
        frequent = np.argsort(-docs, kind="stable")  # small places for frequent pairs pack better
        place = np.empty(len(frequent), np.int64)
        place[frequent] = np.arange(len(frequent))
        order = np.lexsort((place[slot], owner))
        slots, borders = place[slot][order], np.searchsorted(owner, np.arange(self.docs + 1))
        steps = np.diff(slots, prepend=0)
        heads = borders[:-1][borders[:-1] < borders[1:]]
        steps[heads] = slots[heads]
        table = pa.concat_tables(self.rows)
        for name, values in (("slots", steps), ("times", times[order])):
            data, ends = pack(values)
            table = table.append_column(name, _slices(data, np.append(0, ends)[borders]))
        rest = [None] * (self.docs - 1)
        table = table.append_column("pairs", pa.array([listed[frequent]] + rest, pa.list_(pa.int64()))) \
            .append_column("docs", pa.array([docs[frequent]] + rest, pa.list_(pa.int64()))) \
            .append_column("batch", pa.array(np.full(self.docs, number), pa.int64()))
        yield from table.to_batches(max_chunksize=1000)


def _aligned(docs: DataFrame, byte_level: ByteLevel, piece_model: bytes) -> DataFrame:
    """Each row of ``docs`` (``key``, ``text``) with its figures and packed pairs; see ``_Batch.finish``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, a_bytes = byte_level.open()
        model = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        b_bytes = _piece_bytes(model)
        ids = max([*a_bytes, *b_bytes]) + 1
        a_size, b_size = (np.array([len(of.get(i, b"")) for i in range(ids)]) for of in (a_bytes, b_bytes))
        names = [f"{mark}{i}" for mark in ",|;" for i in range(ids)]
        number, batch = TaskContext.get().partitionId() << 32, _Batch()
        for rows in batches:
            for first, last, data, _ in pieces(rows.column("text"), _PIECE):
                part = rows.slice(first, last - first)
                texts = [t or "" for t in part.column("text").to_pylist()]
                a_ids = [encoder.encode_ordinary(" " + t) if t else [] for t in texts]
                b_ids = model.encode(texts, num_threads=1)
                origins = np.zeros(len(texts) + 1, np.int64)
                for i, text in enumerate(texts):
                    whole = b" " + text.encode() if text else b""
                    if not text or any(b"".join(map(of.__getitem__, found[i])) != whole
                                       for of, found in ((a_bytes, a_ids), (b_bytes, b_ids))):
                        a_ids[i], b_ids[i] = [], []
                    origins[i + 1] = origins[i] + len(whole)
                a, b = _starts(a_ids, a_size, origins), _starts(b_ids, b_size, origins)
                in_a, in_b = overlaps(a, b)
                owner = a["doc"].to_numpy()[in_a]
                n_groups, digests = _groups(a, b, len(texts), names)
                batch.add(pa.table({
                    "key": part.column("key"), "n_a": pa.array([len(x) for x in a_ids], pa.int64()),
                    "n_b": pa.array([len(x) for x in b_ids], pa.int64()), "n_groups": pa.array(n_groups, pa.int64()),
                    "n_links": pa.array(np.bincount(owner, minlength=len(texts)), pa.int64()),
                    "groups_sha256": pa.array(digests, pa.string())}),
                    len(data), owner, a["id"].to_numpy()[in_a] << 32 | b["id"].to_numpy()[in_b])
                if batch.size >= _BATCH:
                    yield from batch.finish(number)
                    number, batch = number + 1, _Batch()
        if batch.rows:
            yield from batch.finish(number)

    key = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"key {key}, {_FIELDS}, slots binary, times binary, "
                                "pairs array<long>, docs array<long>, batch long")


def _summed(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """The documents of one batch with the counts of their pairs added up."""
    counts, best = np.zeros(answers.num_rows, np.int64), np.zeros(answers.num_rows, np.int64)
    places = answers["slot"].to_numpy()
    counts[places], best[places] = answers["n"].to_numpy(), answers["best"].to_numpy()
    slots_of, times_of = (docs[c].combine_chunks() for c in ("slots", "times"))
    sums = []
    for slots, times in zip(slots_of, times_of):
        slots, times = (unpack(np.frombuffer(x.as_buffer(), np.uint8))[0] for x in (slots, times))
        slots = np.cumsum(slots)
        sums.append((int(best[slots] @ times), int(counts[slots] @ times)))
    out = docs.select(["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    for name, values in zip(("n_best", "count_sum"), zip(*sums)):
        out = out.append_column(name, pa.array(values, pa.int64()))
    return out


def align(docs: DataFrame, byte_level_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token and overlap figures of each text under two tokenizers: byte-level BPE (A) and sentence pieces (B).

    Both encode a space and the text, without special tokens. Returns ``key`` and

    * ``n_a``, ``n_b``: tokens; ``n_groups``: stretches between offsets where tokens of both sides end;
    * ``n_links``: pairs of an A and a B token that share bytes;
    * ``count_sum``: over the links, in how many documents their two ids are linked;
    * ``n_best``: links whose number of documents is the highest of their A id, ties included;
    * ``groups_sha256``: digest of the groups' ids, written as ``a1,a2|b1;a3|b2,b3``.

    Texts that are NULL or empty, or whose tokens don't spell a space and the text,
    have no tokens: zeros and an empty digest. Repeated rows count each time; other
    columns are not read.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    made = saved(_aligned(rows, ByteLevel(byte_level_file), Path(piece_file).read_bytes()), "alignment")
    asked = made.where(F.col("pairs").isNotNull()).select("batch", F.posexplode(F.arrays_zip("pairs", "docs")).alias("slot", "x")) \
        .select("batch", "slot", F.col("x.pairs").alias("pair"), F.col("x.docs").alias("docs"))
    totals = asked.groupBy("pair").agg(F.sum("docs").alias("n"))
    a_id = F.shiftright("pair", 32)
    highest = totals.groupBy(a_id.alias("a")).agg(F.max("n").alias("highest"))
    counts = saved(totals.withColumn("a", a_id).join(highest, "a")
                   .select("pair", "n", (F.col("n") == F.col("highest")).cast("int").alias("best")), "pairs")
    answers = asked.join(counts, "pair").select(F.col("batch").alias("asking"), "slot", "n", "best")
    summed = made.drop("pairs", "docs").groupBy("batch").cogroup(answers.groupBy("asking")).applyInArrow(
        _summed, f"key {rows.schema['key'].dataType.simpleString()}, {_FIELDS}, n_best long, count_sum long")
    return summed.select(F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
