"""Language-model scores by prediction by partial matching over bytes.

The model is a trie of byte contexts up to ``ORDER`` long with a count for each
symbol that followed. A symbol's probability starts at the longest known
context and escapes to shorter ones; the escape takes as much weight as there
are distinct symbols (method C), and symbols that a longer context has ruled
out are excluded from the shorter one's counts.

The trie can outgrow any one machine, so it stays spread over the cluster:

1. texts are packed into pieces of a few megabytes; each piece lists its
   distinct context-and-symbol strings with their counts in learning texts;
2. the lists are dealt out by the last three context bytes. A shard then holds
   every longer context that ends in those bytes: at most 2^24 strings for each
   three, however common. It sums the counts and works out each listed string's
   log-probability;
3. the answers go back to their pieces, where each text adds up its own.

Only the counts of contexts of at most two bytes are broadcast: 2^24 numbers at
most, and far fewer in real text.
Word counts for a word-frequency baseline travel the same way, by word hash.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .tables import saved
from .text import U64, pieces, words, xxh64

ORDER = 5
PIECE = 8 << 20
_STRETCH = 1 << 19  # bytes worked on at once within a piece
END = 10  # closes a text; white space never occurs inside a word
_GRAM, _WORD = 0, 1


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _unpack(blob: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(blob), kind)


def _pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as their differences, like bytes together: much smaller once compressed."""
    return _pack(np.diff(keys, prepend=U64(0)).view(np.uint8).reshape(-1, 8).T)


def _unpack_keys(blob: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(_unpack(blob, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


def normal_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Texts as the model reads them: words with one space between, then ``END``. Returns bytes and offsets."""
    flat, starts, ends, bounds = words(data, offsets)
    n = len(bounds) - 1
    some = np.flatnonzero(np.diff(bounds))
    size = np.ones(n, np.int64)
    begin = np.zeros(n, np.int64)
    begin[some] = starts[bounds[some]]
    size[some] += ends[bounds[some + 1] - 1] - begin[some]
    at = np.concatenate([[0], np.cumsum(size)])
    out = np.full(at[-1], END, np.uint8)
    body = np.ones(at[-1], bool)
    body[at[1:] - 1] = False
    out[body] = flat[np.repeat(begin - at[:-1], size)[body] + np.flatnonzero(body)]
    return out, at, (flat, starts, ends, bounds)


def grams(stream: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each byte with the ``ORDER`` bytes before it, as one integer. A text starts as if after many ``END``."""
    place = np.arange(len(stream)) - np.repeat(at[:-1], np.diff(at))
    out = stream.astype(np.uint64)
    for back in range(1, ORDER + 1):
        byte = np.full(len(stream), END, np.uint64)
        byte[back:] = np.where(place[back:] >= back, stream[:-back], END)
        out |= byte << U64(8 * back)
    return out


def _merged(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their counts added up."""
    keys, at = np.unique(np.concatenate([k for k, _ in counts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in counts]), len(keys)).astype(np.int64)


def _counted(keys: np.ndarray, learns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each occurs in learning texts."""
    taught, times = np.unique(keys[learns], return_counts=True)
    rest = np.unique(keys[~learns])
    return _merged([(taught, times), (rest, np.zeros(len(rest), np.int64))])


def _pieces(shards: int, size: int):
    """Rows of texts → one row a piece: keys, flags, packed text, and its lists by shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, _, _ in pieces(batch.column(1), size):
                learns = np.asarray(batch.column(2).slice(a, b - a).to_pylist(), bool)
                streams, sizes, counts, n_words = [], [], {_GRAM: [], _WORD: []}, 0
                for c, d, data, offsets in pieces(batch.column(1).slice(a, b - a), _STRETCH):
                    stream, at, (flat, starts, ends, bounds) = normal_texts(data, offsets)
                    streams.append(stream)
                    sizes.append(np.diff(at))
                    n_words += int(np.diff(bounds)[learns[c:d]].sum())
                    counts[_GRAM].append(_counted(grams(stream, at), np.repeat(learns[c:d], np.diff(at))))
                    counts[_WORD].append(_counted(xxh64(flat, starts, ends), np.repeat(learns[c:d], np.diff(bounds))))
                lists = []
                for kind in counts:
                    k, n = _merged(counts[kind])
                    if kind == _GRAM:
                        short, at = np.unique(k[n > 0] & U64(0xFFFFFF), return_inverse=True)
                        often = np.bincount(at, n[n > 0], len(short)).astype(np.int64)
                    mixed = ((k >> U64(8)) & U64(0xFFFFFF)) * U64(0x9E3779B97F4A7C15) >> U64(40)
                    shard = (mixed if kind == _GRAM else k) % U64(shards)
                    for s in np.unique(shard):
                        mine = shard == s
                        lists.append({"kind": kind, "shard": int(s), "keys": _pack_keys(k[mine]), "times": _pack(n[mine])})
                row = {"piece": uuid.uuid4().hex, "ids": batch.column(0).slice(a, b - a).to_pylist(),
                       "learns": learns.tolist(), "sizes": _pack(np.concatenate(sizes)), "stream": _pack(np.concatenate(streams)),
                       "tokens": n_words + int(learns.sum()), "texts": int(learns.sum()),
                       "short": [{"gram": g, "n": c} for g, c in zip(short.tolist(), often.tolist())], "lists": lists}
                yield pa.RecordBatch.from_pylist([row], schema=pa.schema([
                    ("piece", pa.string()), ("ids", pa.list_(batch.column(0).type)), ("learns", pa.list_(pa.bool_())),
                    ("sizes", pa.binary()), ("stream", pa.binary()), ("tokens", pa.int64()), ("texts", pa.int64()),
                    ("short", pa.list_(pa.struct([("gram", pa.int32()), ("n", pa.int64())]))),
                    ("lists", pa.list_(pa.struct([("kind", pa.int32()), ("shard", pa.int64()),
                                                  ("keys", pa.binary()), ("times", pa.binary())])))]))
    return run


def log_probabilities(keys: np.ndarray, times: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 P(last byte | bytes before) of each distinct key, given all counts of its branch of the trie.

    ``keys`` ascend and hold every string known for the two bytes before the
    symbol; ``pairs`` counts (previous byte, symbol) over the whole corpus.
    """
    out = np.zeros(len(keys))
    open_ = np.ones(len(keys), bool)
    longer_seen = np.zeros(len(keys), bool)  # symbols known after the next longer context
    longer_kinds = np.zeros(len(keys))
    longer_context = np.arange(len(keys))
    singles = pairs.reshape(256, 256).sum(0)
    for order in range(ORDER, -1, -1):
        symbol, at = np.unique(keys & U64((1 << 8 * (order + 1)) - 1), return_inverse=True)
        _, context = np.unique(symbol >> U64(8), return_inverse=True)
        if order >= 2:
            n = np.bincount(at, times, len(symbol))
            total = np.bincount(context, n)[context]
            kinds = np.bincount(context, n > 0)[context]
        elif order == 1:
            n = pairs[symbol.astype(np.int64)].astype(float)
            previous = (symbol >> U64(8)).astype(np.int64)
            total = pairs.reshape(256, 256).sum(1)[previous]
            kinds = (pairs.reshape(256, 256) > 0).sum(1)[previous]
        else:
            n, total = singles[symbol.astype(np.int64)].astype(float), np.full(len(symbol), singles.sum())
            kinds = np.full(len(symbol), (singles > 0).sum())
        n, total, kinds = n[at], total[at].astype(float), kinds[at].astype(float)
        if order == 0:  # symbols known after the previous byte, which this shard may not list in full
            table = pairs.reshape(256, 256)
            excluded = ((table > 0) * singles).sum(1)[(keys >> U64(8) & U64(0xFF)).astype(np.int64)]
        else:  # one entry for each symbol of the longer context
            _, one = np.unique(keys & U64((1 << 8 * (order + 2)) - 1), return_index=True)
            excluded = np.bincount(longer_context[one], np.where(longer_seen[one], n[one], 0),
                                   longer_context.max(initial=0) + 1)[longer_context]
        weight, fresh = total - excluded, kinds - longer_kinds
        known = open_ & (total > 0)
        found = known & (n > 0)
        out[found] += np.log10(n[found] / (weight[found] + fresh[found]))
        escaped = known & (n == 0) & (fresh > 0)
        out[escaped] += np.log10(fresh[escaped] / (weight[escaped] + fresh[escaped]))
        open_ &= ~found
        longer_seen, longer_kinds, longer_context = n > 0, kinds, context[at]
    out[open_] -= np.log10(256 - (singles > 0).sum())
    return out


def _with_other_shards(keys: np.ndarray, times: np.ndarray, short: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``keys`` and ``times`` with what other shards hold of the same two-byte contexts.

    ``short`` and ``often`` count each two-byte context with its symbol over the whole
    corpus. What this shard's own strings leave of a count is added as one string
    after three bytes 0xFF, which no text in UTF-8 has, so longer contexts are as before.
    """
    here = np.isin(short >> U64(8), np.unique((keys >> U64(8)) & U64(0xFFFF)))
    short, left = short[here], often[here]
    own = keys[times > 0] & U64(0xFFFFFF)
    left = left - np.bincount(np.searchsorted(short, own), times[times > 0], len(short)).astype(np.int64)
    return np.concatenate([keys, short[left > 0] | U64(0xFFFFFF000000)]), np.concatenate([times, left[left > 0]])


def _answers(short: np.ndarray, often: np.ndarray):
    """One shard: sums the pieces' counts and answers each piece's list."""
    pairs = np.bincount((short & U64(0xFFFF)).astype(np.int64), often, 65536).astype(np.int64)

    def run(table: pa.Table) -> pa.Table:
        kind = table.column("kind")[0].as_py()
        lists = [_unpack_keys(x) for x in table.column("keys").to_pylist()]
        times = np.concatenate([_unpack(x, np.int64) for x in table.column("times").to_pylist()])
        keys, at = np.unique(np.concatenate(lists), return_inverse=True)
        times = np.bincount(at, times, len(keys))
        values = log_probabilities(*_with_other_shards(keys, times, short, often), pairs) if kind == _GRAM else times
        cuts = np.cumsum([len(x) for x in lists])[:-1]
        return pa.table({"piece": table.column("piece"), "kind": table.column("kind"), "keys": table.column("keys"),
                         "values": pa.array([_pack(v.astype(np.float32)) for v in np.split(values[at], cuts)], pa.binary()),
                         "distinct": pa.array([int((times > 0).sum()) if kind == _WORD else 0] + [0] * (len(lists) - 1), pa.int64())})
    return run


def _scores(piece: pa.Table, answers: pa.Table, names: list[str], id_type: pa.DataType) -> pa.Table:
    rows = []
    found = {}
    for kind in (_GRAM, _WORD):
        mine = answers.filter(pc.equal(answers.column("kind"), kind))
        keys = [np.zeros(0, np.uint64)] + [_unpack_keys(x) for x in mine.column("keys").to_pylist()]
        values = [np.zeros(0)] + [_unpack(x, np.float32).astype(float) for x in mine.column("values").to_pylist()]
        keys, values = np.concatenate(keys), np.concatenate(values)
        order = np.argsort(keys)
        found[kind] = keys[order], values[order]
    distinct = sum(answers.column("distinct").to_pylist())
    for row in piece.to_pylist():
        whole, sizes = _unpack(row["stream"], np.uint8), _unpack(row["sizes"], np.int64)
        borders = np.concatenate([[0], np.cumsum(sizes)])
        first = 0
        while first < len(sizes):
            last = max(first + 1, int(np.searchsorted(borders, borders[first] + _STRETCH, "right")) - 1)
            stream, at = whole[borders[first]:borders[last]], borders[first:last + 1] - borders[first]
            keys, values = found[_GRAM]
            score = np.add.reduceat(values[np.searchsorted(keys, grams(stream, at))], at[:-1])
            flat, starts, ends, bounds = words(stream, at)
            keys, values = found[_WORD]
            times = values[np.searchsorted(keys, xxh64(flat, starts, ends))] if len(starts) else np.zeros(0)
            text = np.repeat(np.arange(last - first), np.diff(bounds))
            total = lambda x: np.bincount(text, x, last - first)
            rows.append(pa.table([
                pa.array(row["ids"][first:last], id_type), pa.array(row["learns"][first:last]), pa.array(np.diff(bounds)),
                pa.array(total(times > 0).astype(np.int64)), pa.array(total(np.log10(times + 0.5)).astype(float)),
                pa.array(score), pa.array([distinct] + [0] * (last - first - 1))], names))
            first, distinct = last, 0
    return pa.concat_tables(rows)


def score_texts(docs: DataFrame, learns: Column, key: str = "doc_id", text: str = "text",
                piece_bytes: int = PIECE) -> DataFrame:
    """Score every text with a model learnt from the rows where ``learns`` is true.

    Returns ``key``, ``learnt`` (took part in learning), ``n_tokens`` (words and
    one end), ``n_known`` (of those, seen in learning texts), ``train_tokens``,
    ``base_score`` (word frequencies, add-one-half smoothing) and ``score`` (this
    model), both as log10 probabilities of the lower-cased words in order.
    NULL texts count as empty: only their end is scored. Repeated rows count
    each time. Words are told apart by a 64-bit hash. Other columns are not read.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 16 + size // (2 * piece_bytes)
    id_type = source.schema["id"].dataType.simpleString()
    packed = saved(source.mapInArrow(_pieces(shards, piece_bytes), f"""
        piece string, ids array<{id_type}>, learns array<boolean>, sizes binary, stream binary, tokens long, texts long,
        short array<struct<gram: int, n: long>>,
        lists array<struct<kind: int, shard: long, keys: binary, times: binary>>"""), "packed-texts")
    totals = packed.agg(F.sum("tokens").alias("tokens"), F.sum("texts").alias("texts")).first()
    counts = packed.select(F.inline("short")).groupBy("gram").agg(F.sum("n").alias("n")).toArrow().sort_by("gram")
    short, often = counts.column("gram").to_numpy().astype(np.uint64), counts.column("n").to_numpy()
    answers = packed.select("piece", F.inline("lists")).groupBy("kind", "shard").applyInArrow(
        _answers(short, often), "piece string, kind int, keys binary, values binary, distinct long")
    tokens, ends = totals.tokens or 0, totals.texts or 0
    names = ["id", "learnt", "words", "known", "logs", "score", "distinct"]
    arrow_id = to_arrow_type(source.schema["id"].dataType)
    scored = saved(packed.select("piece", "ids", "learns", "sizes", "stream").groupBy("piece").cogroup(
        answers.groupBy("piece")).applyInArrow(
        lambda a, b: _scores(a, b, names, arrow_id),
        f"id {id_type}, learnt boolean, words long, known long, logs double, score double, distinct long"), "scores")
    distinct = scored.agg(F.sum("distinct")).first()[0] or 0
    each = float(np.log10(tokens + 0.5 * (distinct + bool(ends) + 1)))
    return scored.select(
        F.col("id").alias(key), "learnt", (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(ends + 0.5)) - (F.col("words") + 1) * each).alias("base_score"), "score")
