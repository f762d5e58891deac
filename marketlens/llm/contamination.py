"""Benchmark passages in a corpus, found through unedited runs and verified by edit distance.

Edits cut a passage into runs of characters that stay as they were. How long the
longest one is depends on the passage's length and on the share of edits. From
these and a target recall follows the run length that an item is looked up by,
at every position of the item and of each text, so that neither spaces nor
scripts matter.

A shared run only makes a candidate. The part of the item around it is aligned
with the text first, for many candidates at once, and then the whole item; its
edit distance decides.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cached_property
from itertools import islice
from math import sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import unused_name
from .text import U64, add_columns, words

SIMILARITY = 0.8
RECALL = 0.97  # of passages with as many edits as the similarity allows, at random places
RUNS = (16, 12, 8, 6, 5, 4, 3, 2, 1)  # lengths to look up
WHOLE_WORDS = 48  # items under so many bytes must begin and end with a word, in scripts with spaces
ITEMS_AT_ONCE = 5000
_PART = 64  # bytes aligned at once, one bit each
_GAP = 2 * _PART + 2
_BATCH = 4096
_PIECE = 1 << 19
_TABLE = 20

_TEXT = np.arange(256, dtype=np.uint8)
_TEXT[[b for b in range(128) if not chr(b).isalnum()]] = 32


def run_length(size: int, limit: int, recall: float = RECALL) -> int:
    """The longest of ``RUNS`` that stays unedited in ``size`` bytes with ``limit`` edits, at the rate ``recall``."""
    share = limit / size
    for run in RUNS:
        if run <= -(-(size - limit) // (limit + 1)):
            return run  # so many edits cannot cut every run of this length
        if run <= size:
            missed = [1.0] * run + [1 - (1 - share) ** run]
            for n in range(run + 1, size + 1):
                missed.append(missed[-1] - share * (1 - share) ** run * missed[n - run - 1])
            if 1 - missed[size] >= recall:
                return run
    return RUNS[-1]


def edits(pattern: bytes, text: bytes) -> int:
    """Least edit distance between ``pattern`` and any part of ``text`` (bit-parallel)."""
    m = len(pattern)
    mask, top = (1 << m) - 1, 1 << (m - 1)
    where: dict[int, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        where[c] |= 1 << i
    plus, minus, score, best = mask, 0, m, m
    for c in text:
        same = where.get(c, 0)
        down = same | minus
        across = (((same & plus) + plus) ^ plus) | same
        up, low = minus | (~(across | plus) & mask), plus & across
        score += bool(up & top) - bool(low & top)
        best = min(best, score)
        up, low = up << 1 & mask, low << 1 & mask
        plus, minus = (low | ~(down | up)) & mask, up & down
    return best


def _runs(data: np.ndarray, length: int) -> np.ndarray:
    """A key of the ``length`` bytes from each position; ``data`` ends with 16 more bytes."""
    eight = np.ndarray(len(data) - 8, "<u8", data, strides=(1,))
    n = len(data) - 16
    if length <= 8:
        return (eight[:n] << U64(64 - 8 * length)) * U64(0x9E3779B97F4A7C15)
    key = eight[:n] * U64(0x9E3779B97F4A7C15)
    return (key ^ (key >> U64(32)) ^ eight[length - 8:n + length - 8]) * U64(0xC2B2AE3D27D4EB4F)


class Index:
    """The runs of a block of items, and the parts of the items around them."""

    def __init__(self, items: list[tuple], similarity: float = SIMILARITY, recall: float = RECALL):
        self.items = [(k, t) for k, t in ((k, _normal(t)) for k, t in items) if t]
        self.limits = [int((1 - similarity) * len(t) + 1e-9) for _, t in self.items]
        share = 1 - similarity
        # A part may hold more than its share of the edits: three standard deviations.
        most = min(_PART - 1, int(_PART * share + 3 * sqrt(_PART * share * (1 - share))))
        parts, found = [], defaultdict(list)
        for i, ((_, t), limit) in enumerate(zip(self.items, self.limits)):
            run = run_length(len(t), limit, recall)
            at = np.arange(len(t) - run + 1)
            keys = _runs(np.frombuffer(t + bytes(16), np.uint8), run)[:len(at)]
            if len(t) <= _PART:
                edge = [b" " if len(t) < WHOLE_WORDS and c < 128 else b"" for c in (t[0], t[-1])]
                begins, which = np.array([-len(edge[0])]), np.zeros(len(at), int)
                parts.append((i, edge[0] + t + edge[1], int(begins[0]), limit))
            else:
                begins = np.minimum(np.arange(0, len(t) - _PART // 2, _PART // 2), len(t) - _PART)
                which = np.clip((at + run // 2 - _PART // 4) // (_PART // 2), 0, len(begins) - 1)
                parts += [(i, t[b:b + _PART], b, min(limit, most)) for b in begins.tolist()]
            found[run].append((keys, which + len(parts) - len(begins), at - begins[which]))
        self.parts = [p[1] for p in parts]
        self.item_of, self.begins, self.allowed = (np.array([p[k] for p in parts], np.int64) for k in (0, 2, 3))
        self.tables = []
        for run, rows in found.items():
            keys, part, offset = (np.concatenate(x) for x in zip(*rows))
            order = np.argsort(keys, kind="stable")
            known = np.zeros(1 << _TABLE, bool)
            known[keys >> U64(64 - _TABLE)] = True
            self.tables.append((run, keys[order], part[order], offset[order], known))

    @cached_property
    def masks(self) -> np.ndarray:
        """For each part and byte, the places of that byte in the part. Made where it is used, as it is large."""
        out = np.zeros((len(self.parts), 256), np.uint64)
        letters = np.frombuffer(b"".join(p.ljust(_PART, b"\0") for p in self.parts), np.uint8).reshape(-1, _PART)
        for i in range(_PART):  # byte 0 stands in no item; its places behind a part's end change nothing
            out[np.arange(len(out)), letters[:, i]] |= U64(1 << i)
        return out.ravel()

    def _aligned(self, data: np.ndarray, part: np.ndarray, place: np.ndarray) -> np.ndarray:
        """``edits`` of each part with the text around its place, for all at once."""
        sizes = np.array([len(p) for p in self.parts])[part]
        row, slack, one = part * 256, int(self.allowed.max()), U64(1)
        top = (sizes - 1).astype(np.uint64)
        plus, minus = np.full(len(part), ~U64(0)), np.zeros(len(part), np.uint64)
        score, at = sizes.astype(np.int64), place - slack
        best = score.copy()
        for _ in range(int(sizes.max()) + 2 * slack):
            same = self.masks[row + data[at]]
            down = same | minus
            across = (((same & plus) + plus) ^ plus) | same
            up, low = minus | ~(across | plus), plus & across
            score += ((up >> top) & one).view(np.int64)
            score -= ((low >> top) & one).view(np.int64)
            np.minimum(best, score, out=best)
            up, low = up << one, low << one
            plus, minus = low | ~(down | up), up & down
            at += 1
        return best

    def _candidates(self, data: np.ndarray):
        """Arrays of parts and the places in ``data`` where they would begin, ``_BATCH`` or fewer at a time."""
        for run, keys, part, offset, known in self.tables:
            key = _runs(data, run)
            at = np.flatnonzero(known[(key >> U64(64 - _TABLE)).view(np.int64)])
            low, high = np.searchsorted(keys, key[at], "left"), np.searchsorted(keys, key[at], "right")
            at, low, n = at[high > low], low[high > low], (high - low)[high > low]
            total = np.cumsum(n)
            cuts = np.searchsorted(total, np.arange(0, total[-1] if len(n) else 0, 1 << 20)).tolist() + [len(n)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                rows = np.arange(n[a:b].sum()) + np.repeat(low[a:b] - np.cumsum(n[a:b]) + n[a:b], n[a:b])
                both = np.unique((np.repeat(at[a:b], n[a:b]) - offset[rows]) * len(self.parts) + part[rows])
                for k in range(0, len(both), _BATCH):
                    yield both[k:k + _BATCH] % len(self.parts), both[k:k + _BATCH] // len(self.parts)

    def found(self, data: np.ndarray, offsets: np.ndarray) -> list[list[dict]]:
        """For each text the items in it: ``item`` and ``edits``."""
        flat, starts, ends, bounds = words(_TEXT[data], offsets)
        out: list[dict] = [{} for _ in range(len(offsets) - 1)]
        full = np.flatnonzero(np.diff(bounds))
        if not len(full) or not self.items:
            return [[] for _ in out]
        # Texts stand between spaces, too far apart for one alignment to reach two of them.
        first, last = starts[bounds[full]], ends[bounds[full + 1] - 1]
        begin = _GAP + np.concatenate([[0], np.cumsum(last - first + _GAP)[:-1]])
        end = begin + last - first
        apart = np.zeros(end[-1] + _GAP + 16, np.uint8)
        apart[begin - 1] = apart[end] = 32
        for a, b, c, d in zip(begin.tolist(), end.tolist(), first.tolist(), last.tolist()):
            apart[a:b] = flat[c:d]
        for part, place in self._candidates(apart):
            near = self._aligned(apart, part, place)
            good = np.flatnonzero(near <= self.allowed[part])
            # The end of a text is nearer to its parts than the begin of the next one.
            texts = np.searchsorted(end, place[good] - 1)
            for p, at, n, d in zip(part[good].tolist(), place[good].tolist(), near[good].tolist(), texts.tolist()):
                i, mine = int(self.item_of[p]), out[full[d]]
                item, limit = self.items[i][1], self.limits[i]
                if len(item) > _PART:
                    at -= int(self.begins[p])
                    tried = (i, at // (limit + 1))
                    if mine.get(i) == 0 or tried in mine:
                        continue
                    mine[tried] = None
                    n = edits(item, apart[max(begin[d], at - limit):max(begin[d], min(end[d], at + len(item) + limit))].tobytes())
                if n <= limit:
                    mine[i] = min(n, mine.get(i, n))
        return [[{"item": self.items[i][0], "edits": n} for i, n in sorted((i, n) for i, n in x.items() if n is not None)]
                for x in out]


def _normal(text: str | None) -> bytes:
    data = np.frombuffer((text or "").encode(), np.uint8)
    flat, starts, ends, _ = words(_TEXT[data], np.array([0, len(data)]))
    return flat[starts[0]:ends[-1]].tobytes() if len(starts) else b""


def with_items(docs: DataFrame, items: DataFrame, out: str = "items", item_key: str = "item_id", item_text: str = "text",
               text: str = "text", keep: list[str] | None = None, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with the benchmark items that each whole text contains, as an array of ``item`` and ``edits``.

    Case, punctuation and white space do not count. A text contains an item if
    some part of it is within ``1 - similarity`` edits for each of the item's
    bytes; of items with as many edits as that, the share ``RECALL`` is found. Items come to the driver in blocks of ``ITEMS_AT_ONCE`` and each block
    is held against all texts. NULL and empty items and texts match nothing.
    """
    kind = items.schema[item_key].dataType.simpleString()
    rows = items.select(item_key, item_text).toLocalIterator()
    made, keep = [], docs.columns if keep is None else keep
    result = docs.select(*dict.fromkeys([*keep, text]))
    while block := [tuple(r) for r in islice(rows, ITEMS_AT_ONCE)]:
        index = Index(block, similarity)
        made.append(f"{out}{len(made)}" if made else out)
        result = add_columns(result, text, f"`{made[-1]}` array<struct<item: {kind}, edits: int>>",
                             lambda data, offsets, index=index: [index.found(data, offsets)], None, _PIECE)
    empty = F.array().cast(f"array<struct<item: {kind}, edits: int>>")
    every = F.concat(*[F.col(f"`{c}`") for c in made]) if made else empty
    return result.select(*[F.col(f"`{c}`") for c in keep], every.alias(out))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark item in their text, columns unchanged."""
    found = unused_name("items", docs.columns)
    return with_items(docs, items, found, text=text).where(F.size(found) == 0).select(*[F.col(f"`{c}`") for c in docs.columns])
