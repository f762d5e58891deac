"""BPE encoding and decoding with a minimal acyclic transducer for frequent words.

Encoding a word means merging its characters step by step, always the pair that
comes first in the tokenizer's merge list. For frequent words, those that the
vocabulary holds whole, the result is worked out once and compiled into an
automaton that shares both beginnings and endings; a word's number in it leads
to its ids. Spark's file service copies the automaton to every executor, where
all Python workers map the same file into memory. Words that it does not hold
are merged exactly.
"""

from __future__ import annotations

import heapq
import json
import mmap
import os
import tempfile
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructType

from .text import pieces

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
WORD_END = "</w>"
_CACHED_WORDS = 200_000
_LONG_WORD = 100


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Ids, merges and special tokens of a tokenizer file of the lower-casing, word-end kind."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        pairs = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(pairs)}
        self.made = [new for _, _, new in pairs]
        letters = byte_letters()
        self.inner = [ids[c] for c in letters]
        self.last = [ids[c + WORD_END] for c in letters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (ids | self.special).items()}
        byte_of = {c: b for b, c in enumerate(letters)}
        self.whole_words = sorted(bytes(byte_of[c] for c in t[:-len(WORD_END)]) for t in ids
                                  if t.endswith(WORD_END) and len(t) > len(WORD_END) + 1)

    def merged(self, word: bytes) -> list[int]:
        """Ids of one word: merges by rank, then from left to right."""
        ids = [self.inner[b] for b in word[:-1]] + [self.last[word[-1]]]
        return self._merged_long(ids) if len(ids) > _LONG_WORD else self._merged_short(ids)

    def _merged_short(self, ids: list[int]) -> list[int]:
        """Looks through all pairs for each merge, which is quickest for words of usual length."""
        rank_of, never = self.ranks.get, len(self.made)
        ranks = list(map(rank_of, zip(ids, ids[1:]), repeat(never)))
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            ids[i:i + 2] = [self.made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), never)
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), never)
        return ids

    def _merged_long(self, ids: list[int]) -> list[int]:
        """The same merges from a queue, whose cost hardly grows with the word."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if (rank := self.ranks.get((ids[i], ids[j]))) is not None:
                heapq.heappush(queue, (rank, i, ids[i], ids[j]))

        for i in range(len(ids) - 1):
            offer(i, i + 1)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j] = self.made[rank], -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
                offer(i, after[i])
            if before[i] >= 0:
                offer(before[i], i)
        return [i for i in ids if i >= 0]


def compile_lexicon(words: list[bytes], outputs: list[list[int]]) -> bytes:
    """Minimal acyclic automaton of the ascending ``words``, with each word's ids, as one block of bytes.

    States are built along the current word and, once complete, replaced by an
    equal one if there is one. Every edge knows how many words precede it among
    its state's, so a walk adds up to the word's number.
    """
    known: dict[tuple, int] = {}
    states: list[tuple] = []  # (final, ((label, target), ...))
    path: list[list] = [[False, []]]

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, edges = path.pop()
            state = (final, tuple(edges))
            if state not in known:
                known[state] = len(states)
                states.append(state)
            path[-1][1][-1] = (path[-1][1][-1][0], known[state])

    previous = b""
    for word in words:
        common = len(os.path.commonprefix([previous, word]))
        close(common)
        for byte in word[common:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        previous = word
    close(0)
    states.append((path[0][0], tuple(path[0][1])))
    size: list[int] = []
    first, labels, targets, skipped = [0], bytearray(), [], []
    for final, edges in states:
        total = int(final)
        for label, target in edges:
            labels.append(label)
            targets.append(target)
            skipped.append(total)
            total += size[target]
        size.append(total)
        first.append(len(targets))
    at = np.cumsum([0] + [len(x) for x in outputs])
    parts = [np.array([f for f, _ in states]), first, targets, skipped, at, [i for x in outputs for i in x]]
    parts = [np.asarray(p, "<i4") for p in parts]
    head = np.array([len(p) for p in parts] + [len(labels)], "<i4")
    return head.tobytes() + b"".join(p.tobytes() for p in parts) + bytes(labels)


class Lexicon:
    """A compiled lexicon, mapped into memory."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.file = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        view = memoryview(self.file)
        sizes, at, parts = view[:28].cast("i").tolist(), 28, []
        for n in sizes[:-1]:
            parts.append(view[at:at + 4 * n].cast("i"))
            at += 4 * n
        self.final, self.first, self.targets, self.skipped, self.at, self.ids = parts
        self.labels = at

    def find(self, word: bytes) -> list[int] | None:
        """The word's ids, or None if the lexicon does not hold it."""
        state, number = len(self.final) - 1, 0
        for i in range(len(word)):
            edge = self.file.find(word[i:i + 1], self.labels + self.first[state], self.labels + self.first[state + 1])
            if edge < 0:
                return None
            number += self.skipped[edge - self.labels]
            state = self.targets[edge - self.labels]
        return self.ids[self.at[number]:self.at[number + 1]].tolist() if self.final[state] else None


class KnownWords(dict):
    """Ids of recent words as little-endian bytes; a word not seen yet is looked up in the lexicon, else merged."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None):
        super().__init__()
        self.vocabulary, self.lexicon = vocabulary, lexicon

    def __missing__(self, word: str) -> bytes:
        raw = word.encode()
        ids = self.lexicon.find(raw) if self.lexicon else None
        if len(self) >= _CACHED_WORDS:
            self.clear()
        found = self[word] = array("I", self.vocabulary.merged(raw) if ids is None else ids).tobytes()
        return found


class Encoder:
    """Encodes whole texts; remembers recent words."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        self.special = vocabulary.special
        self.split = regex.compile(SPLIT)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.recent = KnownWords(vocabulary, lexicon)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        out = []
        for part in self.marks.split(text) if self.marks and "<|" in text else [text]:
            if part in self.special:
                out.append(array("I", [self.special[part]]).tobytes())
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            out.append(b"".join(map(self.recent.__getitem__, self.split.findall(part.lower()))))
        return b"".join(out)


def lexicon_file(docs: DataFrame, vocabulary: Vocabulary) -> str:
    """Compile the lexicon and hand it to Spark's file service; returns the name executors know it by."""
    with tempfile.NamedTemporaryFile(prefix="lexicon-", suffix=".bin", delete=False) as f:
        f.write(compile_lexicon(vocabulary.whole_words, [vocabulary.merged(w) for w in vocabulary.whole_words]))
    docs.sparkSession.sparkContext.addFile(f.name)
    return os.path.basename(f.name)


def encode(docs: DataFrame, tokenizer_file: str, out: str = "tokens", text: str = "text",
           keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the ids of each whole text in the binary column ``out``: little-endian unsigned 32-bit integers.

    NULL counts as empty and has no ids. ``keep`` names the columns to carry along (default: all).
    """
    vocabulary = Vocabulary(tokenizer_file)
    name = lexicon_file(docs, vocabulary)
    keep = docs.columns if keep is None else keep
    source = docs.select(*[docs[f"`{c}`"] for c in keep], docs[f"`{text}`"].alias("\0text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, Lexicon(SparkFiles.get(name)))
        for batch in batches:
            for a, b, _, _ in pieces(batch.column(len(keep))):
                part = batch.slice(a, b - a)
                ids = [encoder.encode(t or "") for t in part.column(len(keep)).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in range(len(keep))] + [pa.array(ids, pa.binary())],
                                                 [*keep, out])

    return source.mapInArrow(run, StructType(source.schema.fields[:-1]).add(out, BinaryType()))


def decode(encoded: DataFrame, tokenizer_file: str, tokens: str = "tokens", out: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids: the tokens with a space between, word ends marked, as this kind decodes."""
    names = Vocabulary(tokenizer_file).tokens
    schema = StructType([*encoded.schema.fields]).add(out, StringType())
    at = encoded.columns.index(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, _, _ in pieces(batch.column(at), 8 << 20):
                part = batch.slice(a, b - a)
                texts = [" ".join(map(names.__getitem__, array("I", ids or b""))) for ids in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays(part.columns + [pa.array(texts, pa.string())], schema.names)

    return encoded.mapInArrow(run, schema)
