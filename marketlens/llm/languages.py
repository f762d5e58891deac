"""Language identification by hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A run of three letters is
bound into one vector, the product of its letters' vectors rotated by their
places, and a text's vectors are bundled into their sum. Texts of one language
point the same way, so a document belongs to the language whose prototype, the
bundle of its known texts, has the highest cosine with it.

What all languages share, such as common letters, is the mean of the prototypes;
it is taken out before comparing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import add_columns, pieces

UNKNOWN = "und"
DIMENSIONS = 1024
_SCALE = 1 << 20  # bundles are summed as whole numbers, so that their order doesn't matter
_GRAMS = 1 << 13  # vectors held at a time


@cache
def _letters() -> np.ndarray:
    """Lower-case letter of every code point, 0 for all that are no letters."""
    out = np.zeros(0x110000, np.int64)
    for i in range(len(out)):
        if chr(i).isalpha():
            out[i] = ord(chr(i).lower()[0])
    return out


@cache
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def _code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, and the byte where each begins."""
    at = np.flatnonzero(data & 0xC0 != 0x80)
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
    lead = padded[at]
    points = lead.copy()
    for size, low, mask in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
        some = np.flatnonzero((lead >= low) & (lead <= low | mask))
        value = lead[some] & mask
        for k in range(1, size):
            value = value << 6 | padded[at[some] + k] & 0x3F
        points[some] = value
    return np.minimum(points, 0x10FFFF), at


def bundles(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bundle of each text, one row of length 1 per text; all zeros for texts without letters.

    A word's border counts as a letter, so beginnings and endings have vectors of their own.
    """
    n = len(offsets) - 1
    points, at = _code_points(data)
    letters = _letters()[points]
    where = np.flatnonzero(letters)
    owner, letters = np.searchsorted(offsets, at[where], "right") - 1, letters[where]
    joined = (np.diff(where) == 1) & (np.diff(owner) == 0)
    before, after = np.zeros_like(letters), np.zeros_like(letters)
    before[1:], after[:-1] = letters[:-1] * joined, letters[1:] * joined
    grams = before << 42 | letters << 21 | after
    kinds, which = np.unique(grams, return_inverse=True)
    out = np.zeros((n, DIMENSIONS), np.float32)
    for first in range(0, len(kinds), _GRAMS):
        some = kinds[first:first + _GRAMS]
        bound = np.ones((len(some), DIMENSIONS), np.int8)
        for place, shift in enumerate((42, 21, 0)):
            codes, row = np.unique(some >> shift & 0x1FFFFF, return_inverse=True)
            bound *= np.stack([np.roll(_letter_vector(int(c)), place) for c in codes])[row]
        here = (which >= first) & (which < first + len(some))
        counts = np.bincount(owner[here] * len(some) + which[here] - first, minlength=n * len(some))
        out += counts.reshape(n, len(some)).astype(np.float32) @ bound.astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    """A prototype per language: ``names`` and rows of ``prototypes``."""

    names: list[str]
    prototypes: np.ndarray

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and cosine (0 to 1) of each text."""
        texts = bundles(data, offsets)
        known = texts.any(axis=1)
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        shared = self.prototypes.mean(axis=0) if len(self.names) > 1 else np.zeros(DIMENSIONS)
        cosines = _unit(texts - shared) @ _unit(self.prototypes - shared).T
        best = cosines.argmax(axis=1)
        score = np.where(known, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0)
        return [self.names[b] if k else UNKNOWN for b, k in zip(best, known)], score.astype(float)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn a prototype from all texts of each language in ``docs``; rows without a language are skipped.

    Each text weighs the same, however long. The driver receives one vector per language.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for a, b, data, offsets in pieces(batch.column("text")):
                coded = batch.column("lang").slice(a, b - a).dictionary_encode()
                vectors = np.rint(bundles(data, offsets) * _SCALE).astype(np.int64)
                for k, name in enumerate(coded.dictionary.to_pylist()):
                    sums[name] = sums.get(name, 0) + vectors[coded.indices.to_numpy() == k].sum(axis=0)
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "bundle": [v.tolist() for v in sums.values()]})

    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(F.col("lang").isNotNull())
    sums = known.mapInArrow(bundle, "lang string, bundle array<long>").select("lang", F.posexplode("bundle")) \
        .groupBy("lang", "pos").agg(F.sum("col").alias("value")).groupBy("lang") \
        .agg(F.array_sort(F.collect_list(F.struct("pos", "value")))["value"].alias("bundle")).orderBy("lang").collect()
    rows = [(r.lang, np.array(r.bundle, float)) for r in sums if any(r.bundle)]
    return LanguageModel([name for name, _ in rows], _unit(np.array([v for _, v in rows]).reshape(-1, DIMENSIONS)))


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", out: str = "lang_pred", score: str = "score",
                  keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the most similar language of each whole text and its cosine.

    Texts that are NULL or have no letter get ``und`` and 0; so does every text
    if the model knows no language. ``keep`` names the columns to carry along
    (default: all); ``out`` and ``score`` must not be among them.
    """
    return add_columns(docs, text, f"`{out}` string, `{score}` double", model.predict, keep)
