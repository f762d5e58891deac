"""Toxicity by a small convolutional network over hashed words, trained in numpy.

Words are hashed to rows of an embedding table. Filters over one, two and three
words slide along the whole text, and each keeps its strongest response (max
pooling), so a short insult counts alike in a short and in a long text. A
logistic layer turns the responses into a score, which is calibrated to the
labels' real share of toxic texts; a decision threshold is set per language.

The network is trained on a bounded number of labelled texts, a parameter. The
calibration and the thresholds count every labelled text once, each scored by a
network that was not trained on it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from .tables import saved, unused_name
from .text import U64, add_columns, words, xxh64

BUCKETS = 1 << 15
WIDTHS = (1, 2, 3)
FILTERS = 8
DEPTH = 16
SAMPLE_PER_LABEL = 4000
COMMON_TOXIC = 150  # toxic texts that all languages together count for in the threshold of each
_PAD = BUCKETS
FOLDS = 4  # of the training texts; each is scored by a network trained on the other three
LOGIT_STEP = 0.01  # texts are counted by their log-odds in steps of this size
_PIECE = 1 << 19

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of each text, each text followed by as many blanks as the widest filter; and the texts' offsets."""
    flat, starts, ends, bounds = words(_LETTERS[data], offsets)
    gap = max(WIDTHS)
    at = bounds + gap * np.arange(len(bounds))
    out = np.full(at[-1], _PAD, np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    out[np.arange(len(starts)) + gap * text] = (xxh64(flat, starts, ends) % U64(BUCKETS)).astype(np.int64)
    return out, at


@dataclass
class ToxicityModel:
    """Filter responses per word (``table``), the logistic layer, and the thresholds by language."""

    table: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    thresholds: dict[str, float] = field(default_factory=dict)
    default_threshold: float = 0.5

    def responses(self, stream: np.ndarray) -> np.ndarray:
        """Each filter's response at each word; a filter starts at most one blank behind its text."""
        out, column = [], 0
        for width in WIDTHS:
            z = 0
            for step in range(width):
                part = self.table[stream, column:column + FILTERS]
                z = z + np.concatenate([part[step:], np.zeros((step, FILTERS), np.float32)])
                column += FILTERS
            out.append(z)
        return np.concatenate(out, 1)

    def pooled(self, stream: np.ndarray, at: np.ndarray) -> np.ndarray:
        z = self.responses(stream)
        for blank in range(1, max(WIDTHS)):
            z[at[1:] - blank] = -np.inf
        return np.maximum(np.maximum.reduceat(z, at[:-1]) + self.bias, 0)

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self.token_logits(*tokens(data, offsets))

    def token_logits(self, stream: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.clip(self.pooled(stream, at) @ self.weights + self.offset, -60, 60)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(data, offsets)))

    def rejected(self, score: Column, lang: Column) -> Column:
        """Whether a score reaches its language's threshold."""
        limit = F.lit(self.default_threshold)
        for name, value in self.thresholds.items():
            limit = F.when(lang == name, F.lit(value)).otherwise(limit)
        return score >= limit


def _association(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How far each word's share of toxic texts exceeds its share of clean ones, in standard errors beyond three."""
    toxic = labels == 1
    seen = [np.bincount(np.concatenate([np.unique(t) for t, y in zip(texts, toxic) if y == side] or [[0]]).astype(np.int64),
                        minlength=BUCKETS + 1) for side in (True, False)]
    n = max(1, toxic.sum()), max(1, (~toxic).sum())
    share = (seen[0] + seen[1]) / sum(n)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n[0] + 1 / n[1]))
    return np.clip((seen[0] / n[0] - seen[1] / n[1]) / error - 3, 0, 20)


def _train(texts: list[np.ndarray], labels: np.ndarray, steps: int, seed: int) -> ToxicityModel:
    """Adagrad on batches with as many toxic as clean texts, from words' association with the labels."""
    rng = np.random.default_rng(seed)
    spans = [(w, s) for w in WIDTHS for s in range(w)]
    emb = rng.normal(0, 0.1, (BUCKETS + 1, DEPTH)).astype(np.float32)
    emb[:, 0] = _association(texts, labels) / 10
    emb[_PAD] = 0
    kernel = rng.normal(0, 0.3, (DEPTH, len(spans) * FILTERS)).astype(np.float32)
    kernel[0] = np.abs(kernel[0])
    n_out = len(WIDTHS) * FILTERS
    bias, out, offset = np.zeros(n_out, np.float32), np.full(n_out, 0.3, np.float32), np.float32(-0.5)
    params = [emb, kernel, bias, out]
    squares = [np.full_like(p, 1e-3) for p in params]
    offset_square = 1e-3
    rate = 0.05
    # The kernel column block and filter output that each (width, step) feeds.
    blocks = [(i, WIDTHS.index(w), s) for i, (w, s) in enumerate(spans)]
    sides = [np.flatnonzero(labels == y) for y in (0, 1)]
    for _ in range(steps if min(map(len, sides)) else 0):
        rows = np.concatenate([rng.choice(side, 32) for side in sides])
        net = ToxicityModel(emb @ kernel, bias, out, float(offset))
        stream = np.concatenate([texts[r] for r in rows])
        at = np.concatenate([[0], np.cumsum([len(texts[r]) for r in rows])])
        z = net.responses(stream)
        best = np.stack([a + z[a:b - max(WIDTHS) + 1].argmax(0) for a, b in zip(at, at[1:])])
        raw = np.take_along_axis(z, best, 0) + bias
        pooled = np.maximum(raw, 0)
        miss = (1 / (1 + np.exp(-np.clip(pooled @ out + offset, -30, 30))) - labels[rows]) / len(rows)
        back = miss[:, None] * out * (raw > 0)
        grads = [np.zeros_like(emb), np.zeros_like(kernel), back.sum(0), miss @ pooled + 1e-4 * out]
        for i, width, step in blocks:
            cols = slice(width * FILTERS, (width + 1) * FILTERS)
            g = back[:, cols].ravel()
            word = stream[best[:, cols] + step].ravel()
            filters = np.tile(np.arange(FILTERS), len(rows)) + i * FILTERS
            np.add.at(grads[0], word, g[:, None] * kernel[:, filters].T)
            np.add.at(grads[1].T, filters, g[:, None] * emb[word])
        grads[0][_PAD] = 0
        for p, g, s in zip(params, grads, squares):
            s += g * g
            p -= rate * g / np.sqrt(s)
        offset_square += float(miss.sum()) ** 2
        offset -= rate * miss.sum() / np.sqrt(offset_square)
    return ToxicityModel((emb @ kernel).astype(np.float32), bias, out, float(offset))


def _best_threshold(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The cut between two scores with the best balance of precision and recall (F1)."""
    order = np.argsort(-scores)
    hit, all_ = np.cumsum((labels * weights)[order]), np.cumsum(weights[order])
    f1 = 2 * hit / (all_ + (labels * weights).sum())
    f1[:-1][scores[order][:-1] == scores[order][1:]] = 0
    k = int(f1.argmax())
    below = scores[order][k + 1] if k + 1 < len(order) else 0.0
    return float((scores[order][k] + below) / 2)


def _without_labels() -> ToxicityModel:
    """The model that finds no text toxic."""
    outputs = np.zeros(FILTERS * len(WIDTHS))
    return ToxicityModel(np.zeros((BUCKETS + 1, FILTERS * sum(WIDTHS)), np.float32), outputs, outputs, -60.0)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        lang: str = "lang", sample_per_label: int = SAMPLE_PER_LABEL, steps: int = 600, seed: int = 7) -> ToxicityModel:
    """Train on up to ``sample_per_label`` texts of each label, drawn by a hash of the key.

    Every labelled text counts for the calibration and the thresholds: those
    outside the training set by the network's own score, the others by that of a
    network trained without them. ``lang`` only picks the threshold; it is no
    input of a score. Each language's threshold follows its own labels, smoothed
    by those of all languages. Rows with a NULL label or key are left out; without
    both labels, or without labelled texts, every text scores 0.
    """
    marks = labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("y")).where("k is not null and y in (0, 1)")
    counts = {r.y: r.n for r in marks.groupBy("y").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return _without_labels()
    share = {y: sample_per_label / n for y, n in counts.items()}
    draw = F.pmod(F.xxhash64("k"), F.lit(1_000_000)) / 1e6
    trained = draw < F.when(F.col("y") == 1, share[1]).otherwise(share[0])
    texts = docs.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("g"))
    # Bounded by the sample size, so it can go to every task and no text is shuffled.
    found = texts.join(F.broadcast(marks.where(trained)), "k")
    sample = saved(add_columns(found, "t", "tokens binary", lambda data, offsets: [[
        x.astype(np.uint16).tobytes() for x in np.split(*(lambda s, at: (s, at[1:-1]))(*tokens(data, offsets)))]],
        ["g", "y"], _PIECE), "toxicity-sample")
    rows = sample.select("tokens", "y").orderBy("tokens", "y").collect()
    if not rows:
        return _without_labels()
    model = _train([_stream(r.tokens) for r in rows], np.array([r.y for r in rows], float), steps, seed)
    scored = _cross_scored(sample, steps, seed).union(_scored(texts, marks.where(~trained), model))
    # The number of rows is bounded by the steps between the clipped log-odds.
    return _calibrated(model, scored.groupBy("g", "y", "z").agg(F.count("*").alias("n")).orderBy("z", "y", "g").collect())


def _stream(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint16).astype(np.int64)


def _rounded(logits: np.ndarray) -> np.ndarray:
    return np.rint(logits / LOGIT_STEP).astype(np.int32)


def _cross_scored(sample: DataFrame, steps: int, seed: int) -> DataFrame:
    """Language ``g``, label ``y`` and rounded log-odds ``z`` of each training text, by a network trained on the other folds.

    Equal texts share a fold. The networks are trained side by side, a task each.
    """
    def run(part: pa.Table) -> pa.Table:
        part = part.sort_by([("tokens", "ascending"), ("y", "ascending")])
        texts = [_stream(x) for x in part["tokens"].to_pylist()]
        held, y = part["held"].to_numpy(), part["y"].to_numpy().astype(float)
        mine = np.flatnonzero(held)
        logits = np.zeros(0)
        if len(mine):
            model = _train([texts[i] for i in np.flatnonzero(~held)], y[~held], steps, seed)
            logits = np.concatenate([model.token_logits(texts[i], np.array([0, len(texts[i])])) for i in mine])
        return part.take(mine).select(["g", "y"]).append_column("z", pa.array(_rounded(logits)))

    fold = F.pmod(F.xxhash64("tokens"), F.lit(FOLDS))
    return sample.select("*", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1))).alias("fold")) \
        .withColumn("held", F.col("fold") == fold) \
        .groupBy("fold").applyInArrow(run, f"g {sample.schema['g'].dataType.simpleString()}, y int, z int")


def _scored(texts: DataFrame, marks: DataFrame, model: ToxicityModel) -> DataFrame:
    """Language ``g``, label ``y`` and rounded log-odds ``z`` of each text in ``marks``.

    Texts are scored where they lie, and only keys and scores meet the labels.
    """
    return add_columns(texts, "t", "z int", lambda data, offsets: [_rounded(model.logits(data, offsets))], ["k", "g"], _PIECE) \
        .join(marks, "k").select("g", "y", "z")


def _calibrated(model: ToxicityModel, counts: list[Row]) -> ToxicityModel:
    """``model`` with scores and thresholds that follow ``counts``, the number ``n`` of texts by ``g``, ``y`` and ``z``."""
    logits = np.array([r.z for r in counts]) * LOGIT_STEP
    y, weight = np.array([r.y for r in counts], float), np.array([r.n for r in counts], float)
    design = np.stack([logits, np.ones(len(logits))], 1)
    prior = np.array([1.0, 0.0])

    def loss(at: np.ndarray) -> float:
        z = design @ at
        return float((weight * (np.logaddexp(0, z) - y * z)).sum() + ((at - prior) ** 2).sum() / 2)

    line = prior
    for _ in range(25):  # logistic regression on the logit, by Newton steps that are halved until they help
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        hess = design.T @ (design * (weight * p * (1 - p))[:, None]) + np.eye(2)
        step = np.linalg.solve(hess, design.T @ (weight * (p - y)) + line - prior)
        size = next((h for h in 0.5 ** np.arange(30) if loss(line - h * step) < loss(line)), 0.0)
        line = line - size * step
    slope, shift = (float(x) for x in line)
    slope = max(slope, 0.05)
    model = ToxicityModel(model.table, model.bias, model.weights * slope, model.offset * slope + shift)
    scores = 1 / (1 + np.exp(-np.clip(slope * logits + shift, -60, 60)))
    model.default_threshold = _best_threshold(scores, y, weight)
    for name in sorted({r.g for r in counts if r.g is not None}):
        mine = np.array([r.g == name for r in counts])
        model.thresholds[name] = _best_threshold(scores, y, weight * (mine + COMMON_TOXIC / max(1, weight[y == 1].sum())))
    return model


def with_score(docs: DataFrame, model: ToxicityModel, out: str = "score", text: str = "text",
               keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the score of each whole text, 0 to 1; NULL counts as empty."""
    return add_columns(docs, text, f"`{out}` double", lambda data, offsets: [model.score(data, offsets)], keep, _PIECE)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose score stays below their language's threshold, columns unchanged."""
    score = unused_name("score", docs.columns)
    return with_score(docs, model, score, text) \
        .where(~F.coalesce(model.rejected(F.col(score), F.col(lang)), F.lit(False))).select(*[F.col(f"`{c}`") for c in docs.columns])
