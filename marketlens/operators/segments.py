"""Customer segments that the purchase history itself supports.

People are clustered by how recently, how often and for how much they bought
(k-means). Every number of segments from 2 to 10 is tried, and the one stays at
which people fit their own segment best compared with the next one.

Starting points come from a grid over the features: its cells with their numbers
of people are a summary of bounded size, on which many starts are tried in the
driver. The people themselves are then assigned and averaged by Spark. All sums
are taken over whole numbers, so the order of the rows changes nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import materialize

FEATURES = ("recency_days", "total_orders", "total_revenue")
COUNTS = range(2, 11)
GRID = 32  # cells per feature, so 32,768 at most
STARTS = 5
_UNIT = 10 ** 9  # features are kept as billionths

Centres = dict[int, np.ndarray]


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None]) ** 2).sum(axis=2)


def _fit(distances: np.ndarray) -> np.ndarray:
    near = np.sort(distances, axis=1)
    return np.where(near[:, 1] > 0, 1 - near[:, 0] / np.maximum(near[:, 1], 1e-300), 0)


def grid_centres(points: np.ndarray, people: np.ndarray) -> Centres:
    """For each number of segments, the centres that fit the weighted ``points`` best of several starts."""
    found: Centres = {}
    for k in COUNTS:
        best = -2.0
        for start in range(STARTS if len(points) >= k else 0):
            draw = np.random.default_rng(start)
            centres = points[[draw.choice(len(points), p=people / people.sum())]]
            while len(centres) < k:  # far points are likelier to be the next centre
                weight = _distances(points, centres).min(axis=1) * people
                centres = np.vstack([centres, points[draw.choice(len(points), p=weight / weight.sum())]])
            for _ in range(50):
                own = _distances(points, centres).argmin(axis=1)
                size = np.bincount(own, people, minlength=k)
                moved = np.stack([np.bincount(own, people * x, minlength=k) for x in points.T], axis=1) / np.maximum(size, 1)[:, None]
                moved[size == 0] = centres[size == 0]
                if np.allclose(moved, centres, atol=1e-12):
                    break
                centres = moved
            fit = (_fit(_distances(points, centres)) * people).sum() / people.sum()
            if fit > best + 1e-9:
                best, found[k] = fit, centres[np.lexsort(centres.T[::-1])]
    return found


# Distances are written as SQL text: hundreds of column objects would take longer to build than to run.

def _apart(centres: np.ndarray) -> str:
    """The squared distances from the features ``x0``, ``x1``, ``x2`` to each centre, as an array."""
    return "array(" + ", ".join(" + ".join(f"pow(x{i} - ({float(v)!r}D), 2)" for i, v in enumerate(c)) for c in centres) + ")"


def _nearest(centres: np.ndarray) -> Column:
    """Number of the nearest centre, from 0; the first of equally near ones."""
    return F.expr(f"array_min(transform({_apart(centres)}, (d, i) -> struct(d, i))).i")


def _fit_of(segment: str, means: np.ndarray) -> Column:
    """(b - a) / max(a, b): squared distance a to the own segment's mean, b to the nearest other one."""
    own, other = f"get({_apart(means)}, {segment})", f"array_min(transform({_apart(means)}, (d, i) -> if(i = {segment}, null, d)))"
    return F.expr(f"coalesce(try_divide({other} - {own}, greatest({own}, {other})), 0D)")


def automatic_segments(behavior: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``customer_unique_id``, ``segment`` and ``fit`` of each row of ``customer_behavior``; and ``segments``, ``mean_fit`` of each number tried.

    Features are ln(1 + x), scaled to mean 0 and deviation 1; NULL and negative
    values count as 0. If all people are alike, they form segment 1 with fit 0.
    """
    whole = [F.round(F.log1p(F.greatest(F.coalesce(F.col(f).cast("double"), F.lit(0.0)), F.lit(0.0))) * _UNIT).cast("long").alias(f) for f in FEATURES]
    people = materialize(behavior.select("customer_unique_id", *whole))
    exact = [F.col(f).cast("decimal(20,0)") for f in FEATURES]
    row = people.agg(F.count("*"), *[F.sum(x) for x in exact], *[F.sum(x * x) for x in exact],
                     *[F.min(f) for f in FEATURES], *[F.max(f) for f in FEATURES]).first()
    n, sums, squares, low, high = row[0], *(row[i:i + 3] for i in (1, 4, 7, 10))
    spread = [float(n * int(q) - int(s) ** 2) ** 0.5 / n if n and a < b else 0.0 for q, s, a, b in zip(squares, sums, low, high)]
    tried = people.sparkSession.createDataFrame([], "segments int, mean_fit double")
    if not any(spread):
        return people.select("customer_unique_id", F.lit(1).alias("segment"), F.lit(0.0).alias("fit")), tried

    mean = [int(s) / n for s in sums]
    scale = [1 / s if s else 0.0 for s in spread]
    people = people.select("*", *[((F.col(f) - F.lit(m)) * F.lit(s)).alias(f"x{i}") for i, (f, m, s) in enumerate(zip(FEATURES, mean, scale))])
    cell = [F.floor((F.col(f) - a) * GRID / (b - a + 1)).alias(f"_{f}") for f, a, b in zip(FEATURES, low, high)]

    def averages(rows: DataFrame, by: list) -> dict:
        """Mean features and number of people per group."""
        found = rows.groupBy(*by).agg(F.count("*"), *[F.sum(x) for x in exact]).collect()
        return {tuple(r[:len(by)]): (np.array([(int(s) / r[len(by)] - m) * z for s, m, z in zip(r[len(by) + 1:], mean, scale)]), r[len(by)])
                for r in sorted(found)}

    cells = list(averages(people, cell).values())
    centres = grid_centres(np.array([p for p, _ in cells]), np.array([c for _, c in cells], float))

    def assigned(centres: Centres) -> DataFrame:
        """Each person with their segment at every number of segments."""
        return people.select("*", F.inline(F.array(*[F.struct(F.lit(k).alias("k"), _nearest(c).alias("segment"))
                                                     for k, c in centres.items()])))

    def means(centres: Centres) -> Centres:
        found = averages(assigned(centres), ["k", "segment"])
        return {k: np.stack([found[k, i][0] if (k, i) in found else c[i] for i in range(len(c))]) for k, c in centres.items()}

    centres = means(centres)
    final = means(centres)
    placed = people.select("*", *[_nearest(c).alias(f"in_{k}") for k, c in centres.items()])
    per_count = placed.select(*[F.avg(_fit_of(f"in_{k}", m)) for k, m in final.items()]).first()
    fits = [(k, float(f)) for k, f in zip(final, per_count)]
    best = max(fits, key=lambda x: (round(x[1], 9), -x[0]))[0]
    segment = f"in_{best}"
    return placed.select("customer_unique_id", (F.col(segment) + 1).cast("int").alias("segment"), _fit_of(segment, final[best]).alias("fit")), \
        people.sparkSession.createDataFrame(fits, tried.schema)
