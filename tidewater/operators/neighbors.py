"""Nearest-neighbour joins and the density-adaptive classifier built on them.

Exact k-nearest-neighbour join in blocks of bounded size:

1. Training points are dealt into groups of about ``GROUP`` points and queries into parts, whose
   number grows as the square root of the number of queries. Every pair of a group and a part is
   one piece of work, so a point travels once per part or group and not once per near cell.
2. Within a piece, the training points are halved across their widest direction until they form
   cells of at most ``CELL`` points. The k-th distance in a query's nearest cell is an upper bound
   on its true k-th distance. By the triangle inequality no point of a cell is nearer than
   dist(query, centre) - radius, which rules out cells.
3. The distances to the other cells come from matrix products in single precision, which only
   choose candidates, with a margin for rounding. Candidates are compared in double precision, and each piece
   returns the k best per query (ties by training id). The best of all pieces are the answer.

In many dimensions few cells can be ruled out, so the work still grows with queries times training
points, but a pair costs about a nanosecond.

The approximate join shrinks the bound by which cells are ruled out, so it visits fewer of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import cut_lineage

EPS_WEIGHT = 1e-5
GROUP = 200_000
CELL = 1_000
CANDIDATES = 2_000_000
"""Candidates that a piece of work holds before it keeps the best of them only."""
ROUNDING = np.float32(4e-6)
"""More than the relative error of a squared distance from a product in single precision."""
NEIGHBOR_SCHEMA = "query_id long, rank int, neighbor_id long, distance double, label string"
_CAND_SCHEMA = "query_id long, neighbor_id long, distance double, label string"


def valid_points(points: DataFrame, dims: int = 20, features: str = "features") -> Column:
    """A point is valid when its feature array holds ``dims`` non-null numbers."""
    f = F.col(features)
    return f.isNotNull() & (F.size(f) == dims) & F.forall(f, lambda x: x.isNotNull())


def _matrix(rows: pa.Table) -> np.ndarray:
    values = rows["features"].combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between matching rows."""
    return np.sqrt(sum(np.square(x - y) for x, y in zip(a.T, b.T)))


def _first_copies(points: np.ndarray, fold: np.ndarray, k: int) -> np.ndarray:
    """Row numbers without those that have ``k`` equal rows of their fold before them."""
    rows = np.ascontiguousarray(np.column_stack([points, fold]) + 0.0)
    kinds = np.unique(rows.view(f"V{rows.shape[1] * 8}").ravel(), return_inverse=True)[1]
    order = np.argsort(kinds, kind="stable")
    starts = np.searchsorted(kinds[order], kinds[order])
    return np.sort(order[np.arange(len(order)) - starts < k])


def _cells(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each cell: halves across the widest direction, and so on."""
    done, waiting = [], [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= CELL:
            done.append(rows)
            continue
        some = points[rows[:: len(rows) // CELL]]
        widest = np.linalg.eigh(np.cov(some.T).reshape(points.shape[1], -1))[1][:, -1]
        half = len(rows) // 2
        order = np.argpartition(points[rows] @ widest, half)
        waiting += [rows[order[:half]], rows[order[half:]]]
    return done


class _Cell:
    """Some training points around their centre, ready for products with queries."""

    def __init__(self, rows: np.ndarray, points: np.ndarray):
        self.rows = rows
        self.centre = points[rows].mean(axis=0)
        near = (points[rows] - self.centre).astype("float32")
        squares = np.square(near).sum(axis=1)
        self.radius = np.sqrt(float(squares.max())) * (1 + 1e-5)
        self.factors = np.column_stack([near, np.ones_like(squares), squares * (1 - ROUNDING)]).T.copy()

    def _products(self, queries: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """Squared distances less squared bounds, never too high, for some queries at a time."""
        with np.errstate(over="ignore", invalid="ignore"):
            near = (queries - self.centre).astype("float32")
            rest = np.square(near).sum(axis=1) * (1 - ROUNDING) - np.square(bounds.astype("float32")) * (1 + ROUNDING)
            left = np.column_stack([-2 * near, rest, np.ones_like(rest)])
            room = np.empty((256, len(self.rows)), "float32")
            for at in range(0, len(left), 256):
                some = left[at:at + 256]
                yield np.matmul(some, self.factors, out=room[:len(some)])

    def within(self, queries: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's and a training point's row that may be within the query's bound."""
        near, found = np.zeros((256, len(self.rows)), bool), []
        for i, part in enumerate(self._products(queries, bounds)):
            np.greater(part, 0, out=near[:len(part)])
            np.logical_not(near[:len(part)], out=near[:len(part)])
            near[len(part):] = False
            # Hits are rare, so look for them eight at a time.
            eights = np.flatnonzero(near.ravel().view("uint64"))
            at, place = np.nonzero(near.reshape(-1, 8)[eights])
            found.append(eights[at] * 8 + place + i * near.size)
        query, point = np.divmod(np.concatenate(found), len(self.rows))
        return query, self.rows[point]

    def first_bounds(self, queries: np.ndarray, query_fold: np.ndarray, fold: np.ndarray, k: int) -> np.ndarray:
        """For each query, a distance within which the cell has ``k`` points of other folds; infinite if it has fewer."""
        if len(self.rows) < k:
            return np.full(len(queries), np.inf)
        squares = []
        for i, part in enumerate(self._products(queries, np.zeros(len(queries)))):
            part[query_fold[i * 256:i * 256 + 256, None] == fold[self.rows]] = np.inf
            squares.append(np.partition(part, k - 1, axis=1)[:, k - 1].astype("float64"))
        size = np.square(queries - self.centre).sum(axis=1) + self.radius**2
        return np.sqrt(np.maximum(np.concatenate(squares), 0) + 4 * float(ROUNDING) * size)


def _search(queries: np.ndarray, query_fold: np.ndarray, points: np.ndarray, fold: np.ndarray,
            cells: list[_Cell], k: int, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, training row, distance) of each query's ``k`` nearest points; earlier rows win ties."""
    apart = np.stack([_distances(queries, c.centre[None]) for c in cells], axis=1)
    home = apart.argmin(axis=1)
    bounds = np.full(len(queries), np.inf)
    for i, cell in enumerate(cells):
        own = np.flatnonzero(home == i)
        if len(own):
            bounds[own] = cell.first_bounds(queries[own], query_fold[own], fold, k)
    best = (np.zeros(0, "int64"), np.zeros(0, "int64"), np.zeros(0))
    waiting, size = [], 0
    for i, cell in enumerate(cells):
        chosen = np.flatnonzero((apart[:, i] * (1 - 1e-9) - cell.radius <= bounds * scale) | (home == i))
        for at in range(0, len(chosen), 2_048):
            some = chosen[at:at + 2_048]
            query, point = cell.within(queries[some], bounds[some])
            query = some[query]
            other = query_fold[query] != fold[point]
            waiting.append((query[other], point[other]))
            size += len(query)
            # Looking back after each doubling of the cells seen keeps the candidates few.
            last = at + 2_048 >= len(chosen)
            if size > CANDIDATES or last and (i + 1 == len(cells) or i > 2 and i & (i + 1) == 0):
                best = _best(best, waiting, queries, points, k, bounds)
                waiting, size = [], 0
    return _best(best, waiting, queries, points, k, bounds)


def _best(best: tuple, waiting: list, queries: np.ndarray, points: np.ndarray, k: int, bounds: np.ndarray) -> tuple:
    """The ``k`` best per query of earlier and waiting candidates; tightens the ``bounds``."""
    if not waiting:
        return best
    query, point = (np.concatenate(x) for x in zip(*waiting))
    distance = _distances(queries[query], points[point])
    near = distance <= bounds[query]
    query, point, distance = (np.concatenate([x, y[near]]) for x, y in zip(best, (query, point, distance)))
    order = np.lexsort((point, distance, query))
    query, point, distance = query[order], point[order], distance[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    bounds[query[rank == k - 1]] = distance[rank == k - 1]
    return query[rank < k], point[rank < k], distance[rank < k]


def _nearest(k: int, scale: float):
    """The ``k`` nearest training points of one group for each query of one part."""

    def search(train: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(train) and len(asked):
            train = train.sort_by("point_id")
            points, fold = _matrix(train), train["fold"].to_numpy()
            rows = np.flatnonzero(np.isfinite(points).all(axis=1))
            rows = rows[_first_copies(points[rows], fold[rows], k)]
            points, fold = points[rows], fold[rows]
            cells = [_Cell(c, points) for c in _cells(points)] if len(rows) else []
            # In mixed order, the first cells are a sample of all.
            cells = [cells[i] for i in np.random.default_rng(0).permutation(len(cells))]
            queries, query_fold = _matrix(asked), asked["fold"].to_numpy()
            usable = np.flatnonzero(np.isfinite(queries).all(axis=1)) if cells else rows[:0]
            for at in range(0, len(usable), 16_384):
                some = usable[at:at + 16_384]
                query, point, distance = _search(queries[some], query_fold[some], points, fold, cells, k, scale)
                found.append((some[query], rows[point], distance))
        query, point, distance = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, "int64"),) * 3
        return pa.table({
            "query_id": asked["query_id"].take(pa.array(query)), "neighbor_id": train["point_id"].take(pa.array(point)),
            "distance": pa.array(distance, pa.float64()), "label": train["label"].take(pa.array(point))})

    return search


def _rank(cands: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    ranked = cands.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int"), "neighbor_id", "distance", "label")


def knn_join(train: DataFrame, queries: DataFrame, k: int, exact: bool = True,
             bound_scale: float = 0.75, apart: str | None = None) -> DataFrame:
    """The k training points nearest to each query, rank 1 nearest (ties by training id).

    ``train``: point_id, features, label. ``queries``: point_id, features.
    With ``exact=False`` a query only visits cells that could hold a point within
    ``bound_scale`` times its first bound: fewer cells, and neighbours near the edge
    of the k-ball may be missed. Distances reported are always exact.
    ``apart`` names an integer column of both inputs, such as a fold number: a query then skips
    the training points that share its value. Points with infinite or NaN features are nobody's neighbours.
    Raises ``ValueError`` when the training set is empty.
    """
    n_train = train.count()
    if n_train == 0:
        raise ValueError("the training set is empty")
    groups = math.ceil(n_train / GROUP)
    parts = math.ceil(math.sqrt(queries.count()) / 50) or 1
    folds = (F.col(apart), F.col(apart)) if apart else (F.lit(0), F.lit(1))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("point_id"), F.lit(n)).cast("int")
    dealt = train.select(deal(groups).alias("group"), every(parts).alias("part"), "point_id", "features", "label",
                         folds[0].cast("int").alias("fold"))
    # Both sides may stem from the same points; a fresh alias keeps their features apart.
    asked = queries.select(every(groups).alias("group"), deal(parts).alias("part"), F.col("point_id").alias("query_id"),
                           F.col("features").alias("features"), folds[1].cast("int").alias("fold"))
    # One partition per piece of work, more or less, as each takes seconds.
    pieces = groups * parts
    spread = lambda df: df.repartition(pieces, "group", "part").groupBy("group", "part")
    found = spread(dealt).cogroup(spread(asked)).applyInArrow(_nearest(k, 1.0 if exact else float(bound_scale)), _CAND_SCHEMA)
    return cut_lineage(_rank(found, k))


# ---------------------------------------------------------------- adaptive classifier


def local_density(neighbors: DataFrame, base_k: int | Column = 3, max_k: int | Column = 20,
                  by: Sequence[str] = ()) -> DataFrame:
    """Density over the first ``base_k`` neighbours and the neighbour count it implies.

    With ``by``, each query is looked at once per value of these columns; the two settings may be among them.
    """
    per_q = neighbors.groupBy("query_id", *by).agg(
        F.avg(F.when(F.col("rank") <= base_k, 1.0 / (F.col("distance") + EPS_WEIGHT))).alias("density"),
        F.count(F.lit(1)).alias("__found"))
    k = F.floor(base_k * (1 + F.log1p(1.0 / (F.col("density") + EPS_WEIGHT))))
    k = F.least(F.greatest(k, F.lit(base_k)), F.lit(max_k))
    k = F.least(k, F.col("__found"))
    return per_q.select("query_id", *by, "density", k.cast("int").alias("adaptive_k"))


def weighted_vote(neighbors: DataFrame, ks: DataFrame, k_col: str = "adaptive_k",
                  by: Sequence[str] = ()) -> DataFrame:
    """Label with the largest sum of 1 / (d + 1e-5) among each query's first k neighbours.

    Ties go to the label with the nearest member, then to the smaller label. With ``by``, ``ks`` has a row
    per query and value of these columns, and all of them vote over the same neighbours.
    """
    keys = ["query_id", *by]
    j = neighbors.join(ks.select(*keys, k_col), "query_id").where(F.col("rank") <= F.col(k_col))
    scores = j.groupBy(*keys, k_col, "label").agg(
        F.sum(1.0 / (F.col("distance") + EPS_WEIGHT)).alias("__score"), F.min("rank").alias("__best"))
    w = Window.partitionBy(*keys).orderBy(F.desc("__score"), F.asc("__best"), F.asc("label"))
    return scores.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).select(
        *keys, F.col(k_col).cast("int").alias("k"), F.col("label").alias("prediction"))


def majority_vote(neighbors: DataFrame, k: int = 5) -> DataFrame:
    """Most frequent label among the first ``k`` neighbours; ties to the smallest label."""
    counts = neighbors.where(F.col("rank") <= k).groupBy("query_id", "label").agg(
        F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy("query_id").orderBy(F.desc("__n"), F.asc("label"))
    return counts.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).select(
        "query_id", F.col("label").alias("prediction"))


def adaptive_knn(train: DataFrame, queries: DataFrame, base_k: int = 3, max_k: int = 20) -> DataFrame:
    """Density-adaptive, distance-weighted kNN: one (point_id, k, prediction) per query."""
    nb = knn_join(train, queries, max_k)
    ks = local_density(nb, base_k, max_k)
    return weighted_vote(nb, ks).select(F.col("query_id").alias("point_id"), "k", "prediction")


def fixed_knn(train: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Baseline classifier: unweighted majority of the ``k`` nearest training points."""
    nb = knn_join(train, queries, k)
    return majority_vote(nb, k).select(F.col("query_id").alias("point_id"), "prediction")
