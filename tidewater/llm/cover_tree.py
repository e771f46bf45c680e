"""Near-duplicate vectors by cosine similarity with cover trees.

On unit vectors a cosine threshold is a distance threshold, so balls can be compared instead of
vectors. A cover tree nests balls whose radii halve from level to level; every node knows how
far its own vectors really reach. Two trees are walked together: a pair of nodes is dropped as
soon as their centres are further apart than both reaches and the threshold allow, and only
pairs of leaves compare vectors. Nothing within the threshold is lost, and nothing beyond it
passes, as the cosine of every reported pair has been computed.

Spark spreads the work: the top of the tree, built on a bounded sample, cuts the vectors into
cells and the cells into blocks of at most about ``BLOCK`` vectors. A vector is sent only to
cells within its reach, and each pair of blocks is walked by one task. Where vectors lie too far
apart for balls to separate them, leaves stay large and are compared by matrix products.

Equal vectors are compared once and counted as often as they occur. Vectors of each length have
cells of their own and are compared among themselves. Vectors that are null, zero, or hold null or
non-finite components link with nothing.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from tidewater.llm.components import connected_components
from tidewater.llm.text import read_table
from tidewater.session import cut_lineage

BLOCK = 4096
LEAF = 64
SAMPLE = 2048
MAX_CELLS = 64
SLACK = 1e-9
"""Added to all bounds, so that rounding never drops a pair."""


@dataclass
class Node:
    """A ball: its centre, how far its rows reach from it, the rows, and the balls inside."""

    centre: np.ndarray
    reach: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def build_tree(x: np.ndarray, rows: np.ndarray, radius: float = 2.0) -> Node:
    """Cover tree over the given rows of ``x``, all within ``radius`` of the first.

    When half the radius would leave most rows in balls of their own, those rows stay together in
    one leaf.
    """
    centre = x[rows[0]]
    reach = float(np.linalg.norm(x[rows] - centre, axis=1).max()) + SLACK
    node = Node(centre, reach, rows)
    if len(rows) <= LEAF or reach <= 2 * SLACK:
        return node
    while radius > reach:
        radius /= 2
    balls, lone, rest = [], [], rows
    while len(rest) and len(lone) < 128:
        near = np.linalg.norm(x[rest] - x[rest[0]], axis=1) <= radius
        (balls if near.sum() >= LEAF // 4 else lone).append(rest[near])
        rest = rest[~near]
    lone = np.concatenate([*lone, rest]) if lone or len(rest) else rest
    if len(lone) == len(rows):
        return node
    node.children = [build_tree(x, ball, radius) for ball in balls]
    if len(lone):
        reach = float(np.linalg.norm(x[lone] - x[lone[0]], axis=1).max()) + SLACK
        node.children.append(Node(x[lone[0]], reach, lone))
    return node


def close_leaves(a: Node, b: Node, distance: float) -> list[tuple[Node, Node]]:
    """Pairs of leaves of two trees, or of one tree with itself, that may hold close vectors."""
    found, waiting = [], [(a, b)]
    while waiting:
        a, b = waiting.pop()
        if a is not b and np.linalg.norm(a.centre - b.centre) > a.reach + b.reach + distance + SLACK:
            continue
        if a is b and a.children:
            waiting += [(p, q) for i, p in enumerate(a.children) for q in a.children[i:]]
        elif a.children and (a.reach >= b.reach or not b.children):
            waiting += [(p, b) for p in a.children]
        elif b.children:
            waiting += [(a, q) for q in b.children]
        else:
            found.append((a, b))
    return found


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Row and column pairs that connect whatever the boolean matrix connects.

    Few links are returned as they are, many as a spanning forest.
    """
    if np.count_nonzero(linked) <= sum(linked.shape):
        return list(zip(*(i.tolist() for i in np.nonzero(linked)), strict=True))
    links, sides = [], (linked, linked.T)
    new = [linked.any(1), linked.any(0)]
    while new[0].any():
        start = int(new[0].argmax())
        new[0][start] = False
        waiting = deque([(0, start)])
        while waiting:
            side, i = waiting.popleft()
            reached = np.flatnonzero(sides[side][i] & new[1 - side])
            new[1 - side][reached] = False
            links += [(i, int(j)) if side == 0 else (int(j), i) for j in reached]
            waiting += [(1 - side, int(j)) for j in reached]
    return links


def _join_blocks(cosine: float):
    """Links between the vectors of two blocks, or within one block, as a function of their table."""
    distance = float(np.sqrt(max(0.0, 2 - 2 * cosine)))

    def join(table: pa.Table) -> pa.Table:
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        first = table["first"].to_numpy()
        x = unit_rows(table["embedding"])
        counts = np.zeros(len(node), np.int64)
        links: list[tuple[int, int]] = []
        sides = [np.flatnonzero(first), np.flatnonzero(~first)]
        if table["low"][0] == table["high"][0]:
            tree = build_tree(x, sides[0])
            pairs = close_leaves(tree, tree, distance)
        elif len(sides[0]) and len(sides[1]):
            pairs = close_leaves(build_tree(x, sides[0]), build_tree(x, sides[1]), distance)
        else:
            pairs = []
        for a, b in pairs:
            linked = x[a.rows] @ x[b.rows].T >= cosine
            if a is b:
                np.fill_diagonal(linked, False)
            else:
                counts[b.rows] += copies[a.rows] @ linked
            if linked.any():
                counts[a.rows] += linked @ copies[b.rows]
                links += [(int(node[a.rows[i]]), int(node[b.rows[j]])) for i, j in forest(linked)]
        some = np.flatnonzero(counts)
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table(
            {
                "a": np.concatenate([node[some], ends[:, 0]]),
                "b": np.concatenate([node[some], ends[:, 1]]),
                "links": np.concatenate([counts[some], np.zeros(len(ends), np.int64)]),
            }
        )

    return join


def unit_rows(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1 in double precision."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True) if len(x) else x


def by_length(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each length that occurs, the places of the vectors that have it, and their unit rows."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        yield length, at, unit_rows(vectors if len(at) == len(lengths) else vectors.take(pa.array(at)))


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Distances between unit rows and centres."""
    return np.sqrt(np.maximum(0, 2 - 2 * x @ centres.T))


def comparable(vector: str) -> Column:
    """Whether a vector has a direction: not null, all components finite, some not zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def sample_cells(points: DataFrame, counts: dict[int, int]) -> dict[int, np.ndarray]:
    """Centres of the cells for each vector length, given how many vectors have it.

    A length with few vectors has one cell, whose centre may lie anywhere.
    """
    centres = {length: np.eye(1, length) for length in counts}
    shares = [F.lit(x) for length, n in counts.items() if n > LEAF for x in (length, SAMPLE / n)]
    if shares:
        share = F.try_element_at(F.create_map(*shares), F.size("embedding"))
        sample: dict[int, list] = {}
        for row in points.filter(F.xxhash64("node") / F.lit(2.0**64) + 0.5 < share).select("embedding").collect():
            sample.setdefault(len(row["embedding"]), []).append(row["embedding"])
        centres |= {length: largest_balls(np.array(rows, float)) for length, rows in sample.items()}
    return centres


def largest_balls(x: np.ndarray) -> np.ndarray:
    """Centres of at most ``MAX_CELLS`` balls at the top of a tree over the rows of ``x``."""
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    leaves = [build_tree(x, np.arange(len(x)))]
    while inner := [n for n in leaves if n.children]:
        widest = max(inner, key=lambda n: n.reach)
        if len(leaves) + len(widest.children) > MAX_CELLS:
            break
        leaves = [n for n in leaves if n is not widest] + widest.children
    return np.array([n.centre for n in leaves])


def similar_vectors(points: DataFrame, cosine: float) -> DataFrame:
    """Rows ``a``, ``b``, ``links`` for distinct vectors ``node``, ``embedding``, ``copies``.

    Rows with positive ``links`` count a vector's partners, copies included; the others are links
    that join everything linked.
    """
    lengths = points.groupBy(F.size("embedding").alias("length")).count().collect()
    if not lengths:
        return points.select(F.col("node").alias("a"), F.col("node").alias("b"), F.col("copies").alias("links"))
    centres = sample_cells(points, {r["length"]: r["count"] for r in lengths})
    first_cell, cell_count = {}, 0
    for length, own_centres in centres.items():
        first_cell[length] = cell_count
        cell_count += len(own_centres)
    near = StructType([StructField("cell", IntegerType()), StructField("away", DoubleType())])

    def nearest(vectors: pa.Array) -> pa.Array:
        cell, away = np.zeros(len(vectors), np.int32), np.zeros(len(vectors))
        for length, at, x in by_length(vectors):
            far = distances(x, centres[length])
            cell[at], away[at] = first_cell[length] + far.argmin(1), far.min(1)
        return pa.StructArray.from_arrays([pa.array(cell), pa.array(away)], names=["cell", "away"])

    celled = cut_lineage(points.withColumn("near", F.arrow_udf(nearest, near)("embedding")))
    cells = celled.groupBy("near.cell").agg(F.max("near.away").alias("reach"), F.count("*").alias("n")).collect()
    reach = np.full(cell_count, -np.inf)
    blocks = np.ones(cell_count, int)
    for c in cells:
        reach[c["cell"]], blocks[c["cell"]] = c["reach"], -(-c["n"] // BLOCK)
    limit = reach + np.sqrt(2 - 2 * cosine) + 1e-6

    def within(vectors: pa.Array) -> pa.Array:
        cells: list[list[int]] = [[] for _ in range(len(vectors))]
        for length, at, x in by_length(vectors):
            first = first_cell[length]
            own_limit = limit[first : first + len(centres[length])]
            for i, far in zip(at.tolist(), distances(x, centres[length]), strict=True):
                cells[i] = (first + np.flatnonzero(far <= own_limit)).tolist()
        return pa.array(cells, pa.list_(pa.int32()))

    partners = F.arrow_udf(within, ArrayType(IntegerType()))("embedding")
    block_count = F.array(*(F.lit(int(b)) for b in blocks))
    place = lambda cell, block: F.shiftleft(cell.cast("long"), 32) + block
    own = place(F.col("near.cell"), F.pmod(F.xxhash64("node"), F.get(block_count, F.col("near.cell"))))
    sent = (
        celled.select("node", "copies", "embedding", own.alias("own"), F.explode(partners).alias("cell"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.get(block_count, F.col("cell")) - 1)))
        .withColumn("other", place(F.col("cell"), F.col("block")))
        .select(
            "node",
            "copies",
            "embedding",
            (F.col("own") <= F.col("other")).alias("first"),
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
        )
    )
    return sent.groupBy("low", "high").applyInArrow(_join_blocks(cosine), "a long, b long, links long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Rows ``id``, ``n_links`` and ``component_id`` for rows ``id``, ``embedding``."""
    keyed = vectors.select("id", "embedding", F.when(comparable("embedding"), F.xxhash64("embedding")).alias("node"))
    points = keyed.filter("node is not null").groupBy("node").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("id").alias("first_id")
    )
    points = cut_lineage(points)
    found = cut_lineage(similar_vectors(points.select("node", "embedding", "copies"), cosine))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.filter("links = 0").select("a", "b")).withColumnRenamed("component", "group")
    described = (
        points.select("node", "copies", "first_id")
        .join(links, "node", "left")
        .join(groups, "node", "left")
        .withColumn("group", F.coalesce("group", "node"))
    )
    smallest = described.groupBy("group").agg(F.min("first_id").alias("component_id"))
    per_node = described.join(smallest, "group").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    return keyed.select("id", "node").join(per_node, "node", "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def embedding_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, near-duplicate group and representative of every embedding."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), "embedding")
    return near_duplicate_vectors(vectors).select(
        F.col("id").alias("vec_id"),
        "n_links",
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
