"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Vectors are searched with an R-tree packed by sort-tile-recursion: rows are sorted by one coordinate and
cut into slabs, each slab by the next coordinate, and so on; the label is the first. Every node
keeps the smallest box around its vectors. From a box follows an interval that holds the inner products
of an anchor with everything inside, so a search visits the most promising boxes first and
leaves out those outside its score window or strictly below the k-th score so far.

The tree's upper part cuts the collection into tiles. Its cuts come from a sample of at most ``SAMPLE``
rows, which also gives every search a first bound on its k-th score; all rows are indexed and the result is
exact. Each tile is dealt into parts of bounded size, and a task packs the lower part of the tree over one
part and answers the searches sent there.

Scores are integers: a vector's components are scaled and rounded down first. Rows take no part if their
label or vector is null, a component is null or not finite, or so large that a score could pass 2^53. Only vectors of equal length are compared. Of rows that share an id, one counts, with the smallest
label and vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import read_table, saved

SAMPLE = 20_000
"""Rows that place the cuts and give first bounds, at most."""
TILES = 512
"""Tiles at most; the boxes of all are sent to every task."""
TILE_ROWS = 4096
"""Rows wanted in a tile."""
PART_ROWS = 65_536
"""Rows that one task indexes at a time."""
SEARCHES = 50_000
"""Searches that one task answers at a time."""
LEAF_ROWS = 128
SCALE = 256


def _slabs(wanted: int, axis: int) -> int:
    """Slabs to cut into by one coordinate if ``wanted`` nodes are left to make; labels go first."""
    return min(wanted, 16 if axis < 0 else max(2, round(wanted ** (1 / 3))))


def _coordinate(label: np.ndarray, x: np.ndarray, rows: np.ndarray, axis: int) -> np.ndarray:
    return label[rows] if axis < 0 or not x.shape[1] else x[rows, axis % x.shape[1]]


def pack_tree(label: np.ndarray, x: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf: sorted and cut by the label first, then by one coordinate after the other."""
    leaves, open_ = [], [(np.arange(len(label)), -1)]
    while open_:
        rows, axis = open_.pop()
        if len(rows) <= LEAF_ROWS:
            leaves.append(rows)
            continue
        rows = rows[np.argsort(_coordinate(label, x, rows, axis), kind="stable")]
        slabs = _slabs(-(-len(rows) // LEAF_ROWS), axis)
        open_ += [(slab, axis + 1) for slab in np.array_split(rows, slabs)]
    return leaves


def tile_cuts(label: np.ndarray, x: np.ndarray, tiles: int) -> list[tuple[int, int, np.ndarray, list[int]]]:
    """The tree's upper part, from a sample: for each cut its node, coordinate, borders and new nodes."""
    cuts, open_, last = [], [(0, np.arange(len(label)), -1, tiles)], 0
    while open_:
        node, rows, axis, wanted = open_.pop()
        if wanted < 2 or len(rows) < 2:
            continue
        values = _coordinate(label, x, rows, axis)
        order = np.argsort(values, kind="stable")
        parts = np.array_split(order, _slabs(min(wanted, len(rows)), axis))
        nodes = list(range(last + 1, last + 1 + len(parts)))
        last = nodes[-1]
        cuts.append((node, axis, np.array([values[part[0]] for part in parts[1:]]), nodes))
        open_ += [(n, rows[part], axis + 1, wanted // len(parts)) for n, part in zip(nodes, parts)]
    return cuts


def tile_of(cuts: list, label: np.ndarray, x: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """The tile of each row. Values on equal borders are spread over the slabs these separate."""
    tile = np.zeros(len(label), np.int64)
    for node, axis, borders, nodes in cuts:
        rows = np.flatnonzero(tile == node)
        values = _coordinate(label, x, rows, axis)
        first, last = np.searchsorted(borders, values, "left"), np.searchsorted(borders, values, "right")
        tile[rows] = np.array(nodes)[first + spread[rows] % (last - first + 1)]
    return tile


@dataclass
class Boxes:
    """The boxes of nodes: bounds of the vectors, and of the labels."""

    low: np.ndarray
    high: np.ndarray
    first_label: np.ndarray
    last_label: np.ndarray

    @classmethod
    def around(cls, label: np.ndarray, x: np.ndarray, nodes: list[np.ndarray]) -> Boxes:
        of = lambda values, pick: np.array([pick(values[rows], axis=0) for rows in nodes])
        return cls(of(x, np.min), of(x, np.max), of(label, np.min), of(label, np.max))

    def worth(self, search: Searches, least: np.ndarray) -> np.ndarray:
        """Highest score that each search can find in each box; -inf where it finds nothing."""
        up, down = np.maximum(search.x, 0), np.minimum(search.x, 0)
        most = up @ self.high.T + down @ self.low.T
        fewest = up @ self.low.T + down @ self.high.T
        inside = (self.first_label <= search.label[:, None]) & (search.label[:, None] <= self.last_label)
        uniform = inside & (self.first_label == self.last_label)
        useful = np.where(search.same[:, None], inside, ~uniform)
        useful &= (fewest <= search.high[:, None]) & (most >= least[:, None])
        return np.where(useful, np.minimum(most, search.high[:, None]), -np.inf)


@dataclass
class Searches:
    """Anchors with what each looks for: rows of the same or of another label, scored in a window."""

    id: np.ndarray
    label: np.ndarray
    x: np.ndarray
    same: np.ndarray
    low: np.ndarray
    high: np.ndarray


def best_first(
    search: Searches, id: np.ndarray, label: np.ndarray, x: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows for each search: its number, the row's number, and the score, best first.

    All searches advance together: each looks into its best box not yet seen and is done when that can't
    reach its k-th score.
    """
    leaves = pack_tree(label, x) if len(label) else []
    least = search.low.astype(np.float64)
    none = np.zeros(0, np.int64)
    who, row, score = none, none, np.zeros(0)
    if not leaves or not len(search.id):
        return who, row, score
    worth = Boxes.around(label, x, leaves).worth(search, least)
    queue = np.argsort(-worth, axis=1, kind="stable")
    going = np.arange(len(search.id))
    for turn in range(len(leaves)):
        box = queue[going, turn]
        best = worth[going, box]
        open_ = (best > -np.inf) & (best >= least[going])
        going, box = going[open_], box[open_]
        if not len(going):
            break
        found = [(who, row, score)]
        order = np.argsort(box, kind="stable")
        for some in np.split(order, np.flatnonzero(np.diff(box[order])) + 1):
            rows, ask = leaves[box[some[0]]], going[some]
            scores = search.x[ask] @ x[rows].T
            fits = (scores >= least[ask, None]) & (scores <= search.high[ask, None])
            fits &= (label[rows] == search.label[ask, None]) == search.same[ask, None]
            fits &= id[rows] != search.id[ask, None]
            i, j = np.nonzero(fits)
            found.append((ask[i], rows[j], scores[i, j]))
        who, row, score = map(np.concatenate, zip(*found))
        order = np.lexsort((id[row], -score, who))
        who, row, score = who[order], row[order], score[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        least[who[place == k - 1]] = score[place == k - 1]
        who, row, score = who[place < k], row[place < k], score[place < k]
    return who, row, score


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows; doubles, since products of the scaled integers fit them."""
    flat = pa.chunked_array(column.chunks if isinstance(column, pa.ChunkedArray) else [column]).combine_chunks()
    return flat.flatten().to_numpy().astype(np.float64).reshape(len(flat), -1)


def _searches(table: pa.Table) -> Searches:
    columns = (table[c].to_numpy() for c in ("label", "same", "low", "high"))
    label, same, low, high = columns
    return Searches(table["anchor_id"].to_numpy(), label, _matrix(table["x"]), same.astype(bool), low, high)


def _by_length(batch: pa.RecordBatch) -> dict[int, pa.Table]:
    table = pa.Table.from_batches([batch])
    length = pc.list_value_length(table["x"])
    return {n: table.filter(pc.equal(length, n)) for n in pc.unique(length).to_pylist()}


def scaled_points(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """Columns ``id``, ``label`` and ``x`` of the rows that take part; ``x`` is scaled and rounded down."""
    x = F.transform("vector", lambda v: F.floor(v.cast("double") * scale))
    # A product of two vectors stays below 2^53 and is exact as a double.
    small = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v.cast("double") * scale) < F.sqrt(2.0**53 / F.size("vector"))))
    valid = rows.filter(F.col("label").isNotNull() & F.col("vector").isNotNull()).filter(small)
    one = valid.groupBy("id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), x.cast("array<int>").alias("x"))).alias("row"))
    return one.select("id", "row.*")


class VectorIndex:
    """An R-tree over a table with columns ``id``, ``label`` and ``x`` (integers): tiles and their boxes."""

    def __init__(self, points: DataFrame):
        spark = points.sparkSession
        points = saved(points, "vectors")
        total = points.count()
        share = F.lit(int(2**31 * min(1.0, 0.9 * SAMPLE / max(total, 1))))
        sample = points.filter(F.pmod(F.xxhash64("id"), F.lit(2**31)) < share).toArrow()
        tiles = min(TILES, total // TILE_ROWS + 1)
        self.sample = {}
        cuts = {}
        for batch in sample.combine_chunks().to_batches():
            for length, table in _by_length(batch).items():
                id, label, x = table["id"].to_numpy(), table["label"].to_numpy(), _matrix(table["x"])
                self.sample[length] = id, label, x.astype(np.int32)
                cuts[length] = tile_cuts(label, x, tiles)
        known = spark.sparkContext.broadcast(cuts)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for length, table in _by_length(batch).items():
                    spread = table["spread"].to_numpy()
                    tile = tile_of(known.value.get(length, []), table["label"].to_numpy(), _matrix(table["x"]), spread)
                    placed = table.append_column("length", pa.array(np.full(len(tile), length), pa.int32()))
                    yield from placed.append_column("tile", pa.array(tile)).to_batches()

        spread = F.pmod(F.xxhash64("id", F.lit("spread")), F.lit(2**31))
        placed = points.withColumn("spread", spread).mapInArrow(
            place, "id long, label long, x array<int>, spread long, length int, tile long"
        )
        near = placed.repartition("length", "tile", F.col("spread") % 16).sortWithinPartitions("length", "tile")
        self.rows = saved(near, "vector-tiles")
        box = "length int, tile long, n long, low array<double>, high array<double>, first_label long, last_label long"
        boxes = self.rows.mapInArrow(_box_batches, box).groupBy("length", "tile").applyInArrow(_join_boxes, box)
        self.boxes = boxes.toArrow()

    def search(self, searches: DataFrame, number: int, k: int) -> DataFrame:
        """The ``k`` best rows for each of about ``number`` searches, with ``place`` from 1.

        ``searches`` has the columns ``anchor_id``, ``tag``, ``label``, ``x``, ``same``, ``low`` and ``high``;
        ``anchor_id`` and ``tag`` name a search. Adds ``found_id`` and ``score`` to these and ``high``.
        """
        blocks = number // SEARCHES + 1
        told = searches.sparkSession.sparkContext.broadcast((self.sample, self.boxes))

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sample, boxes = told.value
            for batch in batches:
                for length, table in _by_length(batch).items():
                    search = _searches(table)
                    least = search.low.copy()
                    if length in sample:
                        id, label, x = sample[length]
                        who, _, score = best_first(search, id, label, x.astype(np.float64), k)
                        last = np.flatnonzero(np.bincount(who, minlength=len(least)) == k)
                        least[last] = score[np.searchsorted(who, last, "right") - 1]
                    tiles = boxes.filter(pc.equal(boxes["length"], length))
                    if not len(tiles):
                        continue
                    around = Boxes(_matrix(tiles["low"]), _matrix(tiles["high"]), *(tiles[c].to_numpy() for c in ("first_label", "last_label")))
                    i, j = np.nonzero(around.worth(search, least) > -np.inf)
                    parts = tiles["n"].to_numpy()[j] // PART_ROWS + 1
                    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                    i, j = np.repeat(i, parts), np.repeat(j, parts)
                    sent = table.set_column(table.column_names.index("low"), "low", pa.array(least)).take(i)
                    sent = sent.append_column("length", tiles["length"].take(j)).append_column("tile", tiles["tile"].take(j))
                    yield from sent.append_column("part", pa.array(part)).to_batches()

        names = ["anchor_id", "tag", "label", "x", "same", "low", "high"]
        kinds = "anchor_id long, tag long, label long, x array<int>, same boolean, low long, high long, block long"
        sent = (
            searches.select(*names, F.pmod(F.xxhash64("anchor_id", "tag"), F.lit(blocks)).alias("block"))
            .mapInArrow(send, kinds + ", length int, tile long, part long")
            .groupBy("length", "tile", "part", "block")
        )
        sizes = searches.sparkSession.createDataFrame(self.boxes.select(["length", "tile", "n"]))
        rows = (
            self.rows.join(F.broadcast(sizes), ["length", "tile"])
            .withColumn("part", F.col("spread") % (F.floor(F.col("n") / PART_ROWS) + 1))
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
            .select("id", "label", "x", "length", "tile", "part", "block")
            .groupBy("length", "tile", "part", "block")
        )

        def answer(asked: pa.Table, rows: pa.Table) -> pa.Table:
            found = []
            if len(asked) and len(rows):
                id, label, x = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["x"])
                for at in range(0, len(asked), 2048):
                    some = asked.slice(at, 2048)
                    who, row, score = best_first(_searches(some), id, label, x, k)
                    told = some.select(["anchor_id", "tag", "high"]).take(who)
                    told = told.append_column("found_id", pa.array(id[row]))
                    found.append(told.append_column("score", pa.array(score.astype(np.int64))))
            return pa.concat_tables(found) if found else answer_schema.empty_table()

        answer_schema = pa.schema({c: pa.int64() for c in ("anchor_id", "tag", "high", "found_id", "score")})
        best = Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "found_id")
        return (
            sent.cogroup(rows)
            .applyInArrow(answer, "anchor_id long, tag long, high long, found_id long, score long")
            .withColumn("place", F.row_number().over(best))
            .filter(F.col("place") <= k)
        )


def _box_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for length, table in _by_length(batch).items():
            tile, label, x = table["tile"].to_numpy(), table["label"].to_numpy(), _matrix(table["x"])
            for t in np.unique(tile):
                rows = tile == t
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "length": length,
                            "tile": t,
                            "n": int(rows.sum()),
                            "low": x[rows].min(axis=0),
                            "high": x[rows].max(axis=0),
                            "first_label": label[rows].min(),
                            "last_label": label[rows].max(),
                        }
                    ],
                    BOX_SCHEMA,
                )


def _join_boxes(boxes: pa.Table) -> pa.Table:
    joined = {
        "length": boxes["length"][0].as_py(),
        "tile": boxes["tile"][0].as_py(),
        "n": pc.sum(boxes["n"]).as_py(),
        "low": _matrix(boxes["low"]).min(axis=0),
        "high": _matrix(boxes["high"]).max(axis=0),
        "first_label": pc.min(boxes["first_label"]).as_py(),
        "last_label": pc.max(boxes["last_label"]).as_py(),
    }
    return pa.Table.from_pylist([joined], BOX_SCHEMA)


BOX_SCHEMA = pa.schema(
    {
        "length": pa.int32(),
        "tile": pa.int64(),
        "n": pa.int64(),
        "low": pa.list_(pa.float64()),
        "high": pa.list_(pa.float64()),
        "first_label": pa.int64(),
        "last_label": pa.int64(),
    }
)


def mine_hard_negatives(rows: DataFrame, anchors: Column, k: int = 5, least_percent: int = 80) -> DataFrame:
    """Per anchor and positive, the first ``k`` rows of other labels in the positive's score window.

    ``rows`` has the columns ``id``, ``label`` and ``vector``; ``anchors`` selects the anchors. An anchor's positives are
    its first ``k`` other rows of the same label. Higher scores come first, then smaller ids. A negative
    scores at most as high as the positive, and at least ``least_percent`` hundredths of that.
    """
    index = VectorIndex(scaled_points(rows))
    asking = index.rows.filter(anchors).select(F.col("id").alias("anchor_id"), "label", "x")
    number = asking.count()
    widest = F.lit(2**53)
    positives = index.search(
        asking.select("*", F.lit(0).cast("long").alias("tag"), F.lit(True).alias("same"), (-widest).alias("low"), widest.alias("high")),
        number,
        k,
    )
    # The smallest integer whose hundredfold is at least that share of the positive's score.
    low = -F.floor(-F.col("score") * least_percent / 100)
    windows = positives.select("anchor_id", F.col("found_id").alias("tag"), low.cast("long").alias("low"), F.col("score").alias("high"))
    asked = asking.join(windows.filter("low <= high"), "anchor_id").withColumn("same", F.lit(False))
    return index.search(asked, number * k, k).select(
        "anchor_id",
        F.col("tag").alias("positive_id"),
        F.col("place").cast("int").alias("rank"),
        F.col("found_id").alias("negative_id"),
        F.col("high").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def hard_negatives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; one label in seven is taken to be off by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, tables_dir, "embeddings")
    return mine_hard_negatives(
        rows.select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector")),
        F.col("id") % 100 == 0,
    )
