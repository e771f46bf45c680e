"""Nearest neighbours on the globe, in whole metres.

Every place looks for its neighbours in a grid of growing cells. Places are points on a sphere in
space, so cells are cubes and neither poles nor the date line need care. In each round a place goes to its
own cell and, along each axis, to the nearer neighbour, so that every cell sees all places up to half a
cell away. Searches whose k-th neighbour lies within that reach are done; the others go on with
cells four times as wide. The first width is chosen so that no cell is crowded.

Rows at one spot share a search, and only the k smallest ids of a spot can be among anyone's
neighbours, so a crowded spot costs no more than a quiet one. Cells with many places are searched in
blocks, each of which returns its k best; only their results are brought together by another shuffle.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import cut_lineage

EARTH_RADIUS = 6_371_000.0
CROWDED = 400
"""Places in the fullest cell of the first round, at most."""
BLOCK = 4_000
"""Places that are searched in one go."""
GROUP = 200_000
"""Places, about, in a group of blocks that one task reads at a time."""
FIRST_WIDTH = 16.0
GROWTH = 4
_AXES = ("x", "y", "z")
_FOUND = "spot long, blocks long, metres array<long>, id array<long>, price array<double>"


def _widths() -> list[float]:
    widths = [FIRST_WIDTH]
    while widths[-1] < 8 * EARTH_RADIUS:
        widths.append(widths[-1] * GROWTH)
    return widths


def _cell(width: Column | float) -> list[Column]:
    return [F.floor(F.col(axis) / width) for axis in _AXES]


def _first_width(places: DataFrame, by: str) -> int:
    """Index of the widest cells of which none holds more than ``CROWDED`` places (the smallest if all do)."""
    widths = _widths()
    sized = places.select(by, *_AXES, F.posexplode(F.array(*map(F.lit, widths))).alias("level", "width"))
    counts = sized.groupBy("level", by, *_cell(F.col("width"))).agg(F.count(F.lit(1)).alias("n"))
    fitting = counts.groupBy("level").agg(F.max("n").alias("n")).where(F.col("n") <= CROWDED)
    return fitting.agg(F.coalesce(F.max("level"), F.lit(0))).first()[0]


def _near_cells(width: float) -> Column:
    """Cells within half a width of a place: its own, and the nearer one along each axis."""
    sides = []
    for axis in _AXES:
        at = F.col(axis) / width
        own = F.floor(at)
        sides.append(F.array(own, own + F.when(at - own < 0.5, -1).otherwise(1)))
    cells = F.transform(sides[0], lambda x: F.transform(sides[1], lambda y: F.transform(
        sides[2], lambda z: F.struct(x.alias("cx"), y.alias("cy"), z.alias("cz")))))
    return F.flatten(F.flatten(cells))


def _closest(k: int, keys: list[str]):
    """The k places of a block closest to each search, by whole metres and then by id; many blocks at once."""

    def search(asked: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
        places = places.sort_values("id")
        here, there = asked[list(_AXES)].to_numpy(), places[list(_AXES)].to_numpy()
        blocks = places.groupby(keys, sort=False).indices if len(places) else {}
        ids, prices = places["id"].to_numpy(), places["price"].to_numpy()
        searches, found = [np.zeros(0, "int64")], ([], [], [])
        for key, rows in asked.groupby(keys, sort=False).indices.items() if len(asked) else ():
            near = blocks.get(key, ())
            for at in range(0, len(rows) if len(near) else 0, 256):
                some = rows[at:at + 256]
                square = sum((here[some, i][:, None] - there[near, i]) ** 2 for i in range(3))
                arc = 2 * EARTH_RADIUS * np.arcsin(np.minimum(np.sqrt(square) / (2 * EARTH_RADIUS), 1))
                # Places are in the order of their ids, so one number ranks them by distance and id.
                rank = np.floor(arc + 0.5).astype("int64") * len(near) + np.arange(len(near))
                if k < len(near):
                    rank = np.partition(rank, k - 1, axis=1)[:, :k]
                rank.sort(axis=1)
                place = near[rank % len(near)]
                searches.append(some)
                for lists, values in zip(found, (rank // len(near), ids[place], prices[place])):
                    lists.extend(values)
        row = np.concatenate(searches)
        return pd.DataFrame({
            "spot": asked["spot"].to_numpy()[row], "blocks": asked["blocks"].to_numpy()[row],
            **dict(zip(("metres", "id", "price"), found))})

    return search


def nearest_by_spot(rows: DataFrame, by: str, k: int) -> DataFrame:
    """For each spot, the ``k`` nearest rows of the same ``by``, those at the spot included.

    ``rows``: id, latitude, longitude, price and ``by``. Returns ``by``, latitude, longitude and ``near``, an array of
    (metres, id, price) in order of distance and then id; it is shorter if ``by`` has fewer rows.
    """
    spot_keys = [by, "latitude", "longitude"]
    first = Window.partitionBy(*spot_keys).orderBy("id")
    lat, lon = F.radians("latitude"), F.radians("longitude")
    offset = 2 * EARTH_RADIUS  # keeps the sphere on one side of zero, where the widest cell holds all of it
    places = cut_lineage(
        rows.select(*spot_keys, "id", F.col("price").cast("double").alias("price"), F.row_number().over(first).alias("place"))
        .where(F.col("place") <= k)
        .withColumns({
            "x": EARTH_RADIUS * F.cos(lat) * F.cos(lon) + offset,
            "y": EARTH_RADIUS * F.cos(lat) * F.sin(lon) + offset,
            "z": EARTH_RADIUS * F.sin(lat) + offset,
        }))
    spots = places.where("place = 1").select(*spot_keys, F.col("id").alias("spot"), *_AXES)
    waiting, done = spots.select("spot", by, *_AXES), []
    cell = [by, "cx", "cy", "cz"]
    widths = _widths()
    groups = 8 * places.count() // GROUP + 16
    for width in widths[_first_width(places, by):]:
        own = dict(zip(cell[1:], _cell(width)))
        asked = waiting.withColumns(own)
        near = places.select("id", "price", *_AXES, by, F.explode(_near_cells(width)).alias("c")).select(
            "id", "price", *_AXES, by, "c.*").join(asked.select(*cell).distinct(), cell, "left_semi")
        blocks = near.groupBy(*cell).agg((F.floor(F.count(F.lit(1)) / BLOCK) + 1).alias("blocks"))
        dealt = near.join(blocks, cell).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        spread = asked.join(blocks, cell).withColumn(
            "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        keys = [*cell, "block"]
        # Both sides stem from the same places; fresh aliases keep their columns apart.
        renewed = spread.select(*(F.col(c).alias(c) for c in [*keys, "blocks", "spot", *_AXES]))
        group = F.pmod(F.xxhash64(*keys), F.lit(groups)).alias("group")
        found = cut_lineage(renewed.select("*", group).groupBy("group").cogroup(
            dealt.select(*keys, "id", "price", *_AXES, group).groupBy("group")).applyInPandas(_closest(k, keys), _FOUND)
            .select("spot", "blocks", F.arrays_zip("metres", "id", "price").alias("near")))
        best = Window.partitionBy("spot").orderBy("metres", "id")
        merged = cut_lineage(
            found.where("blocks > 1").select("spot", F.inline("near"))
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
            .groupBy("spot").agg(F.sort_array(F.collect_list(F.struct("metres", "id", "price"))).alias("near")))
        lists = found.where("blocks = 1").select("spot", "near").unionByName(merged)
        # Rounding moves a place by half a metre at most; the chord is shorter than the arc.
        reach = 2 * EARTH_RADIUS * np.arcsin(min(width / 2 / (2 * EARTH_RADIUS), 1.0)) - 1
        complete = F.lit(width == widths[-1]) | (
            (F.size("near") >= k) & (F.element_at("near", -1)["metres"] <= reach))
        done.append(lists.where(complete))
        waiting = cut_lineage(waiting.join(lists.where(~complete), "spot", "left_semi"))
        if waiting.isEmpty():
            break
    return spots.select(*spot_keys, "spot").join(reduce(DataFrame.unionByName, done), "spot").drop("spot")
