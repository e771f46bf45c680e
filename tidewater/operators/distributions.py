"""The numbers behind distribution charts: histograms, box plots, Q-Q plots, densities.

Each operator returns a small table (bins, grid points or group summaries) computed by
Spark; raw values never leave the executors. Bounds such as a column's minimum and
maximum are scalar subqueries, so the returned plans stay lazy.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.distributions import norm_ppf_col
from tidewater.operators.ordering import attach_groups, attach_row, exact_quantiles, positions, value_counts

_SQRT_2PI = math.sqrt(2.0 * math.pi)


def _bin_index(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """0-based equal-width bin; the upper edge folds into the last bin.

    The division can round across an edge, so its result is held against the edges themselves.
    """
    raw = F.floor((x - lo) / width).cast("int")
    shift = F.when(x < lo + raw * width, -1).when(x >= lo + (raw + 1) * width, 1).otherwise(0)
    return F.least(raw + shift, F.lit(bins - 1))


def histogram(
    df: DataFrame, value: Column | str, bins: int = 10,
    lo: float | None = None, hi: float | None = None, name: str = "count",
) -> DataFrame:
    """Equal-width histogram of ``value`` with empty bins kept.

    Bin b covers [lo + b*w, lo + (b+1)*w); the last bin also holds ``hi``. Values outside
    [lo, hi] are dropped. ``lo`` and ``hi`` default to the data's extremes, and a zero
    range is widened by 0.5 each way.
    """
    spark = df.sparkSession
    x = df.select((F.col(value) if isinstance(value, str) else value).cast("double").alias("x"))
    x = x.where(F.col("x").isNotNull() & ~F.isnan("x"))
    stats = x.agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    lo_c = F.lit(float(lo)) if lo is not None else stats.select("mn").scalar()
    hi_c = F.lit(float(hi)) if hi is not None else stats.select("mx").scalar()
    same = lo_c == hi_c
    lo_e = F.when(same, lo_c - 0.5).otherwise(lo_c)
    hi_e = F.when(same, hi_c + 0.5).otherwise(hi_c)
    width = (hi_e - lo_e) / bins
    kept = x.where((F.col("x") >= lo_e) & (F.col("x") <= hi_e))
    counts = kept.groupBy(_bin_index(F.col("x"), lo_e, width, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left").select(
        "bin",
        (lo_e + F.col("bin") * width).alias("bin_lo"),
        (lo_e + (F.col("bin") + 1) * width).alias("bin_hi"),
        F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias(name),
    )
    return out.orderBy("bin")


def grouped_histogram(
    df: DataFrame, series: str, group: str, value: str, bins: int = 30,
) -> DataFrame:
    """Histograms of ``value`` per (series, group) on bins shared by all groups of a series.

    Columns: series, group, bin, bin_lo, bin_hi, count, density; density is
    count / (group's non-null count * width). Empty bins are kept for every group seen in
    the series.
    """
    x = df.select(series, group, F.col(value).cast("double").alias("x")).where(
        F.col("x").isNotNull() & ~F.isnan("x")
    )
    stats = x.groupBy(series).agg(F.min("x").alias("__mn"), F.max("x").alias("__mx"))
    stats = stats.select(
        series,
        F.when(F.col("__mn") == F.col("__mx"), F.col("__mn") - 0.5).otherwise(F.col("__mn")).alias("__lo"),
        F.when(F.col("__mn") == F.col("__mx"), F.col("__mx") + 0.5).otherwise(F.col("__mx")).alias("__hi"),
    ).withColumn("__w", (F.col("__hi") - F.col("__lo")) / bins)
    with_b = x.join(stats, series)
    counts = with_b.groupBy(series, group, _bin_index(F.col("x"), F.col("__lo"), F.col("__w"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    sizes = x.groupBy(series, group).agg(F.count(F.lit(1)).alias("__gn"))
    grid = sizes.join(stats, series).select(
        series, group, "__gn", "__lo", "__w",
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"),
    )
    out = grid.join(counts, [series, group, "bin"], "left").select(
        series, group, F.col("bin").cast("int"),
        (F.col("__lo") + F.col("bin") * F.col("__w")).alias("bin_lo"),
        (F.col("__lo") + (F.col("bin") + 1) * F.col("__w")).alias("bin_hi"),
        F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("count"),
        (F.coalesce(F.col("__n"), F.lit(0)) / (F.col("__gn") * F.col("__w"))).alias("density"),
    )
    return out


def box_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Quartiles, whiskers (last values within 1.5 IQR of the box) and outlier counts.

    Works on counts per (group, value), so the fence pass reads distinct values only.
    """
    by = list(by)
    q = exact_quantiles(df, value, [0.25, 0.5, 0.75], by, ["q1", "median", "q3"])
    vc = value_counts(df, value, by)
    joined = vc.join(q, by) if by else attach_row(vc, q)
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - 1.5 * iqr
    high_fence = F.col("q3") + 1.5 * iqr
    v = F.col(value).cast("double")
    agg = joined.groupBy(*by, "q1", "median", "q3").agg(
        F.sum("t").cast("long").alias("n"),
        F.min(F.when(v >= low_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= high_fence, v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(v < low_fence, F.col("t"))), F.lit(0)).cast("long").alias("outliers_low"),
        F.coalesce(F.sum(F.when(v > high_fence, F.col("t"))), F.lit(0)).cast("long").alias("outliers_high"),
    )
    return agg.select(
        *by, "n", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
        "lower_whisker", "upper_whisker", "outliers_low", "outliers_high",
    )


def qq_normal(df: DataFrame, value: str, by: Sequence[str] = (), ordered: str = "ordered") -> DataFrame:
    """Normal Q-Q points with the least-squares reference line, per group.

    Filliben plotting positions: m_n = 0.5^(1/n), m_1 = 1 - m_n, otherwise
    (i - 0.3175) / (n + 0.365). Columns: by, position, ``ordered``, theoretical, slope,
    intercept.
    """
    by = list(by)
    pos = positions(df, value, by)
    i = F.col("position").cast("double")
    n = F.col("n").cast("double")
    mn = F.pow(F.lit(0.5), 1.0 / n)
    m = (F.when(F.col("position") == F.col("n"), mn)
         .when(F.col("position") == 1, 1.0 - mn)
         .otherwise((i - 0.3175) / (n + 0.365)))
    # The plotting position is a column of its own first, because the quantile formula names it often.
    pts = pos.select(*by, F.col("position").cast("long").alias("position"),
                     F.col(value).cast("double").alias(ordered), m.alias("__m"))
    pts = pts.withColumn("theoretical", norm_ppf_col("__m")).drop("__m")
    line = pts.groupBy(*by).agg(
        F.regr_slope(ordered, "theoretical").alias("slope"),
        F.regr_intercept(ordered, "theoretical").alias("intercept"),
    )
    return attach_groups(pts, line, by)


def kde_1d(
    df: DataFrame, value: Column | str, by: str, grid: int = 200, cut: float = 0.0,
    min_n: int = 2,
) -> DataFrame:
    """Gaussian kernel density curve per group with Scott's bandwidth s * n^(-1/5).

    The grid has ``grid`` equally spaced points from min - cut*h to max + cut*h. Each
    distinct value contributes to every grid point of its group once, weighted by its
    count, and the contributions are summed by a partially aggregated shuffle.
    Groups with fewer than ``min_n`` values or zero spread are left out.
    Columns: by, grid_index, grid_x, density, bandwidth.
    """
    x = df.select(by, (F.col(value) if isinstance(value, str) else value).cast("double").alias("x"))
    x = x.where(F.col("x").isNotNull() & ~F.isnan("x"))
    stats = x.groupBy(by).agg(
        F.count(F.lit(1)).alias("__n"), F.stddev_samp("x").alias("__sd"),
        F.min("x").alias("__mn"), F.max("x").alias("__mx"),
    ).where((F.col("__n") >= min_n) & (F.col("__sd") > 0))
    stats = stats.withColumn("bandwidth", F.col("__sd") * F.pow(F.col("__n").cast("double"), -0.2))
    stats = stats.withColumn("__lo", F.col("__mn") - cut * F.col("bandwidth")).withColumn(
        "__step", (F.col("__mx") + cut * F.col("bandwidth") - F.col("__lo")) / (grid - 1))
    vc = value_counts(x, "x", [by])
    contrib = vc.join(stats, by).select(
        by, "x", "t", "__n", "bandwidth", "__lo", "__step",
        F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("grid_index"),
    )
    gx = F.col("__lo") + F.col("grid_index") * F.col("__step")
    u = (gx - F.col("x")) / F.col("bandwidth")
    contrib = contrib.select(
        by, "grid_index",
        (F.col("t") * F.exp(-0.5 * u * u) / (_SQRT_2PI * F.col("__n") * F.col("bandwidth"))).alias("__d"),
    )
    dens = contrib.groupBy(by, "grid_index").agg(F.sum("__d").alias("density"))
    return dens.join(stats, by).select(
        by, F.col("grid_index").cast("int"),
        (F.col("__lo") + F.col("grid_index") * F.col("__step")).alias("grid_x"),
        "density", "bandwidth",
    )


def violin_stats(df: DataFrame, value: Column | str, by: str, grid: int = 100,
                 cut: float = 2.0) -> DataFrame:
    """Density curve (``grid`` points, ``cut`` bandwidths past the data) with box numbers."""
    x = df.select(by, (F.col(value) if isinstance(value, str) else value).cast("double").alias("__x"))
    curve = kde_1d(x, "__x", by, grid=grid, cut=cut)
    box = box_stats(x.where(F.col("__x").isNotNull()), "__x", [by])
    return curve.join(box, by).select(
        by, "grid_index", "grid_x", "density", "q1", "median", "q3",
        "lower_whisker", "upper_whisker",
    )


# ---------------------------------------------------------------- bivariate density


def kde_2d(
    df: DataFrame, x: str, y: str, grid: int = 200, bw_adjust: float = 0.5, cut: float = 3.0,
    tile: int = 25,
) -> DataFrame:
    """Bivariate Gaussian density surface on a ``grid`` x ``grid`` lattice.

    Kernel covariance: the points' sample covariance times (bw_adjust * n^(-1/6))^2. The
    lattice runs from each axis's minimum minus ``cut`` kernel deviations to its maximum
    plus ``cut``.

    Scale: points are first spread by linear binning onto a fine lattice whose spacing is
    at most an eighth of the kernel's deviation along either axis, then summed per fine cell; from there on the
    work depends on the lattice, not on the number of points. Each output tile of
    ``tile`` x ``tile`` points is evaluated with NumPy from the fine cells within the
    kernel's reach (a truncation radius chosen so that the dropped mass stays below 0.1%
    of the largest density), so no task ever holds all cells.
    Columns: ix, iy, lon, lat, density (x is reported as lon and y as lat).
    """
    spark = df.sparkSession
    pts = df.select(F.col(x).cast("double").alias("px"), F.col(y).cast("double").alias("py")).where(
        F.col("px").isNotNull() & F.col("py").isNotNull()
    )
    s = pts.agg(
        F.count(F.lit(1)).alias("n"), F.var_samp("px").alias("vx"), F.var_samp("py").alias("vy"),
        F.covar_samp("px", "py").alias("cxy"), F.min("px").alias("x0"), F.max("px").alias("x1"),
        F.min("py").alias("y0"), F.max("py").alias("y1"),
    ).first()
    n = int(s["n"])
    schema = "ix int, iy int, lon double, lat double, density double"
    if n < 2 or not s["vx"] or not s["vy"]:
        return spark.createDataFrame([], schema)
    f2 = (bw_adjust * n ** (-1.0 / 6.0)) ** 2
    kxx, kyy, kxy = s["vx"] * f2, s["vy"] * f2, s["cxy"] * f2
    sx, sy = math.sqrt(kxx), math.sqrt(kyy)
    det = kxx * kyy - kxy * kxy
    if det <= 0:
        return spark.createDataFrame([], schema)
    ia, ib, ic = kyy / det, -kxy / det, kxx / det
    norm = 1.0 / (2.0 * math.pi * math.sqrt(det) * n)
    gx0, gx1 = s["x0"] - cut * sx, s["x1"] + cut * sx
    gy0, gy1 = s["y0"] - cut * sy, s["y1"] + cut * sy
    dgx, dgy = (gx1 - gx0) / (grid - 1), (gy1 - gy0) / (grid - 1)
    # Fine lattice for binning: at least 4 cells per output cell and 8 per deviation of the
    # kernel along an axis, which correlation makes narrower than the kernel as a whole.
    narrow = math.sqrt(det / (kxx * kyy))
    mx = int(max(4 * (grid - 1), math.ceil(8 * (gx1 - gx0) / (sx * narrow))))
    my = int(max(4 * (grid - 1), math.ceil(8 * (gy1 - gy0) / (sy * narrow))))
    fx, fy = (gx1 - gx0) / mx, (gy1 - gy0) / my
    radius = math.sqrt(2.0 * math.log(1000.0 * n))
    reach_x, reach_y = radius * sx, radius * sy

    # Linear binning: each point gives weights to the four corners of its fine cell.
    ux = (F.col("px") - gx0) / fx
    uy = (F.col("py") - gy0) / fy
    binned = pts.select(
        F.floor(ux).cast("long").alias("bx"), F.floor(uy).cast("long").alias("by"),
        (ux - F.floor(ux)).alias("rx"), (uy - F.floor(uy)).alias("ry"),
    )
    corners = binned.select(
        F.explode(F.array(
            F.struct(F.col("bx").alias("cx"), F.col("by").alias("cy"),
                     ((1 - F.col("rx")) * (1 - F.col("ry"))).alias("w")),
            F.struct((F.col("bx") + 1).alias("cx"), F.col("by").alias("cy"),
                     (F.col("rx") * (1 - F.col("ry"))).alias("w")),
            F.struct(F.col("bx").alias("cx"), (F.col("by") + 1).alias("cy"),
                     ((1 - F.col("rx")) * F.col("ry")).alias("w")),
            F.struct((F.col("bx") + 1).alias("cx"), (F.col("by") + 1).alias("cy"),
                     (F.col("rx") * F.col("ry")).alias("w")),
        )).alias("c")
    ).select("c.*")
    cells = corners.groupBy("cx", "cy").agg(F.sum("w").alias("w")).where(F.col("w") > 0)
    cells = cells.select(
        (F.lit(gx0) + F.col("cx") * fx).alias("cxv"), (F.lit(gy0) + F.col("cy") * fy).alias("cyv"), "w",
    )
    # Route each fine cell to every output tile it can reach.
    tiles_per_axis = (grid + tile - 1) // tile
    tile_w_x, tile_w_y = tile * dgx, tile * dgy
    t_lo_x = F.greatest(F.lit(0), F.floor((F.col("cxv") - reach_x - gx0) / tile_w_x)).cast("int")
    t_hi_x = F.least(F.lit(tiles_per_axis - 1), F.floor((F.col("cxv") + reach_x - gx0) / tile_w_x)).cast("int")
    t_lo_y = F.greatest(F.lit(0), F.floor((F.col("cyv") - reach_y - gy0) / tile_w_y)).cast("int")
    t_hi_y = F.least(F.lit(tiles_per_axis - 1), F.floor((F.col("cyv") + reach_y - gy0) / tile_w_y)).cast("int")
    routed = cells.select(
        "cxv", "cyv", "w",
        F.explode(F.sequence(t_lo_x, t_hi_x)).alias("tx"), t_lo_y.alias("__ly"), t_hi_y.alias("__hy"),
    ).select("cxv", "cyv", "w", "tx", F.explode(F.sequence("__ly", "__hy")).alias("ty"))

    params = dict(grid=grid, tile=tile, gx0=gx0, gy0=gy0, dgx=dgx, dgy=dgy,
                  ia=ia, ib=ib, ic=ic, norm=norm, rx=reach_x, ry=reach_y)

    def evaluate(pdf: pd.DataFrame) -> pd.DataFrame:
        tx, ty = int(pdf["tx"].iloc[0]), int(pdf["ty"].iloc[0])
        ixs = np.arange(tx * params["tile"], min((tx + 1) * params["tile"], params["grid"]))
        iys = np.arange(ty * params["tile"], min((ty + 1) * params["tile"], params["grid"]))
        gxv = params["gx0"] + ixs * params["dgx"]
        gyv = params["gy0"] + iys * params["dgy"]
        GX, GY = np.meshgrid(gxv, gyv, indexing="ij")
        gxf, gyf = GX.ravel(), GY.ravel()
        dens = np.zeros(gxf.shape[0])
        cx = pdf["cxv"].to_numpy()
        cy = pdf["cyv"].to_numpy()
        w = pdf["w"].to_numpy()
        step = 4096
        for start in range(0, cx.shape[0], step):
            dx = gxf[:, None] - cx[None, start:start + step]
            dy = gyf[:, None] - cy[None, start:start + step]
            q = params["ia"] * dx * dx + 2 * params["ib"] * dx * dy + params["ic"] * dy * dy
            k = np.exp(-0.5 * q)
            k[(np.abs(dx) > params["rx"]) | (np.abs(dy) > params["ry"])] = 0.0
            dens += k @ w[start:start + step]
        IX, IY = np.meshgrid(ixs, iys, indexing="ij")
        return pd.DataFrame({
            "ix": IX.ravel().astype("int32"), "iy": IY.ravel().astype("int32"),
            "lon": gxf, "lat": gyf, "density": dens * params["norm"],
        })

    dens = routed.groupBy("tx", "ty").applyInPandas(evaluate, schema)
    lattice = spark.range(grid * grid).select(
        (F.col("id") / grid).cast("int").alias("ix"), (F.col("id") % grid).cast("int").alias("iy"),
    )
    out = lattice.join(dens.select("ix", "iy", "density"), ["ix", "iy"], "left").select(
        "ix", "iy",
        (F.lit(gx0) + F.col("ix") * dgx).alias("lon"),
        (F.lit(gy0) + F.col("iy") * dgy).alias("lat"),
        F.coalesce(F.col("density"), F.lit(0.0)).alias("density"),
    )
    return out
