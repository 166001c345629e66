"""Raster operators on cell tables ``(image_id, r, c, v)``.

One plan serves many small rasters or one that outgrows a machine.  Filters
with a kernel run on tiles (see ``tiles``); neighbour rules send each cell to
the places around it.  Parquet packs grids so well that Spark takes a large table
of cells for a small one, so joins of cells are told to merge and not to broadcast.  Borders either mirror (reflect-101: r = -1 reads
r = 1, repeated for large kernels) or keep only positions inside the raster.
Gaussian blurs run on larger tiles (see ``scales``).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityflow.operators import scales
from cityflow.operators.scales import gaussian_taps
from cityflow.operators.tiles import correlate
from cityflow.session import cut_lineage, ship_package

KEY = ["image_id", "r", "c"]


def literal_rows(rows: list[tuple], names: list[str]) -> Column:
    """A literal array of structs, exploded to give every row one copy per
    entry: how a cell is fanned out to a kernel's fixed list of offsets."""
    def lit(x):
        if isinstance(x, (list, tuple)):
            return F.array(*[F.lit(float(e)) for e in x])
        return F.lit(x)
    return F.explode(F.array(*[F.struct(*[lit(x).alias(n) for x, n in zip(row, names)])
                               for row in rows]))


def with_dims(cells: DataFrame) -> DataFrame:
    """Add the raster height ``H`` and width ``W`` to every cell."""
    dims = cells.groupBy("image_id").agg((F.max("r") + 1).alias("H"), (F.max("c") + 1).alias("W"))
    return cells.join(dims.hint("merge"), "image_id")


def around(cells: DataFrame, sends: Column | None = None) -> DataFrame:
    """Every cell's row at each place of the 3 by 3 cells around it, ``own``
    only at its own; where ``sends`` is false, at its own place only.

    Grouped by place, a cell meets its neighbours without a join.  Spark merges
    most of them before the shuffle.  Places outside the raster have no row of
    their own."""
    def places(near):
        return F.array(*[F.struct((F.col("r") + dr).alias("r"), (F.col("c") + dc).alias("c"), F.lit((dr, dc) == (0, 0)).alias("own"))
                         for dr in near for dc in near])

    to = places((-1, 0, 1)) if sends is None else F.when(sends, places((-1, 0, 1))).otherwise(places((0,)))
    return cells.dropna(subset=KEY).withColumn("to", F.explode(to)).drop("r", "c").select("*", "to.*").drop("to")


# ---------------------------------------------------------------- kernels

SOBEL_X = [(dr, dc, dc * (2 if dr == 0 else 1)) for dr in (-1, 0, 1) for dc in (-1, 0, 1) if dc]
SOBEL_Y = [(dc, dr, w) for dr, dc, w in SOBEL_X]
LAPLACIAN = [(0, 0, 4), (-1, 0, -1), (1, 0, -1), (0, -1, -1), (0, 1, -1)]


def derivative_of_gaussian(sigma: float = 1.0):
    radius = math.ceil(3 * sigma)
    kx, ky = [], []
    for dr in range(-radius, radius + 1):
        for dc in range(-radius, radius + 1):
            g = math.exp(-(dr * dr + dc * dc) / (2 * sigma * sigma)) / (2 * math.pi * sigma ** 4)
            kx.append((dr, dc, -dc * g))
            ky.append((dr, dc, -dr * g))
    return kx, ky


def gaussian_levels(cells: DataFrame, sigmas: list[float]) -> DataFrame:
    """Mirrored Gaussian blur of every cell at each sigma: (image_id, r, c,
    level, blurred)."""
    return scale_space(cells, sigmas).drop("dog")


# ---------------------------------------------------------------- operators

def mask(cells: DataFrame, threshold: int = 144) -> DataFrame:
    return cells.where(F.col("v") >= threshold)


def neighbour_counts(cells: DataFrame, threshold: int = 144) -> DataFrame:
    """For each unmarked cell, the number of marked cells among its 8 neighbours."""
    places = around(cells, F.col("v") >= threshold).groupBy(*KEY).agg(
        F.max(F.when(F.col("own"), F.col("v"))).alias("v"), F.count_if(~F.col("own")).cast("int").alias("n"))
    return places.where(F.col("v") < threshold).select(*KEY, "n")


def sobel(cells: DataFrame) -> DataFrame:
    g = correlate(cells, {"gx": SOBEL_X, "gy": SOBEL_Y})
    return g.withColumn("magnitude", F.hypot("gx", "gy"))


def laplacian_edges(cells: DataFrame) -> DataFrame:
    lap = correlate(cells, {"lap": LAPLACIAN})
    span = lap.groupBy("image_id").agg(F.min("lap").alias("lo"), F.max("lap").alias("hi"))
    edge = F.when(F.col("hi") > F.col("lo"), 255 * (F.col("lap") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return lap.join(span.hint("merge"), "image_id").select(*KEY, "lap", edge.alias("edge"))


def gaussian_derivative_edges(cells: DataFrame, sigma: float = 1.0) -> DataFrame:
    kx, ky = derivative_of_gaussian(sigma)
    g = correlate(cells, {"gx": kx, "gy": ky})
    return g.withColumn("magnitude", F.hypot("gx", "gy"))


SCALE_SIGMAS = [2 ** (k / 2) for k in range(12)]


def scale_space(cells: DataFrame, sigmas: list[float] = SCALE_SIGMAS) -> DataFrame:
    """Blurs at every level and the difference to the next level (NULL at the last)."""
    return scales.blur_levels(cells, sigmas)


def scale_space_extrema(space: DataFrame, min_abs: float = 2.0, max_level: int = 10) -> DataFrame:
    """Interior cells at levels 1..max_level-1 whose DoG is strictly above or
    below all 26 neighbours across adjacent levels, with |dog| > min_abs."""
    dog = space.where((F.col("level") <= max_level) & F.col("dog").isNotNull()).select(*KEY, "level", "dog")
    return scales.extrema(dog, min_abs, max_level)


def local_maxima(cells: DataFrame, threshold: int = 200) -> DataFrame:
    """Interior cells above ``threshold`` and strictly above all 8 neighbours
    (an interior cell of a full grid is exactly one with 8 neighbours)."""
    places = around(cells.select(*KEY, "v")).groupBy(*KEY).agg(
        F.max(F.when(F.col("own"), F.col("v"))).alias("v"), F.max(F.when(~F.col("own"), F.col("v"))).alias("mx"), F.count_if(~F.col("own")).alias("k"))
    return places.where((F.col("v") > threshold) & (F.col("k") == 8) & (F.col("v") > F.col("mx"))).select(*KEY, "v")


def _gauss_window(radius: int, sigma: float) -> list[tuple[int, int, float]]:
    return [(dr, dc, math.exp(-(dr * dr + dc * dc) / (2 * sigma * sigma)))
            for dr in range(-radius, radius + 1) for dc in range(-radius, radius + 1)]


def corner_scores(cells: DataFrame, radius: int = 2, sigma: float = 1.5) -> DataFrame:
    """Smaller eigenvalue of the Gaussian-weighted gradient tensor."""
    g = sobel(cells).select(*KEY, (F.col("gx") ** 2).alias("xx"), (F.col("gx") * F.col("gy")).alias("xy"),
                            (F.col("gy") ** 2).alias("yy"))
    win = _gauss_window(radius, sigma)
    parts = [correlate(g.withColumn("v", F.col(c)), {c.upper(): win}, border="inside")
             for c in ("xx", "xy", "yy")]
    t = parts[0].join(parts[1].hint("merge"), KEY).join(parts[2].hint("merge"), KEY)
    a, b, c = F.col("XX"), F.col("XY"), F.col("YY")
    return t.select(*KEY, ((a + c) / 2 - F.sqrt(((a - c) / 2) ** 2 + b * b)).alias("score"))


def dominant_orientation(cells: DataFrame, points: DataFrame, radius: int = 3,
                         sigma: float = 1.5, bins: int = 36) -> DataFrame:
    """Peak of a magnitude- and Gaussian-weighted orientation histogram
    around each point (ties to the smallest bin)."""
    g = sobel(cells)
    angle = F.pmod(F.degrees(F.atan2("gy", "gx")), F.lit(360.0))
    g = g.select("image_id", F.col("r").alias("sr"), F.col("c").alias("sc"),
                 "magnitude", F.pmod(F.floor(angle / (360 / bins)), F.lit(bins)).cast("int").alias("bin"))
    samples = points.select(*KEY, literal_rows(_gauss_window(radius, sigma), ["dr", "dc", "w"])
                           .alias("o")).select(*KEY, "o.*").select(
        *KEY, (F.col("r") + F.col("dr")).alias("sr"), (F.col("c") + F.col("dc")).alias("sc"), "w")
    hist = (samples.join(g.hint("merge"), ["image_id", "sr", "sc"])
            .groupBy(*KEY, "bin").agg(F.sum(F.col("magnitude") * F.col("w")).alias("weight")))
    best = hist.groupBy(*KEY).agg(F.min(F.struct((-F.col("weight")).alias("nw"), F.col("bin"))).alias("b"))
    return best.select(*KEY, F.col("b.bin").alias("bin"), (-F.col("b.nw")).alias("weight"))


def oriented_keypoints(cells: DataFrame) -> DataFrame:
    """Keypoints across scales, each with the dominant orientation, in tens of
    degrees, of the blurred gradients around it."""
    return scales.orient(cells, scale_space_extrema(scale_space(cells)), SCALE_SIGMAS[:10])


def match_template(cells: DataFrame, template: list[tuple[int, int, float]]) -> DataFrame:
    """Best offset per raster by normalised (Pearson) correlation with a
    small template of (i, j, value) cells; zero-variance windows skipped."""
    n = len(template)
    pairs = cells.select(*KEY, "v", literal_rows(template, ["i", "j", "t"]).alias("o")).select(
        *KEY, "v", "o.*").select(
        "image_id", (F.col("r") - F.col("i")).alias("r0"), (F.col("c") - F.col("j")).alias("c0"),
        F.col("v").cast("double").alias("x"), "t")
    s = pairs.where((F.col("r0") >= 0) & (F.col("c0") >= 0)).groupBy("image_id", "r0", "c0").agg(
        F.count(F.lit(1)).alias("k"), F.sum("x").alias("sx"), F.sum("t").alias("st"),
        F.sum(F.col("x") * F.col("t")).alias("sxt"), F.sum(F.col("x") ** 2).alias("sxx"),
        F.sum(F.col("t") ** 2).alias("stt"))
    s = s.where(F.col("k") == n)
    cov = F.col("sxt") - F.col("sx") * F.col("st") / n
    vx = F.col("sxx") - F.col("sx") ** 2 / n
    vt = F.col("stt") - F.col("st") ** 2 / n
    ncc = F.when((vx > 1e-12) & (vt > 1e-12), cov / F.sqrt(vx * vt))
    s = s.select("image_id", "r0", "c0", ncc.alias("ncc")).where(F.col("ncc").isNotNull())
    best = s.groupBy("image_id").agg(F.min(F.struct((-F.col("ncc")).alias("n"), "r0", "c0")).alias("b"))
    return best.select("image_id", F.col("b.r0").cast("int").alias("r0"),
                       F.col("b.c0").cast("int").alias("c0"), (-F.col("b.n")).alias("ncc"))


def histogram_mask(cells: DataFrame, band: tuple[int, int] = (100, 200), width: int = 20) -> DataFrame:
    """Cells within ``width`` of the most common grey level inside ``band``."""
    counts = (cells.where(F.col("v").between(band[0], band[1]))
              .groupBy("image_id", "v").agg(F.count(F.lit(1)).alias("n")))
    peak = counts.groupBy("image_id").agg(
        F.min(F.struct((-F.col("n")).alias("n"), F.col("v"))).getField("v").alias("peak"))
    return (cells.join(peak.hint("merge"), "image_id")
            .where((F.col("v") >= F.col("peak") - width) & (F.col("v") < F.col("peak") + width))
            .select(*KEY, "peak"))


def _dilate(marks: DataFrame) -> DataFrame:
    """Mark (``on``) the cells with any marked cell in their in-raster 3x3 neighbourhood."""
    places = around(marks, F.col("on")).groupBy(*KEY).agg(F.bool_or("on").alias("on"), F.bool_or("own").alias("inside"))
    return places.where("inside").select(*KEY, "on")


def _erode(marks: DataFrame) -> DataFrame:
    """Mark (``on``) the cells whose whole in-raster 3x3 neighbourhood is marked."""
    return _dilate(marks.withColumn("on", ~F.col("on"))).withColumn("on", ~F.col("on"))


MORPHOLOGY = {"erosion": [_erode], "dilation": [_dilate], "opening": [_erode, _dilate], "closing": [_dilate, _erode]}


def morphology(cells: DataFrame, op: str = "opening", threshold: int = 144) -> DataFrame:
    """Erosion, dilation, opening or closing of the mask, 3 by 3."""
    if op not in MORPHOLOGY:
        raise ValueError(f"unknown morphology operation: {op}")
    marks = cells.select(*KEY, F.coalesce(F.col("v") >= threshold, F.lit(False)).alias("on"))
    for step in MORPHOLOGY[op]:
        marks = step(marks)
    return marks.where("on").select(*KEY)


def area_perimeter(cells: DataFrame, threshold: int = 144) -> DataFrame:
    """Area and perimeter of the mask by 2 by 2 block rules."""
    cw = with_dims(cells).withColumn("m", (F.col("v") >= threshold).cast("int"))
    offs = [(0, 0, 0), (0, 1, 1), (1, 0, 2), (1, 1, 3)]
    sent = cw.select("image_id", "r", "c", "m", "H", "W", literal_rows(offs, ["dr", "dc", "q"]).alias("o")).select(
        "image_id", "r", "c", "m", "H", "W", "o.*").select(
        "image_id", (F.col("r") - F.col("dr")).alias("br"), (F.col("c") - F.col("dc")).alias("bc"),
        "q", "m", "H", "W")
    sent = sent.where((F.col("br") >= 0) & (F.col("bc") >= 0)
                      & (F.col("br") <= F.col("H") - 2) & (F.col("bc") <= F.col("W") - 2))
    blocks = sent.groupBy("image_id", "br", "bc").agg(
        F.sum("m").alias("n"),
        F.sum(F.when(F.col("q").isin(0, 3), F.col("m")).otherwise(0)).alias("d1"),
        F.sum(F.when(F.col("q").isin(1, 2), F.col("m")).otherwise(0)).alias("d2"))
    per = (F.when((F.col("n") == 0) | (F.col("n") == 4), 0.0)
           .when((F.col("n") == 2) & ((F.col("d1") == 2) | (F.col("d2") == 2)), 1.0)
           .otherwise(0.5))
    return blocks.groupBy("image_id").agg((F.sum("n") / 4.0).alias("area"),
                                          F.sum(per).alias("perimeter"))


def connected_regions(cells: DataFrame, threshold: int = 144, max_rounds: int = 10000) -> DataFrame:
    """8-connected regions of the mask, each labelled by its smallest
    r * 1000 + c, with area and rank by area within the raster.

    Minimum-label propagation over the adjacency of mask cells: each round
    takes the smallest label among a cell's neighbours, then jumps to the
    label of that label's cell (which lies in the same region), so label
    paths halve and the rounds grow with the log of a region's size rather
    than its diameter.  Each round is written out; the loop stops when no
    label changes.
    """
    m = mask(cells, threshold).select(*KEY)
    labels = m.withColumn("label", (F.col("r") * 1000 + F.col("c")).cast("int"))
    labels = cut_lineage(labels)
    for _ in range(max_rounds):
        step = around(labels).groupBy(*KEY).agg(
            F.min(F.when(F.col("own"), F.col("label"))).alias("label"), F.min("label").alias("l1")).where("label is not null")
        keys = labels.select("image_id", (F.col("r") * 1000 + F.col("c")).cast("int").alias("l1"),
                             F.col("label").alias("l2"))
        new = (step.join(keys.hint("merge"), ["image_id", "l1"], "left")
               .select(*KEY, F.least("l1", F.coalesce("l2", "l1")).alias("new"), "label")
               .select(*KEY, F.col("new").alias("label"), (F.col("new") < F.col("label")).alias("changed")))
        new = cut_lineage(new)
        labels = new.select(*KEY, "label")
        if new.where("changed").isEmpty():
            break
    else:
        raise RuntimeError(f"labels still changed after {max_rounds} rounds")
    area = labels.groupBy("image_id", "label").agg(F.count(F.lit(1)).cast("int").alias("area"))
    w = Window.partitionBy("image_id").orderBy(F.col("area").desc(), F.col("label").asc())
    ranked = area.withColumn("region_rank", F.row_number().over(w).cast("int"))
    return (labels.join(ranked.hint("merge"), ["image_id", "label"])
            .select(*KEY, F.col("label").alias("region"), "area", "region_rank"))


def pool_regions(cells: DataFrame, bins_r: int = 3, bins_c: int = 3) -> DataFrame:
    """Maximum grey level per bin of a bins_r x bins_c grid per raster; the
    last bin of each axis takes the remainder."""
    cw = with_dims(cells)
    step_r = F.greatest(F.floor(F.col("H") / bins_r), F.lit(1))
    step_c = F.greatest(F.floor(F.col("W") / bins_c), F.lit(1))
    br = F.least(F.floor(F.col("r") / step_r), F.lit(bins_r - 1)).cast("int")
    bc = F.least(F.floor(F.col("c") / step_c), F.lit(bins_c - 1)).cast("int")
    return cw.groupBy("image_id", br.alias("bin_r"), bc.alias("bin_c")).agg(F.max("v").alias("vmax"))


def half_disc_masks(s: int = 7) -> list[tuple[list[tuple[int, int]], list[tuple[int, int]]]]:
    """The four ordered (A, B) half-disc mask pairs of an s by s window."""
    m = (s - 1) / 2
    disc = {(i, j) for i in range(s) for j in range(s) if (i - m) ** 2 + (j - m) ** 2 <= m * m}
    lower = {(i, j) for (i, j) in disc if i >= math.floor(m)}

    def rot(cs):
        return {(s - 1 - i, s - 1 - j) for i, j in cs}

    def tr(cs):
        return {(j, i) for i, j in cs}

    def flip(cs):
        return {(s - 1 - i, j) for i, j in cs}

    below = {(i, j) for (i, j) in disc if j <= i}
    above = {(i, j) for (i, j) in disc if j >= i}
    pairs = [(lower, rot(lower)), (tr(lower), tr(rot(lower))), (below, above),
             (flip(below), flip(above))]
    return [(sorted(a), sorted(b)) for a, b in pairs]


def half_disc_contours(cells: DataFrame, s: int = 7, t: float = 0.0) -> DataFrame:
    """Cells where one half of the disc around them outweighs the opposite
    half by more than ``t`` (in 255 units), over four orientations."""
    h = s // 2
    kernels = {}
    for k, (a, b) in enumerate(half_disc_masks(s)):
        taps: dict[tuple[int, int], float] = {}
        for i, j in a:
            taps[(i - h, j - h)] = taps.get((i - h, j - h), 0.0) + 255.0
        for i, j in b:
            taps[(i - h, j - h)] = taps.get((i - h, j - h), 0.0) - 255.0
        kernels[f"d{k}"] = [(dr, dc, w) for (dr, dc), w in taps.items()]
    resp = correlate(cells, kernels, border="inside")
    cw = with_dims(cells.select(*KEY))
    inner = ((F.col("r") >= h) & (F.col("r") <= F.col("H") - 1 - (s - 1 - h))
             & (F.col("c") >= h) & (F.col("c") <= F.col("W") - 1 - (s - 1 - h)))
    best = F.greatest(*[F.col(f"d{k}") for k in range(4)])
    return (cw.join(resp.hint("merge"), KEY, "left")
            .select(*KEY, (inner & (best > t)).alias("edge")))


def _kmeans_1d(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        v = pdf["v"].to_numpy(dtype=float)
        centres = np.unique(np.quantile(v, (np.arange(k) + 0.5) / k))
        assign = None
        while True:
            new = np.abs(v[:, None] - centres[None, :]).argmin(axis=1)
            if assign is not None and np.array_equal(new, assign):
                break
            assign = new
            used = np.unique(assign)
            centres = np.array([v[assign == u].mean() for u in used])
            assign = np.searchsorted(used, assign)
        final = np.abs(v[:, None] - centres[None, :]).argmin(axis=1)
        return pd.DataFrame({"image_id": pdf["image_id"], "r": pdf["r"], "c": pdf["c"],
                             "centre": centres[final]})
    return run


def grey_level_quantize(cells: DataFrame, k: int = 4) -> DataFrame:
    """Each cell's grey level replaced by its 1-D k-means centre, per raster.

    One raster is one group (its cell count is fixed by its size); Lloyd
    iterations run in NumPy inside the task until assignments stop changing,
    so every centre is the mean of its cells and every cell sits at a
    nearest centre.
    """
    ship_package(cells.sparkSession)
    return cells.groupBy("image_id").applyInPandas(
        _kmeans_1d(k), "image_id long, r int, c int, centre double")


def first_image_template(cells: DataFrame, r0: int = 10, c0: int = 10, size: int = 5):
    """The size x size cells at (r0, c0) of the raster with the smallest id,
    as (i, j, value) template cells: at most size^2 values reach the driver."""
    first = cells.agg(F.min("image_id")).first()[0]
    rows = (cells.where((F.col("image_id") == first) & F.col("r").between(r0, r0 + size - 1)
                        & F.col("c").between(c0, c0 + size - 1))
            .select((F.col("r") - r0).alias("i"), (F.col("c") - c0).alias("j"), "v").collect())
    return [(r["i"], r["j"], float(r["v"])) for r in rows]


# Reference SQL (DuckDB dialect).
LOCAL_MAXIMA_SQL = """
SELECT a.image_id, a.r, a.c, any_value(a.v) AS v
FROM image_pixels a JOIN image_pixels b ON a.image_id = b.image_id
  AND abs(a.r - b.r) <= 1 AND abs(a.c - b.c) <= 1 AND NOT (a.r = b.r AND a.c = b.c)
WHERE a.v > 200
GROUP BY a.image_id, a.r, a.c
HAVING count(*) = 8 AND any_value(a.v) > max(b.v)
"""

HISTOGRAM_MASK_SQL = """
WITH h AS (SELECT image_id, v, count(*) AS n FROM image_pixels WHERE v BETWEEN 100 AND 200 GROUP BY 1, 2),
p AS (SELECT image_id, arg_min(v, -n * 1000 + v) AS peak FROM h GROUP BY image_id)
SELECT c.image_id, c.r, c.c, p.peak FROM image_pixels c JOIN p USING (image_id)
WHERE c.v >= p.peak - 20 AND c.v < p.peak + 20
"""

POOL_REGIONS_SQL = """
WITH d AS (SELECT image_id, max(r) + 1 AS h, max(c) + 1 AS w FROM image_pixels GROUP BY image_id)
SELECT p.image_id, CAST(least(floor(p.r / greatest(floor(d.h / 3), 1)), 2) AS INTEGER) AS bin_r,
       CAST(least(floor(p.c / greatest(floor(d.w / 3), 1)), 2) AS INTEGER) AS bin_c, max(p.v) AS vmax
FROM image_pixels p JOIN d USING (image_id) GROUP BY 1, 2, 3
"""
