"""Gaussian blurs of whole rasters or large tiles, and what is read from them.

A tile holds its own cells and a border as wide as the widest kernel, so blurs
are two small matrix products in NumPy.  A raster that fits a tile is one group;
a larger one is cut, so memory per task is fixed.  Only the cells are shuffled.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cityflow.operators.tiles import mirrored, tiles_near
from cityflow.session import ship_package

#: Rows and columns of a tile.
SIDE = 256


def gaussian_taps(sigma: float) -> list[tuple[int, float]]:
    """1-D Gaussian taps truncated at ceil(3 sigma), normalised to sum 1."""
    radius = math.ceil(3 * sigma)
    w = [math.exp(-(d * d) / (2 * sigma * sigma)) for d in range(-radius, radius + 1)]
    s = sum(w)
    return [(d, x / s) for d, x in zip(range(-radius, radius + 1), w)]


def by_tile(cells: DataFrame, reach: int):
    """Group cells by tile; each also goes to the tiles within ``reach``."""
    ship_package(cells.sparkSession)
    placed = cells.dropna(subset=["image_id", "r", "c"])
    return placed.select("*", tiles_near("r", reach, SIDE).alias("tr")).select(
        "*", tiles_near("c", reach, SIDE).alias("tc")).groupBy("image_id", "tr", "tc")


@lru_cache(maxsize=64)
def _blur_matrix(sigma: float, start: int, stop: int, low: int, n: int) -> np.ndarray:
    """Weights of positions ``low`` to n - 1 in the blur of ``start`` to stop - 1,
    mirrored at 0 and n."""
    at = np.arange(start, stop)
    weights = np.zeros((len(at), n - low))
    for d, w in gaussian_taps(sigma):
        np.add.at(weights, (np.arange(len(at)), mirrored(at + d, n) - low), w)
    return weights


class Tile:
    """The values around one tile.  On a side where they end before ``reach``,
    the raster ends as well."""

    def __init__(self, key: tuple, cells: pa.Table, reach: int):
        r, c, v = (cells[name].to_numpy() for name in ("r", "c", "v"))
        self.start = [k.as_py() * SIDE for k in key[1:]]
        self.low = [max(0, s - reach) for s in self.start]
        self.size = [int(x.max()) + 1 for x in (r, c)]
        self.values = np.zeros([n - low for n, low in zip(self.size, self.low)])
        np.add.at(self.values, (r - self.low[0], c - self.low[1]), np.nan_to_num(v.astype(float)))

    def span(self, margin: int = 0) -> list[tuple[int, int]]:
        """First and last-but-one position of the tile with ``margin``, per axis."""
        return [(max(0, s - margin), max(0, s - margin, min(s + SIDE + margin, n))) for s, n in zip(self.start, self.size)]

    def blurred(self, sigma: float, margin: int = 0) -> np.ndarray:
        rows, columns = (_blur_matrix(sigma, *span, low, n) for span, low, n in zip(self.span(margin), self.low, self.size))
        return rows @ self.values @ columns.T


def blur_levels(cells: DataFrame, sigmas: list[float]) -> DataFrame:
    """Every cell blurred at each sigma (``level``), and ``dog``, the difference
    to the next level (NULL at the last)."""
    reach = max(math.ceil(3 * s) for s in sigmas)

    def run(key, table):
        tile = Tile(key, table, reach)
        levels = np.stack([tile.blurred(s) for s in sigmas])
        steps = np.concatenate([np.diff(levels, axis=0), np.full((1, *levels.shape[1:]), np.nan)])
        level, r, c = (x.ravel() for x in np.indices(levels.shape, dtype=np.int32))
        return pa.table({"image_id": pa.repeat(key[0], len(r)), "r": r + np.int32(tile.start[0]), "c": c + np.int32(tile.start[1]), "level": level,
                         "blurred": levels.ravel(), "dog": pa.array(steps.ravel(), from_pandas=True)})

    kind = cells.schema["image_id"].dataType.simpleString()
    return by_tile(cells.select("image_id", "r", "c", "v"), reach).applyInArrow(
        run, f"image_id {kind}, r int, c int, level int, blurred double, dog double")


def extrema(dog: DataFrame, min_abs: float, max_level: int) -> DataFrame:
    """Cells at levels 1 to ``max_level`` - 1 whose ``dog`` exceeds ``min_abs`` and
    is strictly above or below all 26 values around it, none of them missing."""
    def run(key, table):
        r, c, level, value = (table[name].to_numpy() for name in ("r", "c", "level", "dog"))
        low = r.min(), c.min()
        grid = np.full((max_level + 1, r.max() - low[0] + 1, c.max() - low[1] + 1), np.nan)
        grid[level, r - low[0], c - low[1]] = value
        if min(grid.shape) < 3:
            return table.slice(0, 0).select(["image_id", "r", "c", "level", "dog"])
        inner = grid[1:-1, 1:-1, 1:-1]
        above, below = np.abs(inner) > min_abs, np.abs(inner) > min_abs
        for at in np.ndindex(3, 3, 3):
            if at != (1, 1, 1):
                near = grid[tuple(slice(a, a + n) for a, n in zip(at, inner.shape))]
                above &= inner > near
                below &= inner < near
        level, r, c = (x + 1 for x in np.nonzero(above | below))
        value, r, c = grid[level, r, c], r + low[0], c + low[1]
        own = (r // SIDE == key[1].as_py()) & (c // SIDE == key[2].as_py())
        return pa.table({"image_id": pa.repeat(key[0], int(own.sum())), "r": r[own].astype(np.int32), "c": c[own].astype(np.int32),
                         "level": level[own].astype(np.int32), "dog": value[own]})

    kind = dog.schema["image_id"].dataType.simpleString()
    return by_tile(dog, 1).applyInArrow(run, f"image_id {kind}, r int, c int, level int, dog double")


def _orientations(tile: Tile, r: np.ndarray, c: np.ndarray, sigma: float, margin: int) -> np.ndarray:
    """Dominant direction, in tens of degrees, of the blurred gradients at the 49
    samples around each point.  Gradients are rounded to 1e-9 grey levels, so that
    rounding errors don't choose a bin."""
    blurred, (height, width) = tile.blurred(sigma, margin), tile.size
    (top, _), (left, _) = tile.span(margin)
    steps = np.array([math.ceil(1.5 * i * sigma) for i in range(-3, 4)])
    dr, dc = (x.ravel() for x in np.meshgrid(steps, steps, indexing="ij"))
    point, sample = np.nonzero((r[:, None] + dr >= 0) & (r[:, None] + dr < height) & (c[:, None] + dc >= 0) & (c[:, None] + dc < width))
    y, x = r[point] + dr[sample], c[point] + dc[sample]
    read = lambda y, x: blurred[mirrored(y, height) - top, mirrored(x, width) - left]
    gx, gy = np.round(read(y, x + 1) - read(y, x - 1), 9), np.round(read(y + 1, x) - read(y - 1, x), 9)
    weight = np.hypot(gx, gy) * np.exp(-2 * (dr ** 2 + dc ** 2) / (9 * sigma ** 2))[sample]
    bins = np.zeros((len(r), 36))
    np.add.at(bins, (point, (np.degrees(np.arctan2(gy, gx)) % 360 // 10).astype(int) % 36), weight)
    return np.round(bins, 9).argmax(axis=1)


def orient(cells: DataFrame, points: DataFrame, sigmas: list[float]) -> DataFrame:
    """Add to each point (``image_id``, ``r``, ``c``, ``level``) its ``orientation``
    in degrees, a multiple of 10."""
    margin = math.ceil(4.5 * max(sigmas)) + 1
    reach = margin + math.ceil(3 * max(sigmas))
    kind = cells.schema["image_id"].dataType.simpleString()
    names = ["image_id", "r", "c", "level"]

    def run(key, around, found):
        found = found.select(names)
        angle = np.zeros(len(found), np.int32)
        if len(found):
            tile = Tile(key, around, reach)
            r, c, level = (found[name].to_numpy() for name in names[1:])
            for k in np.unique(level):
                angle[level == k] = 10 * _orientations(tile, r[level == k], c[level == k], sigmas[k], margin)
        return found.append_column("orientation", pa.array(angle))

    return by_tile(cells.select("image_id", "r", "c", "v"), reach).cogroup(by_tile(points.select(*names), 0)).applyInArrow(
        run, f"image_id {kind}, r int, c int, level int, orientation int")
