"""Rasters cut into square tiles, so that a filter reads its cells in place.

A tile is one row: its own cells and a border of cells from the tiles around
it, as wide as the filter reaches.  Spark gathers cells into tiles before it
shuffles them, and each tile takes one NumPy pass, whatever the raster's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.session import ship_package

#: Rows and columns of a tile.  A batch of 10,000 tiles then stays below 200 MB.
SIDE = 32


def tiles_near(name: str, reach: int, side: int = SIDE) -> Column:
    """Numbers of the tiles that need the position in column ``name``."""
    x, tile = F.col(name), lambda at: F.floor(at / side).cast("int")
    return F.explode(F.sequence(F.greatest(tile(x - reach), F.lit(0)), tile(x + reach)))


def gather_tiles(cells: DataFrame, reach: int, value: str) -> DataFrame:
    """One row per tile: ``image_id``, tile numbers ``tr`` and ``tc``, the raster's
    height ``H`` and width ``W``, and ``cells`` with ``reach`` cells of border."""
    placed = cells.where("image_id is not null and r is not null and c is not null")
    dims = placed.groupBy("image_id").agg((F.max("r") + 1).alias("H"), (F.max("c") + 1).alias("W"))
    cell = F.struct(F.col("r").cast("int").alias("r"), F.col("c").cast("int").alias("c"), F.col(value).cast("double").alias("v"))
    sent = placed.select("image_id", cell.alias("cell"), tiles_near("r", reach).alias("tr"))
    sent = sent.select("*", tiles_near("cell.c", reach).alias("tc"))
    return sent.groupBy("image_id", "tr", "tc").agg(F.collect_list("cell").alias("cells")).join(dims.hint("merge"), "image_id")


def mirrored(x: np.ndarray, n: int) -> np.ndarray:
    """Positions reflected into [0, n) without repeating the edge cell."""
    x = x % max(1, 2 * (n - 1))
    return np.where(x >= n, 2 * (n - 1) - x, x)


def correlate_tile(cells: tuple[np.ndarray, np.ndarray, np.ndarray], start: tuple[int, int], size: tuple[int, int],
                   taps: dict[tuple[int, int], np.ndarray], reach: int, mirror: bool):
    """Rows, columns and sums (one column per kernel) of the tile's own cells.

    Missing cells add nothing.  A cell without any value around it gets NaN.
    Repeated cells count as often as they occur.
    """
    r, c, v = cells
    shape = (SIDE + 2 * reach, SIDE + 2 * reach)
    at = (r - start[0] + reach, c - start[1] + reach)
    total, known, copies = np.zeros(shape), np.zeros(shape, bool), np.zeros(shape, np.int64)
    np.add.at(total, at, np.nan_to_num(v))
    np.add.at(copies, at, 1)
    known[at[0][~np.isnan(v)], at[1][~np.isnan(v)]] = True
    own = [np.arange(s, min(s + SIDE, n)) for s, n in zip(start, size)]
    sums = np.zeros((len(own[0]), len(own[1]), len(next(iter(taps.values())))))
    held, valued = np.zeros(sums.shape[:2], bool), np.zeros(sums.shape[:2], bool)
    for offset, weights in taps.items():
        places = [x + d for x, d in zip(own, offset)]
        if mirror:
            places = [mirrored(x, n) for x, n in zip(places, size)]
        read = np.ix_(*(x - s + reach for x, s in zip(places, start)))
        sums += total[read][..., None] * weights
        held |= copies[read] > 0
        valued |= known[read]
    times = copies[reach:reach + len(own[0]), reach:reach + len(own[1])]
    sums = np.where(valued[..., None], sums * times[..., None], np.nan)
    rows, columns = np.nonzero(held & (times > 0))
    return own[0][rows], own[1][columns], sums[rows, columns]


def correlate(cells: DataFrame, kernels: dict[str, list[tuple[int, int, float]]],
              border: str = "reflect", value: str = "v") -> DataFrame:
    """Correlate every cell with one or more kernels given as (dr, dc, w) taps.

    ``border='reflect'`` mirrors out-of-raster positions; ``'inside'`` drops
    them.  All kernels share one pass.
    """
    ship_package(cells.sparkSession)
    taps: dict[tuple[int, int], np.ndarray] = {}
    for i, kernel in enumerate(kernels.values()):
        for dr, dc, w in kernel:
            taps.setdefault((dr, dc), np.zeros(len(kernels)))[i] += w
    reach = max(max(map(abs, offset)) for offset in taps)
    names = ["image_id", "r", "c", *kernels]

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                image, tr, tc, found, height, width = (batch.column(n)[i] for n in ("image_id", "tr", "tc", "cells", "H", "W"))
                fields = [found.values.field(n).to_numpy(zero_copy_only=False) for n in ("r", "c", "v")]
                r, c, sums = correlate_tile(fields, (tr.as_py() * SIDE, tc.as_py() * SIDE), (height.as_py(), width.as_py()),
                                            taps, reach, border == "reflect")
                columns = [pa.repeat(image, len(r)), pa.array(r, pa.int32()), pa.array(c, pa.int32()),
                           *(pa.array(s, pa.float64(), from_pandas=True) for s in sums.T)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kinds = f"image_id {cells.schema['image_id'].dataType.simpleString()}, r int, c int"
    return gather_tiles(cells, reach, value).mapInArrow(run, ", ".join([kinds, *(f"`{k}` double" for k in kernels)]))
