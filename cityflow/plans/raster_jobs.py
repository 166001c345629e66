"""Raster jobs over the ``image_pixels`` cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityflow.operators import raster as rs
from cityflow.sources.tables import table


def _cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "image_pixels")


def neighbour_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.neighbour_counts(_cells(spark, base_dir))


def sobel_gradients(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.sobel(_cells(spark, base_dir))


def laplacian_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.laplacian_edges(_cells(spark, base_dir))


def gaussian_derivative_edges(spark: SparkSession, base_dir: str, sigma: float = 1.0) -> DataFrame:
    return rs.gaussian_derivative_edges(_cells(spark, base_dir), sigma)


def gaussian_scale_space(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.scale_space(_cells(spark, base_dir))


def scale_space_extrema(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.scale_space_extrema(rs.scale_space(_cells(spark, base_dir)))


def local_maxima(spark: SparkSession, base_dir: str, threshold: int = 200) -> DataFrame:
    return rs.local_maxima(_cells(spark, base_dir), threshold)


def corner_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.corner_scores(_cells(spark, base_dir))


def dominant_orientation(spark: SparkSession, base_dir: str) -> DataFrame:
    cells = _cells(spark, base_dir)
    return rs.dominant_orientation(cells, rs.local_maxima(cells))


def match_template(spark: SparkSession, base_dir: str) -> DataFrame:
    cells = _cells(spark, base_dir)
    return rs.match_template(cells, rs.first_image_template(cells))


def histogram_mask(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.histogram_mask(_cells(spark, base_dir))


def mask_opening(spark: SparkSession, base_dir: str, op: str = "opening") -> DataFrame:
    return rs.morphology(_cells(spark, base_dir), op)


def mask_area_perimeter(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.area_perimeter(_cells(spark, base_dir))


def connected_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.connected_regions(_cells(spark, base_dir))


def pool_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.pool_regions(_cells(spark, base_dir))


def grey_level_quantize(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    return rs.grey_level_quantize(_cells(spark, base_dir), k)


def half_disc_contours(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.half_disc_contours(_cells(spark, base_dir))


def oriented_keypoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.oriented_keypoints(table(spark, base_dir, "image_pixels"))
