"""Jobs that compute the data behind the charts, over the whole clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seaprofile.operators import clusters, distributions
from seaprofile.plans.common import clean


def temp_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histogram of clean temperatures."""
    return distributions.histogram(clean(spark, tables_dir), "temp_adjusted")


def temp_kde(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of clean temperatures on 200 grid points."""
    return distributions.kde(clean(spark, tables_dir), "temp_adjusted")


def pressure_temp_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per 50 dbar by 1 °C cell."""
    return distributions.pressure_temp_grid(clean(spark, tables_dir))


def pressure_temp_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of pressure and temperature."""
    return distributions.correlation(clean(spark, tables_dir))


def geo_temp_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature and rows per one-degree map cell."""
    return distributions.geo_temp_grid(clean(spark, tables_dir))


def geo_band_temp_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature and rows per depth band and one-degree map cell."""
    return distributions.geo_band_temp_grid(clean(spark, tables_dir))


def approx_band_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate temperature quartiles and median per depth band."""
    return distributions.band_quantiles(clean(spark, tables_dir))


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean reading's nearest of the four given water-mass centres."""
    return clusters.assign_clusters(clean(spark, tables_dir)).select("reading_id", "cluster")


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and mean position, pressure and temperature per given water mass."""
    return clusters.cluster_summary(clusters.assign_clusters(clean(spark, tables_dir)))


def cluster_geo_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per water mass and one-degree map cell."""
    assigned = clusters.assign_clusters(clean(spark, tables_dir))
    return distributions.grid(assigned, "longitude", "latitude", by=("cluster",),
                              x_name="lon_bin", y_name="lat_bin")


def cluster_profile_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per water mass and pressure-temperature cell."""
    assigned = clusters.assign_clusters(clean(spark, tables_dir))
    return distributions.grid(assigned, "pres_adjusted", "temp_adjusted", 50.0, 1.0,
                              by=("cluster",), x_name="pres_bin", y_name="temp_bin")
