"""Jobs over single profiles: standard levels, mixed layers, drift, neighbours, trends, flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaprofile.operators import (
    auto_flags,
    density,
    gridding,
    profiles,
    quality,
    sensor_drift,
    similar,
    summaries,
    versions,
    waters,
)
from seaprofile.plans.common import readings_path
from seaprofile.sources.listing import load_listing
from seaprofile.sources.readings import as_analysis_view, read_readings, table_path, tasks_for
from seaprofile.sources.registry import read_platforms
from seaprofile.sources.sinks import write_table
from seaprofile.sources.workspace import run_dir


def _clean_versions(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    carry = (*versions.PROFILE_KEY, *extra)
    current = versions.current_versions(lines, tasks_for(lines.count()))
    return quality.clean_readings(as_analysis_view(current, carry=carry), keep=("reading_id", *carry))


def _current_clean(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean rows of every profile's current version, with the profile they belong to."""
    return _clean_versions(read_readings(spark, readings_path(tables_dir)), extra)


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_listing(spark, table_path(tables_dir, "profile_index"))


def profile_standard_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature of every profile at the standard pressures, to compare profiles level by level."""
    return profiles.standard_levels(_current_clean(spark, tables_dir))


def mixed_layer_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep the well-mixed surface layer reaches in every profile."""
    return profiles.mixed_layer(_current_clean(spark, tables_dir))


def float_drift_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance and speed of every float from one profile to the next, to map currents."""
    return profiles.drift_segments(_listing(spark, tables_dir))


def neighbour_float_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each float's deep temperatures against those of floats near it, to find drifting sensors."""
    return profiles.neighbour_offsets(_current_clean(spark, tables_dir), _listing(spark, tables_dir))


def regional_temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warming or cooling per decade in each sea region and depth band."""
    return summaries.regional_trend(_current_clean(spark, tables_dir))


def automatic_temperature_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags for missing, impossible and spiking temperatures, whatever flags came along; written."""
    out = run_dir(spark, "automatic_temperature_flags")
    write_table(auto_flags.automatic_flags(read_readings(spark, readings_path(tables_dir))), out)
    return spark.read.parquet(out)


def density_inversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Denser water above lighter water, a sign of faulty temperature or salinity readings."""
    return density.density_inversions(_current_clean(spark, tables_dir, ("psal_adjusted", "psal_adjusted_qc")))


def regional_heat_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat of the upper 700 dbar per sea region and month, and its departure from the season."""
    return waters.heat_content(_current_clean(spark, tables_dir), _listing(spark, tables_dir))


def delayed_mode_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far real-time temperatures are from delayed-mode ones, per float model and pressure."""
    lines = read_readings(spark, readings_path(tables_dir))
    delayed, real_time = (profiles.standard_levels(_clean_versions(lines.filter(F.col("data_mode").isin(*modes))))
                          for modes in ("D", "RA"))
    return waters.mode_corrections(delayed, real_time,
                                   read_platforms(spark, table_path(tables_dir, "platforms")))


def sensor_drift_onset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each float's sensor began to drift, and how fast, by its deep temperatures."""
    deep = profiles.standard_levels(_current_clean(spark, tables_dir), (1000,))
    placed = profiles.with_position(deep, _listing(spark, tables_dir))
    return sensor_drift.drift_onsets(sensor_drift.neighbourhood_offsets(placed))


def _shapes(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """The shape of every complete profile, written once for the steps that need it."""
    levels = profiles.standard_levels(_current_clean(spark, tables_dir), waters.SHAPE_PRESSURES)
    write_table(waters.profile_shapes(levels), f"{out}/shapes")
    return spark.read.parquet(f"{out}/shapes")


def vertical_temperature_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main patterns of temperature over depth; every profile's scores on them are written too."""
    out = run_dir(spark, "vertical_temperature_modes")
    shapes = _shapes(spark, tables_dir, out)
    write_table(waters.vertical_modes(shapes), f"{out}/modes")
    modes = spark.read.parquet(f"{out}/modes")
    write_table(waters.mode_scores(shapes, modes), f"{out}/scores")
    return modes


def similar_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five profiles of other floats most like each profile, to recognise known waters."""
    return similar.similar_profiles(_shapes(spark, tables_dir, run_dir(spark, "similar_profiles")))


def gridded_temperature_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly temperature maps at standard pressures, with the uncertainty of each cell; written."""
    placed = profiles.with_position(profiles.standard_levels(_current_clean(spark, tables_dir)),
                                    _listing(spark, tables_dir))
    out = run_dir(spark, "gridded_temperature_analysis")
    write_table(gridding.gridded_temperature(placed), out)
    return spark.read.parquet(out)
