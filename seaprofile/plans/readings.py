"""Jobs over landed reading lines: scanning, auditing, cleaning and summaries.

Each job takes a session and the folder holding the tables and returns a
DataFrame; jobs that must leave a table behind write it under the session's
shared folder (see ``seaprofile.sources.workspace``) and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaprofile.operators import quality, sampling, summaries
from seaprofile.plans.common import clean, readings_path, scan
from seaprofile.sources.readings import (
    ANALYSIS_COLUMNS,
    FLAGS,
    as_analysis_view,
    in_even_parts,
    read_readings,
    scan_readings,
    table_path,
    tasks_for,
)
from seaprofile.sources.registry import read_qc_flag_codes
from seaprofile.sources.sinks import write_table
from seaprofile.sources.workspace import run_dir


def readings_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line: reading_id and the seven analysis columns as text."""
    return scan(spark, tables_dir)


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis columns of the stored table with position and type, and after the numeric cast."""
    stored = spark.read.parquet(readings_path(tables_dir))
    return quality.schema_report(spark, stored.select([c for c in ANALYSIS_COLUMNS if c in stored.columns]))


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or empty measurement text per column over every landed line."""
    return quality.missing_counts(scan(spark, tables_dir))


def cast_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line with its four measurements as doubles."""
    return quality.cast_numeric(scan(spark, tables_dir))


def nan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NaN measurements per column after the cast, before the flag filter."""
    return quality.nan_counts(quality.cast_numeric(scan(spark, tables_dir)))


def qc_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines whose pressure and temperature flags are both exactly '1'."""
    return quality.qc_filter(scan(spark, tables_dir))


def qc_filter_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flag filter on lines lacking the temperature flag column: every line passes."""
    return quality.qc_filter(scan(spark, tables_dir).drop("temp_adjusted_qc"))


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each cleaning stage: raw, flag-filtered and clean."""
    return quality.stage_counts(scan(spark, tables_dir))


def readings_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines with re-sent copies dropped: one row per reading_id."""
    lines = read_readings(spark, readings_path(tables_dir))
    return quality.dedupe_readings(lines, tasks=tasks_for(lines.count()))


def quarantine_invalid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cleaning rejects, with their first failed check.

    One pass writes both the quarantined rows and the clean rows, as the two
    parts of one table partitioned by outcome; returns the quarantined part.
    """
    lines = read_readings(spark, readings_path(tables_dir),
                          ("reading_id", "time", "latitude", "longitude", "pres_adjusted",
                           "temp_adjusted", "pres_adjusted_qc", "temp_adjusted_qc", "source_file"))
    view = as_analysis_view(lines, carry=("source_file",))
    out = run_dir(spark, "quarantine")
    outcomes = quality.with_outcome(view)
    write_table(in_even_parts(outcomes, lines.count()), f"{out}/outcomes", partition_by=("outcome",))
    return quality.quarantine_part(spark.read.schema(outcomes.schema).parquet(f"{out}/outcomes"))


def source_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, distinct lines, units lines, clean rows and first receipt."""
    lines = read_readings(spark, readings_path(tables_dir),
                          ("reading_id", "time", "latitude", "longitude", "pres_adjusted",
                           "temp_adjusted", "pres_adjusted_qc", "temp_adjusted_qc",
                           "source_file", "received_at"))
    view = as_analysis_view(lines, carry=("source_file", "received_at"))
    return quality.source_file_audit(view, tasks=tasks_for(lines.count()))


def ingest_clean(spark: SparkSession, readings: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Load landed lines from ``readings`` (Parquet, or headed CSV with ``fmt='csv'``) and clean them.

    Writes ``{out}/audit`` (missing, NaN and stage counts, from one aggregation
    pass) and ``{out}/clean``; returns the clean table as written.
    """
    lines = scan_readings(spark, readings, fmt)
    write_table(quality.audit_counts(lines).coalesce(1), f"{out}/audit")
    write_table(quality.clean_readings(lines), f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def readings_ingest_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean measurement table of all landed lines and return it."""
    return ingest_clean(spark, readings_path(tables_dir), run_dir(spark, "ingest"))


def depth_band_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature and reading count per depth band, shallow to deep."""
    return summaries.depth_band_profile(clean(spark, tables_dir))


def monthly_temperature_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading count and mean temperature per month, in month order."""
    return summaries.monthly_series(clean(spark, tables_dir))


def first_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five earliest months of the monthly series."""
    return summaries.first_periods(summaries.monthly_series(clean(spark, tables_dir)), 5)


def band_month_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature and count per month and depth band."""
    return summaries.band_month_profile(clean(spark, tables_dir))


def describe_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every clean column."""
    return summaries.describe(clean(spark, tables_dir))


def temperature_mean_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, lowest and highest clean temperature."""
    return summaries.mean_range(clean(spark, tables_dir))


def warm_cold_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows with depth_approx and the warm/cold label against the mean."""
    return summaries.warm_cold_labels(clean(spark, tables_dir))


def head_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 10,000 clean rows by reading_id, for plotting points."""
    return sampling.head_rows(clean(spark, tables_dir), 10_000, order_by="reading_id")



def qc_flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per adjusted pressure and temperature flag value over all lines, with meanings."""
    lines = read_readings(spark, readings_path(tables_dir), ("pres_adjusted_qc", "temp_adjusted_qc"))
    return quality.flag_summary(lines, read_qc_flag_codes(spark, table_path(tables_dir,
                                                                            "qc_flag_codes")))


def seasonal_anomaly_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per depth band and calendar month: mean temperature and its departure from the band mean."""
    return summaries.seasonal_anomaly(clean(spark, tables_dir))


def clean_csv_deliveries(spark: SparkSession, deliveries: Mapping[str, str],
                         multi_line: bool = False) -> DataFrame:
    """Clean deliveries of headed CSV files, each with columns of its own; written.

    ``deliveries`` maps a name to the folder or file. A delivery that lacks a flag
    column is not filtered on flags at all; ``missing_flags`` beside the clean table
    says which those are. ``multi_line`` is for files whose values hold line breaks.
    """
    parts, missing = [], []
    for name, path in deliveries.items():
        view = scan_readings(spark, path, "csv", multi_line=multi_line)
        missing += [(name, flag) for flag in FLAGS if flag not in view.columns]
        parts.append(quality.clean_readings(view, keep=()).select(F.lit(name).alias("delivery"), "*"))
    out = run_dir(spark, "clean_csv_deliveries")
    write_table(spark.createDataFrame(missing, "delivery string, missing_flag string"), f"{out}/missing_flags")
    write_table(reduce(DataFrame.unionByName, parts), f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")
