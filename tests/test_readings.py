"""Cleaning and summaries against their plain-SQL statements, on every table copy."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck, tables_dir

from seaprofile.functions import BAND_LABELS
from seaprofile.operators import plain_sql, quality, sampling, summaries
from seaprofile.plans import readings as jobs
from seaprofile.sources.readings import LINES_PER_TASK, in_even_parts, read_readings, scan_readings, table_path

CASES = [
    (jobs.readings_scan, plain_sql.SCAN_READINGS_SQL),
    (jobs.cast_measurements, plain_sql.CAST_MEASUREMENTS_SQL),
    (jobs.depth_band_profile, summaries.DEPTH_BAND_PROFILE_SQL),
    (jobs.monthly_temperature_series, summaries.MONTHLY_TEMPERATURE_SERIES_SQL),
    (jobs.first_months, summaries.FIRST_MONTHS_SQL),
    (jobs.band_month_profile, summaries.BAND_MONTH_PROFILE_SQL),
    (jobs.describe_clean, summaries.DESCRIBE_CLEAN_SQL),
    (jobs.temperature_mean_range, summaries.TEMPERATURE_MEAN_RANGE_SQL),
    (jobs.warm_cold_labels, summaries.WARM_COLD_LABELS_SQL),
    (jobs.missing_counts, quality.MISSING_COUNTS_SQL),
    (jobs.nan_counts, quality.NAN_COUNTS_SQL),
    (jobs.qc_filter, quality.QC_FILTER_SQL),
    (jobs.stage_counts, quality.STAGE_COUNTS_SQL),
    (jobs.readings_dedupe, quality.READINGS_DEDUPE_SQL),
    (jobs.source_file_audit, quality.SOURCE_FILE_AUDIT_SQL),
    (jobs.quarantine_invalid_readings, quality.QUARANTINE_INVALID_READINGS_SQL),
    (jobs.head_rows, sampling.HEAD_ROWS_SQL),
    (jobs.qc_flag_summary, quality.QC_FLAG_SUMMARY_SQL),
    (jobs.seasonal_anomaly_by_band, summaries.SEASONAL_ANOMALY_BY_BAND_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    expected = duck(d).sql(sql).df()
    actual = job(spark, d).toPandas()
    assert_same_rows(actual, expected)


def test_ingest_clean_matches_and_is_idempotent(spark, medium):
    clean = jobs.readings_ingest_clean(spark, medium)
    expected = duck(medium).sql(plain_sql.CLEAN_READINGS_SQL).df()
    assert_same_rows(clean.toPandas(), expected)
    again = quality.drop_incomplete(clean)
    assert again.count() == clean.count()


def test_band_profile_order_and_counts(spark, medium):
    rows = jobs.depth_band_profile(spark, medium).collect()
    assert [r.band_rank for r in rows] == sorted(r.band_rank for r in rows)
    assert [r.depth_range for r in rows] == [BAND_LABELS[r.band_rank - 1] for r in rows]
    total = jobs.stage_counts(spark, medium).filter("stage = 'clean'").first().row_count
    assert sum(r.measurement_count for r in rows) == total


def test_stage_counts_never_rise(spark, odd):
    counts = {r.stage: r.row_count for r in jobs.stage_counts(spark, odd).collect()}
    assert counts["raw"] >= counts["flag_filtered"] >= counts["clean"]


def test_fallback_keeps_every_line(spark, odd):
    out = jobs.qc_filter_fallback(spark, odd)
    assert "temp_adjusted_qc" not in out.columns
    assert out.count() == jobs.readings_scan(spark, odd).count()


def test_quarantine_and_clean_cover_input(spark, odd):
    q = jobs.quarantine_invalid_readings(spark, odd).count()
    c = jobs.stage_counts(spark, odd).filter("stage = 'clean'").first().row_count
    assert q + c == jobs.readings_scan(spark, odd).count()


def test_schema_report(spark, small):
    rows = jobs.schema_report(spark, small).collect()
    assert len(rows) == 16
    cast = {r.column_name: r.data_type for r in rows if r.stage == "cast"}
    assert cast["latitude"] == "double" and cast["reading_id"] == "bigint"
    assert cast["time"] == "string"


def test_schema_report_tells_stored_types(spark, tmp_path):
    # made up for the test: a table whose latitude is stored as a float, without flags
    spark.sql("select 'x' as time, 1f as latitude, '2' as longitude, '3' as pres_adjusted, "
              "'4' as temp_adjusted, 5 as reading_id").write.parquet(f"{tmp_path}/float_readings.parquet")
    rows = {(r.stage, r.position): (r.column_name, r.data_type)
            for r in jobs.schema_report(spark, str(tmp_path)).collect()}
    assert len(rows) == 12
    assert rows["raw", 1] == ("reading_id", "int")
    assert rows["raw", 3] == ("latitude", "float")
    assert rows["cast", 3] == ("latitude", "double")


def test_monthly_series_ordered(spark, small):
    months = [r.year_month for r in jobs.monthly_temperature_series(spark, small).collect()]
    assert months == sorted(months)


def test_quarantine_run_writes_clean_part(spark, odd):
    from seaprofile.sources.workspace import shared_dir

    jobs.quarantine_invalid_readings(spark, odd)
    outcomes = spark.read.parquet(
        sorted(__import__("glob").glob(
            shared_dir(spark).replace("file:", "") + "/seaprofile/quarantine/*/outcomes"),
            key=__import__("os").path.getmtime)[-1])
    expected = duck(odd).sql(plain_sql.CLEAN_READINGS_SQL).df()
    assert_same_rows(quality.clean_part(outcomes).toPandas(), expected)


def test_ingest_audit_counts(spark, small):
    from seaprofile.plans.common import readings_path
    import tempfile

    out = tempfile.mkdtemp(prefix="ingest-")
    jobs.ingest_clean(spark, readings_path(small), out)
    audit = {(r.audit, r.item): r.row_count for r in spark.read.parquet(f"{out}/audit").collect()}
    stages = {r.stage: r.row_count for r in jobs.stage_counts(spark, small).collect()}
    missing = jobs.missing_counts(spark, small).first().asDict()
    nans = jobs.nan_counts(spark, small).first().asDict()
    for stage, n in stages.items():
        assert audit[("stage", stage)] == n
    for c in missing:
        assert audit[("missing", c)] == missing[c]
        assert audit[("nan", c)] == nans[c]


def test_only_the_receiving_tasks_sort_lines_to_drop_copies(spark, small):
    lines = read_readings(spark, table_path(small, "float_readings"))
    once = quality.dedupe_readings(lines, tasks=3)
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.rindex("Sort") < plan.index("Exchange ")
    assert once.count() == quality.dedupe_readings(lines).count()


def test_file_audit_is_the_same_over_any_number_of_tasks(spark, small):
    lines = scan_readings(spark, table_path(small, "float_readings"), carry=("source_file", "received_at"))
    assert_same_rows(quality.source_file_audit(lines, tasks=5).toPandas(), quality.source_file_audit(lines).toPandas())


def test_many_rows_come_in_parts_of_a_fixed_size(spark):
    rows = spark.range(100).withColumnRenamed("id", "reading_id").coalesce(1)
    assert in_even_parts(rows, 100).rdd.getNumPartitions() == 1
    many = in_even_parts(rows, 40 * LINES_PER_TASK)
    assert many.rdd.getNumPartitions() == 40 and many.count() == 100


def test_outcomes_parse_each_measurement_once(spark, small):
    view = scan_readings(spark, table_path(small, "float_readings"), carry=("source_file",))
    plan = quality.with_outcome(view)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == len(quality.MEASUREMENTS)
