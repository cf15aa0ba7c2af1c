"""Plan shapes: cleaning is narrow, flags reach the Parquet reader, no Python UDFs anywhere."""

from __future__ import annotations

import pytest

from seaprofile.plans import charts, learning, readings, registry
from seaprofile.plans.common import clean


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_exchange_and_pushes_flags(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan_text(clean(spark, small))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "Exchange" not in text
    assert "EqualTo(pres_adjusted_qc,1)" in text and "EqualTo(temp_adjusted_qc,1)" in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_text(readings.depth_band_profile(spark, small))
    assert "calib_comment" not in text and "psal" not in text


def test_band_profile_aggregates_before_the_shuffle(spark, small):
    text = plan_text(readings.depth_band_profile(spark, small))
    assert "partial_avg" in text and "partial_count" in text


@pytest.mark.parametrize("job", [
    readings.depth_band_profile, readings.quarantine_invalid_readings, charts.temp_kde,
    charts.geo_band_temp_grid, charts.cluster_summary, learning.roc_auc_binned,
    registry.readings_enrich_platform, registry.profile_version_upsert,
    registry.current_band_profile, registry.late_arrivals,
], ids=lambda f: f.__name__)
def test_no_python_udf(spark, small, job):
    text = plan_text(job(spark, small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                   "PythonUDF"):
        assert marker not in text


def test_registry_join_is_broadcast_when_small(spark, small):
    text = plan_text(registry.readings_enrich_platform(spark, small))
    assert "BroadcastHashJoin" in text
