"""Registry joins, listing parsing and profile versions against their SQL statements."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck, tables_dir
from pyspark.sql import functions as F

from seaprofile.operators import arrivals, registry, versions
from seaprofile.plans import registry as jobs
from seaprofile.sources.buckets import bucket_parts, latest_buckets
from seaprofile.sources.readings import LEAST_TASKS, LINES_PER_TASK, read_readings, table_path, tasks_for
from seaprofile.sources.workspace import run_dir

CASES = [
    (jobs.readings_enrich_platform, registry.READINGS_ENRICH_PLATFORM_SQL),
    (jobs.project_band_profile, registry.PROJECT_BAND_PROFILE_SQL),
    (jobs.orphan_platforms, registry.ORPHAN_PLATFORMS_SQL),
    (jobs.platform_activity_summary, registry.PLATFORM_ACTIVITY_SUMMARY_SQL),
    (jobs.monthly_active_platforms, registry.MONTHLY_ACTIVE_PLATFORMS_SQL),
    (jobs.index_readings_reconciliation, registry.INDEX_READINGS_RECONCILIATION_SQL),
    (jobs.late_arrivals, arrivals.LATE_ARRIVALS_SQL),
    (jobs.profile_index_load, versions.PROFILE_INDEX_LOAD_SQL),
    (jobs.profile_index_upsert, versions.PROFILE_INDEX_UPSERT_SQL),
    (jobs.profile_version_upsert, versions.PROFILE_VERSION_UPSERT_SQL),
    (jobs.current_band_profile, versions.CURRENT_BAND_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    expected = duck(d).sql(sql).df()
    actual = job(spark, d).toPandas()
    assert_same_rows(actual, expected, rel=1e-9)


def test_version_merge_is_order_free(spark, small):
    lines = read_readings(spark, table_path(small, "float_readings"))
    whole = versions.current_versions(lines)
    parts = lines.withColumn("_p", F.pmod(F.xxhash64("source_file", "received_at"), F.lit(3)))
    current = versions.profile_lines(lines.limit(0))
    for p in (2, 0, 1):
        current = versions.merge_versions(current, parts.filter(F.col("_p") == p).drop("_p"))
    a = sorted(r.reading_id for r in whole.select("reading_id").collect())
    b = sorted(r.reading_id for r in current.select("reading_id").collect())
    assert a == b


def test_delayed_mode_replaces_real_time(spark):
    cols = ["reading_id", "platform_number", "cycle_number", "direction", "data_mode",
            "received_at", "time"]
    # made-up deliveries of one profile: real time first, delayed mode later, then a late real-time copy
    rows = [
        (1, "9100001 ", "1", "A", "R", "2020-01-01 00:00:00", "t"),
        (2, "9100001", "1", "A", "R", "2020-01-01 00:00:00", "t"),
        (3, "9100001", "1", "A", "D", "2020-06-01 00:00:00", "t"),
        (4, "9100001", "1", "A", "D", "2020-06-01 00:00:00", "t"),
        (4, "9100001", "1", "A", "D", "2020-06-01 00:00:00", "t"),
        (5, "9100001", "1", "A", "R", "2021-01-01 00:00:00", "t"),
    ]
    df = spark.createDataFrame(rows, cols).withColumn("received_at", F.to_timestamp("received_at"))
    out = versions.current_versions(df).collect()
    assert sorted(r.reading_id for r in out) == [3, 4]
    assert {r.platform_number for r in out} == {"9100001"}


def test_merge_rewrites_only_the_buckets_of_its_profiles(spark, small):
    lines = read_readings(spark, table_path(small, "float_readings"))
    table = run_dir(spark, "merge-test")
    jobs.merge_deliveries(lines, table, 0)
    before = latest_buckets(spark, table)
    one = lines.filter("platform_number is not null").limit(1)
    jobs.merge_deliveries(one, table, 1)
    after = latest_buckets(spark, table)
    assert len(before) > 1 and set(before.values()) == {0}
    assert sorted(after.values()) == [0] * (len(before) - 1) + [1]
    # the line was there already, so merging it again changes nothing
    whole = versions.current_versions(lines)
    assert_same_rows(jobs.current_profiles(spark, table).toPandas(), whole.toPandas())
    jobs.merge_deliveries(one.limit(0), table, 2)
    assert latest_buckets(spark, table) == after


def test_larger_tables_get_more_buckets():
    assert jobs.version_buckets(0) == jobs.version_buckets(jobs.BUCKET_LINES) == jobs.VERSION_BUCKETS
    assert jobs.version_buckets(100 * jobs.BUCKET_LINES + 1) == 101


def test_current_versions_shuffle_the_lines_once(spark, small):
    lines = read_readings(spark, table_path(small, "float_readings"))
    current = versions.current_versions(lines, tasks=3)
    assert current._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert_same_rows(current.toPandas(), versions.current_versions(lines).toPandas())


def test_a_task_sorts_as_many_lines_whatever_the_size():
    assert tasks_for(0) == LEAST_TASKS
    assert tasks_for(1000 * LINES_PER_TASK) == 1000


def test_a_merge_writes_each_bucket_in_few_files(spark, small):
    lines = read_readings(spark, table_path(small, "float_readings"))
    table = run_dir(spark, "merge-files-test")
    jobs.merge_deliveries(lines.repartition(20), table, 0)
    files = jobs.current_profiles(spark, table).inputFiles()
    assert len(files) == len(latest_buckets(spark, table))


def test_small_batches_add_to_a_bucket_until_it_has_doubled(spark, small):
    lines = read_readings(spark, table_path(small, "float_readings")).filter("platform_number is not null")
    table = run_dir(spark, "merge-small-test")
    parts = [F.pmod(F.xxhash64("received_at"), F.lit(8)) == n for n in range(8)]
    jobs.merge_deliveries(lines.filter(~parts[6] & ~parts[7]), table, 0, n_buckets=1)
    jobs.merge_deliveries(lines.filter(parts[6]), table, 1, n_buckets=1)
    jobs.merge_deliveries(lines.filter(parts[7]), table, 2, n_buckets=1)
    # the second and third version hold lines of their own batch only
    assert list(bucket_parts(spark, table)[0]) == [0, 1, 2]
    assert spark.read.parquet(f"{table}/versions/v=2").count() <= lines.filter(parts[7]).count()
    whole = versions.current_versions(lines)
    assert_same_rows(jobs.current_profiles(spark, table).toPandas(), whole.toPandas())
    jobs.merge_deliveries(lines, table, 3, n_buckets=1)
    assert list(bucket_parts(spark, table)[0]) == [3]
    assert_same_rows(jobs.current_profiles(spark, table).toPandas(), whole.toPandas())
