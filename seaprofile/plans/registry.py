"""Jobs joining readings with the float registry and the profile listing, and version upkeep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seaprofile.operators import arrivals, quality, registry, summaries, versions
from seaprofile.plans.common import clean_with, readings_path
from seaprofile.sources.buckets import BUCKET, bucket_parts, read_buckets, write_buckets
from seaprofile.sources.listing import load_listing
from seaprofile.sources.readings import READINGS_SCHEMA, as_analysis_view, read_readings, table_path, tasks_for
from seaprofile.sources.registry import read_platforms
from seaprofile.sources.sinks import write_table
from seaprofile.sources.workspace import run_dir

# Buckets of the current-version table: a merge rewrites those that its profiles fall into.
VERSION_BUCKETS = 16
# Lines per bucket that a larger table is planned for.
BUCKET_LINES = 50_000_000
PART = "part"


def _platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_platforms(spark, table_path(tables_dir, "platforms"))


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_listing(spark, table_path(tables_dir, "profile_index"))


def readings_enrich_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings with their float's registry project, model and data centre."""
    return registry.enrich_readings(clean_with(spark, tables_dir, ("platform_number",)),
                                    _platforms(spark, tables_dir))


def project_band_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean temperature per registry project and depth band."""
    return registry.project_band_profile(clean_with(spark, tables_dir, ("platform_number",)),
                                         _platforms(spark, tables_dir))


def orphan_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting floats missing from the registry."""
    lines = read_readings(spark, readings_path(tables_dir), ("platform_number", "received_at"))
    return registry.orphan_platforms(lines, _platforms(spark, tables_dir))


def platform_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per float: profiles, clean rows, first and last month, mean temperature, registry project."""
    clean = clean_with(spark, tables_dir, ("platform_number", "cycle_number", "direction"))
    return registry.platform_activity(clean, _platforms(spark, tables_dir))


def monthly_active_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct floats and clean rows per month."""
    return registry.monthly_active_platforms(clean_with(spark, tables_dir, ("platform_number",)))


def index_readings_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles listed but not landed, or landed but not listed."""
    lines = read_readings(spark, readings_path(tables_dir),
                          ("platform_number", "cycle_number", "direction"))
    return registry.reconcile_profiles(_listing(spark, tables_dir),
                                       registry.reading_profile_keys(lines))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: lines, lines received over 30 days late, and the largest delay."""
    lines = read_readings(spark, readings_path(tables_dir),
                          ("platform_number", "time", "received_at"))
    return arrivals.late_arrivals(lines)


def reporting_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each float measured without a break, to pick long unbroken series."""
    return arrivals.reporting_periods(
        read_readings(spark, readings_path(tables_dir), ("platform_number", "time")))


def profile_index_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile listing parsed into typed columns; written as a table."""
    out = run_dir(spark, "profile_index_load")
    write_table(_listing(spark, tables_dir), out)
    return spark.read.parquet(out)


def _batch_index(ts: str, batches: int, lo, hi):
    """Batch 0..batches-1 of a timestamp by equal intervals of [lo, hi]."""
    span = F.lit(max(1.0, (hi - lo).total_seconds()))
    offset = F.unix_micros(F.col(ts)) / 1e6 - F.lit(lo.timestamp())
    return F.least(F.floor(offset / span * batches), F.lit(batches - 1)).cast("int")


def profile_index_upsert(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Current listing entry per profile, built by merging listing batches in update order.

    Each batch is merged into the current listing and the result written as a
    new version of the table; the last version is returned.
    """
    parsed = _listing(spark, tables_dir)
    bounds = parsed.agg(F.min("date_update").alias("lo"), F.max("date_update").alias("hi")).first()
    out = run_dir(spark, "profile_index_upsert")
    current = versions.current_listing(parsed.limit(0))
    if bounds.lo is None:
        return current
    tagged = parsed.withColumn("_batch", _batch_index("date_update", batches, bounds.lo, bounds.hi))
    for b in range(batches):
        batch = tagged.filter(F.col("_batch") == b).drop("_batch")
        current = versions.merge_listing(current, batch)
        write_table(current, f"{out}/v{b:05d}")
        current = spark.read.parquet(f"{out}/v{b:05d}")
    return current


def receipt_ranges(lo: int, hi: int, batches: int) -> list[Column]:
    """Conditions that split lines into ``batches`` ranges of receipt time, each line in one.

    ``lo`` and ``hi`` are microseconds since 1970, so no time zone plays a part; the
    first and the last range are open.
    """
    edges = [F.timestamp_micros(F.lit(lo + (hi - lo) * b // batches)) for b in range(1, batches)]
    received = F.col("received_at")
    if not edges:
        return [F.lit(True)]
    return [received < edges[0],
            *[(received >= start) & (received < end) for start, end in zip(edges, edges[1:])],
            received >= edges[-1]]


def version_buckets(n_lines: int) -> int:
    """Buckets for a current-version table that is to take ``n_lines`` landed lines."""
    return max(VERSION_BUCKETS, -(-n_lines // BUCKET_LINES))


def merge_deliveries(batch: DataFrame, table: str, version: int,
                     n_buckets: int = VERSION_BUCKETS) -> None:
    """Merge a batch of landed lines into the current-version table kept at ``table``.

    Only the buckets of the profiles in the batch change. A bucket is read and rewritten once
    as many lines have come in as it held when it was last rewritten; until then the best
    deliveries of a batch are added to it, and ``current_profiles`` chooses between them. So the
    work of many small batches does not grow with the table. ``n_buckets`` (see
    ``version_buckets``) must stay the same over a table's life. Merging the same version again
    gives the same table.
    """
    spark = batch.sparkSession
    lines = versions.profile_lines(batch)
    incoming = {r[0]: r["count"] for r in
                lines.groupBy(versions.profile_bucket(n_buckets)).count().collect()}
    if not incoming:
        return
    stored = bucket_parts(spark, table, before=version)
    whole, added = {}, {}
    for bucket, n_lines in incoming.items():
        base, *later = stored.get(bucket, {0: 0}).values()
        if sum(later) + n_lines >= base:
            whole[bucket] = base + sum(later) + n_lines
        else:
            added[bucket] = n_lines
    current = read_buckets(spark, table, {b: stored[b] for b in whole if b in stored}, batch.schema)
    # every part lies in one bucket, so lines dealt out by part are merged and written without another shuffle
    n_parts = n_buckets * -(-tasks_for(sum(whole.values()) + sum(added.values())) // n_buckets)
    part = versions.profile_bucket(n_parts)
    both = current.unionByName(lines.select(*current.columns)).withColumn(PART, part)
    merged = versions.best_delivery_lines(both.repartition(n_parts, PART), (PART, *versions.PROFILE_KEY))
    write_buckets(merged.withColumn(BUCKET, F.col(PART) % n_buckets).drop(PART), table, version, whole, added)


def current_profiles(spark: SparkSession, table: str) -> DataFrame:
    """The current-version table that ``merge_deliveries`` keeps."""
    stored = bucket_parts(spark, table)
    several = {b: parts for b, parts in stored.items() if len(parts) > 1}
    rows = read_buckets(spark, table, {b: parts for b, parts in stored.items() if b not in several}, READINGS_SCHEMA)
    if not several:
        return rows
    n_lines = sum(sum(parts.values()) for parts in several.values())
    merged = versions.best_delivery_lines(read_buckets(spark, table, several, READINGS_SCHEMA), tasks=tasks_for(n_lines))
    return rows.unionByName(merged) if len(several) < len(stored) else merged


def profile_version_upsert(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Current version of every profile, built by merging batches of deliveries in receipt order.

    Batches are equal ranges of receipt time, selected with plain comparisons
    on ``received_at`` that the Parquet reader applies to row-group statistics
    (lines are stored in receipt order).
    """
    lines = read_readings(spark, readings_path(tables_dir))
    bounds = lines.agg(F.unix_micros(F.min("received_at")).alias("lo"),
                       F.unix_micros(F.max("received_at")).alias("hi"),
                       F.count(F.lit(1)).alias("n_lines")).first()
    if bounds.lo is None:
        return versions.profile_lines(lines.limit(0))
    out = run_dir(spark, "profile_version_upsert")
    for version, in_range in enumerate(receipt_ranges(bounds.lo, bounds.hi, batches)):
        merge_deliveries(lines.filter(in_range), out, version, version_buckets(bounds.n_lines))
    return current_profiles(spark, out)


def current_band_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-band profile over the current version of each profile only."""
    lines = read_readings(spark, readings_path(tables_dir))
    current = versions.current_versions(lines, tasks_for(lines.count()))
    clean = quality.clean_readings(as_analysis_view(current))
    return summaries.depth_band_profile(clean)

