"""Joining readings to the float registry and to the profile listing.

The registry has one row per float, far fewer than readings; it is broadcast
only after its row count is checked against a limit, otherwise the join is a
shuffle join (with adaptive skew handling for the dense float). Where a result
is per float or per profile, readings are aggregated first and the join runs on
the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaprofile.functions import depth_band, platform_id, trimmed, trimmed_platform, year_month
from seaprofile.operators.plain_sql import DEPTH_BAND_SQL, clean_sql
from seaprofile.operators.versions import PROFILE_INDEX_LOAD_SQL
from seaprofile.sources.registry import normalized_project

# Largest registry (rows) that is broadcast to every task; beyond it joins shuffle.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def registry_attributes(platforms: DataFrame) -> DataFrame:
    """Per registered float: normalised project, float model and data centre."""
    return platforms.select("platform_number", normalized_project().alias("project_name"),
                            "platform_type", "dac")


def enrich_readings(clean: DataFrame, platforms: DataFrame) -> DataFrame:
    """Clean rows with their float's project, model and centre; null when unregistered.

    ``clean`` carries the landed float id text in ``platform_number``.
    """
    reg = broadcast_if_small(registry_attributes(platforms))
    rows = clean.withColumn("platform_number", platform_id("platform_number"))
    return rows.join(reg, "platform_number", "left").select(
        "reading_id", "platform_number", "time", "latitude", "longitude", "pres_adjusted",
        "temp_adjusted", "project_name", "platform_type", "dac")


def project_band_profile(clean: DataFrame, platforms: DataFrame) -> DataFrame:
    """Count and mean temperature per normalised project and depth band.

    Readings are first reduced to sums per float and band; only that small
    table is joined to the registry and regrouped by project.
    """
    per_float = (clean.withColumn("platform_number", platform_id("platform_number"))
                 .withColumn("depth_range", depth_band("pres_adjusted"))
                 .groupBy("platform_number", "depth_range")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("temp_adjusted").alias("s")))
    reg = broadcast_if_small(registry_attributes(platforms).select("platform_number",
                                                                   "project_name"))
    return (per_float.join(reg, "platform_number", "left")
            .groupBy("project_name", "depth_range")
            .agg(F.sum("n").alias("measurement_count"), F.sum("s").alias("_s"))
            .select("project_name", "depth_range", "measurement_count",
                    (F.col("_s") / F.col("measurement_count")).alias("avg_temp")))


def orphan_platforms(lines: DataFrame, platforms: DataFrame) -> DataFrame:
    """Reporting floats missing from the registry, with their line count and first receipt."""
    per_float = (lines.filter(F.col("platform_number").isNotNull())
                 .withColumn("platform_number", platform_id("platform_number"))
                 .filter(F.col("platform_number").isNotNull())
                 .groupBy("platform_number")
                 .agg(F.count(F.lit(1)).alias("line_count"),
                      F.min("received_at").alias("first_received_at")))
    reg = broadcast_if_small(platforms.select("platform_number"))
    return per_float.join(reg, "platform_number", "left_anti")


def platform_activity(clean: DataFrame, platforms: DataFrame) -> DataFrame:
    """Per float with clean rows: profiles, rows, first and last month, mean temperature.

    ``clean`` carries platform_number (text), cycle_number and direction.
    """
    per_float = (clean.withColumn("platform_number", platform_id("platform_number"))
                 .groupBy("platform_number")
                 .agg(F.count_distinct("cycle_number", "direction").alias("profile_count"),
                      F.count(F.lit(1)).alias("clean_count"),
                      F.min(year_month("time")).alias("first_month"),
                      F.max(year_month("time")).alias("last_month"),
                      F.avg("temp_adjusted").alias("avg_temp")))
    reg = broadcast_if_small(registry_attributes(platforms).select(
        "platform_number", "project_name", F.lit(True).alias("registered")))
    return per_float.join(reg, "platform_number", "left").select(
        "platform_number", F.coalesce("registered", F.lit(False)).alias("registered"),
        "project_name", "profile_count", "clean_count", "first_month", "last_month", "avg_temp")


def reading_profile_keys(lines: DataFrame) -> DataFrame:
    """Distinct profile keys of landed lines: float id and cycle as integers, direction."""
    return (lines.filter(F.col("platform_number").isNotNull())
            .select(platform_id("platform_number").alias("platform_number"),
                    trimmed("cycle_number").try_cast("int").alias("cycle_number"),
                    "direction")
            .distinct())


def reconcile_profiles(index_keys: DataFrame, reading_keys: DataFrame) -> DataFrame:
    """Keys found on exactly one side: 'index_only' or 'readings_only'."""
    i = index_keys.select("platform_number", "cycle_number", "direction").distinct() \
        .withColumn("_in_index", F.lit(True))
    r = reading_keys.withColumn("_in_readings", F.lit(True))
    cond = (i["platform_number"].eqNullSafe(r["platform_number"])
            & i["cycle_number"].eqNullSafe(r["cycle_number"])
            & i["direction"].eqNullSafe(r["direction"]))
    both = i.join(r, cond, "full_outer")
    return (both.filter(F.col("_in_index").isNull() | F.col("_in_readings").isNull())
            .select(F.coalesce(i["platform_number"], r["platform_number"]).alias("platform_number"),
                    F.coalesce(i["cycle_number"], r["cycle_number"]).alias("cycle_number"),
                    F.coalesce(i["direction"], r["direction"]).alias("direction"),
                    F.when(F.col("_in_index").isNull(), F.lit("readings_only"))
                    .otherwise(F.lit("index_only")).alias("side")))


def monthly_active_platforms(clean: DataFrame) -> DataFrame:
    """Distinct trimmed floats and clean rows per month, in month order."""
    return (clean.groupBy(year_month("time").alias("year_month"))
            .agg(F.count_distinct(trimmed_platform("platform_number")).alias("platforms"),
                 F.count(F.lit(1)).alias("measurement_count"))
            .orderBy("year_month"))


_REGISTRY_SQL = """
SELECT platform_number, upper(trim(project_name)) AS project_name, platform_type, dac FROM platforms
"""

READINGS_ENRICH_PLATFORM_SQL = f"""
SELECT c.reading_id, c.platform_number, c.time, c.latitude, c.longitude, c.pres_adjusted,
       c.temp_adjusted, r.project_name, r.platform_type, r.dac
FROM (SELECT * REPLACE (TRY_CAST(trim(platform_number) AS BIGINT) AS platform_number)
      FROM ({clean_sql(carry=('platform_number',))}) x) c
LEFT JOIN ({_REGISTRY_SQL}) r ON c.platform_number = r.platform_number
"""

PROJECT_BAND_PROFILE_SQL = f"""
SELECT project_name, {DEPTH_BAND_SQL} AS depth_range, count(*) AS measurement_count,
       avg(temp_adjusted) AS avg_temp
FROM ({READINGS_ENRICH_PLATFORM_SQL}) e
GROUP BY 1, 2
"""

ORPHAN_PLATFORMS_SQL = """
SELECT TRY_CAST(trim(platform_number) AS BIGINT) AS platform_number, count(*) AS line_count,
       min(received_at) AS first_received_at
FROM float_readings
WHERE platform_number IS NOT NULL AND TRY_CAST(trim(platform_number) AS BIGINT) IS NOT NULL
  AND TRY_CAST(trim(platform_number) AS BIGINT) NOT IN (SELECT platform_number FROM platforms)
GROUP BY 1
"""

PLATFORM_ACTIVITY_SUMMARY_SQL = f"""
SELECT c.platform_number, r.platform_number IS NOT NULL AS registered, r.project_name,
       count(DISTINCT (cycle_number, direction)) FILTER (WHERE cycle_number IS NOT NULL AND direction IS NOT NULL)
           AS profile_count,
       count(*) AS clean_count, min(substr(time, 1, 7)) AS first_month,
       max(substr(time, 1, 7)) AS last_month, avg(temp_adjusted) AS avg_temp
FROM (SELECT * REPLACE (TRY_CAST(trim(platform_number) AS BIGINT) AS platform_number)
      FROM ({clean_sql(carry=('platform_number', 'cycle_number', 'direction'))}) x) c
LEFT JOIN ({_REGISTRY_SQL}) r ON c.platform_number = r.platform_number
GROUP BY c.platform_number, r.platform_number, r.project_name
"""

MONTHLY_ACTIVE_PLATFORMS_SQL = f"""
SELECT substr(time, 1, 7) AS year_month, count(DISTINCT trim(platform_number)) AS platforms,
       count(*) AS measurement_count
FROM ({clean_sql(carry=('platform_number',))}) c
GROUP BY 1 ORDER BY 1
"""

INDEX_READINGS_RECONCILIATION_SQL = f"""
WITH i AS (SELECT DISTINCT platform_number, cycle_number, direction FROM ({PROFILE_INDEX_LOAD_SQL}) p),
r AS (SELECT DISTINCT TRY_CAST(trim(platform_number) AS BIGINT) AS platform_number,
             TRY_CAST(trim(cycle_number) AS INTEGER) AS cycle_number, direction
      FROM float_readings WHERE platform_number IS NOT NULL)
SELECT * , 'index_only' AS side FROM (SELECT * FROM i EXCEPT SELECT * FROM r)
UNION ALL
SELECT *, 'readings_only' AS side FROM (SELECT * FROM r EXCEPT SELECT * FROM i)
"""
