"""What profiles at the same pressures tell together: heat, corrections of late deliveries, main modes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from seaprofile.functions import platform_id
from seaprofile.operators.profiles import (
    LISTED_SQL,
    STANDARD_LEVELS_SQL,
    STANDARD_PRESSURES,
    at_pressure_sql,
    level_segments,
    levels_sql,
    with_position,
)
from seaprofile.operators.versions import PROFILE_KEY

# Heat capacity (J/kg K) and gravity (m/s²), which turn °C dbar into J/m²: a dbar is 10,000 N/m².
HEAT_PER_DEGREE_DBAR = 3990 * 10_000 / 9.81
HEAT_LIMITS = (10.0, 700.0)

# Levels that a profile's shape is made of.
SHAPE_PRESSURES = STANDARD_PRESSURES[:8]


def heat_content(clean: DataFrame, listing: DataFrame, limits: tuple[float, float] = HEAT_LIMITS,
                 cell: float = 10.0) -> DataFrame:
    """Mean heat (GJ/m²) between two pressures per sea region and month, and its departure from the season.

    Only profiles whose levels enclose both pressures count. The usual heat of a
    calendar month is the plain mean over its years in the region.
    """
    top, bottom = (F.lit(p) for p in limits)
    upper, lower = F.greatest("level", top), F.least("next_level", bottom)
    slope = (F.col("next_temp") - F.col("level_temp")) / (F.col("next_level") - F.col("level"))
    middle = F.col("level_temp") + slope * ((upper + lower) / 2 - F.col("level"))
    measured = (level_segments(clean).groupBy(*PROFILE_KEY)
                .agg(F.min("level").alias("first"), F.max("level").alias("last"),
                     F.sum(F.when(lower > upper, middle * (lower - upper))).alias("degree_dbar"))
                .filter((F.col("first") <= top) & (F.col("last") >= bottom)))
    year, month = F.year("day"), F.month("day")
    # the day in UTC, whatever the session's time zone
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("profile_time") / 86_400).cast("int"))
    region = ("lon_cell", "lat_cell")
    monthly = (with_position(measured, listing).withColumn("day", day)
               .groupBy(F.floor(F.col("longitude") / cell).alias("lon_cell"),
                        F.floor(F.col("latitude") / cell).alias("lat_cell"),
                        F.format_string("%04d-%02d", year, month).alias("year_month"))
               .agg(F.count(F.lit(1)).alias("profile_count"),
                    (F.avg("degree_dbar") * HEAT_PER_DEGREE_DBAR / 1e9).alias("heat_gj_m2")))
    season = W.partitionBy(*region, F.substring("year_month", 6, 2))
    return monthly.withColumn("anomaly_gj_m2", F.col("heat_gj_m2") - F.avg("heat_gj_m2").over(season))


def mode_corrections(delayed: DataFrame, real_time: DataFrame, platforms: DataFrame) -> DataFrame:
    """How temperatures at standard levels changed in delayed mode, per float model and pressure.

    Both inputs hold standard levels; only profiles and pressures found in both count.
    The registry's model name is null for floats that it lacks.
    """
    key = [*PROFILE_KEY, "pressure"]
    both = (delayed.join(real_time.withColumnRenamed("temperature", "first"), key)
            .select(platform_id("platform_number").alias("platform_number"), "pressure",
                    (F.col("temperature") - F.col("first")).alias("correction")))
    # summed per float before the registry is looked up
    per_float = both.groupBy("platform_number", "pressure").agg(
        F.count(F.lit(1)).alias("n"), F.sum("correction").alias("total"),
        F.sum(F.col("correction") * F.col("correction")).alias("squares"))
    models = platforms.select("platform_number", "platform_type")
    return (per_float.join(models, "platform_number", "left").groupBy("platform_type", "pressure")
            .agg(F.sum("n").alias("profile_count"), (F.sum("total") / F.sum("n")).alias("mean_correction"),
                 F.sqrt(F.sum("squares") / F.sum("n")).alias("rms_correction")))


def profile_shapes(levels: DataFrame, pressures: Sequence[int] = SHAPE_PRESSURES) -> DataFrame:
    """One row per profile that has a temperature at every pressure: these as the array ``shape``."""
    at = [F.max(F.when(F.col("pressure") == p, F.col("temperature"))) for p in pressures]
    return (levels.groupBy(*PROFILE_KEY).agg(F.array(*at).alias("shape"))
            .filter(~F.exists("shape", F.isnull)))


def vertical_modes(shapes: DataFrame, pressures: Sequence[int] = SHAPE_PRESSURES, n_modes: int = 3) -> DataFrame:
    """The main patterns of temperature over depth: eigenvectors of the levels' covariances.

    The covariances are aggregated in one pass; only their small matrix reaches the
    driver. Fewer than two profiles, or equal ones only, have no modes.
    """
    spark, n = shapes.sparkSession, len(pressures)
    at = [F.element_at("shape", i + 1) for i in range(n)]
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    row = shapes.agg(F.count(F.lit(1)), *[F.avg(c) for c in at],
                     *[F.covar_samp(at[i], at[j]) for i, j in pairs]).first()
    rows = []
    if row[0] > 1:
        means, covariance = row[1:n + 1], np.zeros((n, n))
        for (i, j), value in zip(pairs, row[n + 1:]):
            covariance[i, j] = covariance[j, i] = value
        variances, vectors = np.linalg.eigh(covariance)
        total = np.trace(covariance)
        for mode in range(1, n_modes + 1):
            share = variances[-mode] / total if total > 0 else 0.0
            if share < 1e-9:
                break
            loadings = vectors[:, -mode] * np.sign(vectors[np.abs(vectors[:, -mode]).argmax(), -mode])
            rows += [(mode, int(p), float(loading), float(share), float(mean))
                     for p, loading, mean in zip(pressures, loadings, means)]
    return spark.createDataFrame(rows, "mode int, pressure int, loading double, share double, mean_temperature double")


def mode_scores(shapes: DataFrame, modes: DataFrame) -> DataFrame:
    """How strongly each profile shows each mode: one row per profile and mode."""
    by_mode: dict[int, list] = {}
    for r in modes.orderBy("mode", "pressure").collect():
        by_mode.setdefault(r.mode, []).append(r)
    scores = [F.struct(F.lit(mode).alias("mode"), sum(
        (F.lit(r.loading) * (F.element_at("shape", i) - r.mean_temperature) for i, r in enumerate(own, 1)),
        F.lit(0.0)).alias("score")) for mode, own in by_mode.items()]
    return shapes.select(*PROFILE_KEY, F.inline(F.array(*scores).cast("array<struct<mode: int, score: double>>")))


HEAT_CONTENT_SQL = f"""
WITH ends AS ({at_pressure_sql((10, 700))}),
-- levels between the two pressures, and the pressures themselves
points AS (SELECT * FROM ends UNION
           SELECT {', '.join(PROFILE_KEY)}, level, temp FROM ({levels_sql()}) l WHERE level > 10 AND level < 700),
heat AS (
  SELECT {', '.join(PROFILE_KEY)}, sum(part) AS degree_dbar, count(*) FILTER (pressure IN (10, 700)) AS n
  FROM (SELECT *, (temperature + lead(temperature) OVER w) / 2 * (lead(pressure) OVER w - pressure) AS part
        FROM points WINDOW w AS (PARTITION BY {', '.join(PROFILE_KEY)} ORDER BY pressure)) p GROUP BY ALL),
monthly AS (
  SELECT CAST(floor(longitude / 10) AS BIGINT) AS lon_cell, CAST(floor(latitude / 10) AS BIGINT) AS lat_cell,
         strftime(profile_time, '%Y-%m') AS year_month, count(*) AS profile_count,
         avg(degree_dbar) * 3990 * 10000 / 9.81 / 1e9 AS heat_gj_m2
  FROM (SELECT TRY_CAST(trim(platform_number) AS BIGINT) AS platform_number,
               TRY_CAST(trim(cycle_number) AS INTEGER) AS cycle_number, direction, degree_dbar
        FROM heat WHERE n = 2) h JOIN ({LISTED_SQL}) l USING ({', '.join(PROFILE_KEY)}) GROUP BY ALL)
SELECT *, heat_gj_m2 - avg(heat_gj_m2) OVER (PARTITION BY lon_cell, lat_cell, year_month[6:7]) AS anomaly_gj_m2
FROM monthly
"""


def _levels_of_modes_sql(modes: str) -> str:
    return f"(WITH float_readings AS (SELECT * FROM main.float_readings WHERE data_mode IN ({modes})) {STANDARD_LEVELS_SQL})"


MODE_CORRECTIONS_SQL = f"""
SELECT platform_type, pressure, count(*) AS profile_count, avg(correction) AS mean_correction,
       sqrt(avg(correction * correction)) AS rms_correction
FROM (SELECT TRY_CAST(trim(platform_number) AS BIGINT) AS platform_number, pressure,
             d.temperature - r.temperature AS correction
      FROM {_levels_of_modes_sql("'D'")} d JOIN {_levels_of_modes_sql("'R', 'A'")} r
      USING ({', '.join(PROFILE_KEY)}, pressure)) c
LEFT JOIN platforms USING (platform_number)
GROUP BY ALL
"""
