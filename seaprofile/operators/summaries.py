"""Summaries of clean readings: depth bands, months, descriptive statistics.

Each grouping has few keys, so every aggregate here runs as a partial
aggregate inside the scan's tasks followed by one small shuffle; a hot key
(a dense float, a busy month) costs nothing extra because rows are combined
before they move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from seaprofile.functions import BAND_EDGES, BAND_LABELS, band_rank, depth_approx, depth_band, year_month
from seaprofile.operators.features import finite_rows
from seaprofile.operators.plain_sql import CLEAN_READINGS_SQL, DEPTH_BAND_SQL, band_profile_sql, clean_sql
from seaprofile.operators.versions import PROFILE_VERSION_UPSERT_SQL
from seaprofile.sources.readings import MEASUREMENTS


def with_depth_band(df: DataFrame, pres: str = "pres_adjusted", edges=BAND_EDGES,
                    labels=BAND_LABELS, name: str = "depth_range") -> DataFrame:
    """Add the depth band label of each row."""
    return df.withColumn(name, depth_band(pres, edges, labels))


def order_by_labels(df: DataFrame, col: str, labels: Sequence[str] = BAND_LABELS,
                    rank_name: str = "band_rank") -> DataFrame:
    """Add the rank of each label (unknown labels last) and sort by it."""
    return df.withColumn(rank_name, band_rank(col, labels)).orderBy(rank_name)


def depth_band_profile(clean: DataFrame, edges=BAND_EDGES, labels=BAND_LABELS,
                       value: str = "temp_adjusted") -> DataFrame:
    """Mean temperature and row count per depth band, shallow to deep; empty bands absent."""
    grouped = (with_depth_band(clean, edges=edges, labels=labels)
               .groupBy("depth_range")
               .agg(F.avg(value).alias("avg_temp"), F.count(F.lit(1)).alias("measurement_count")))
    return order_by_labels(grouped, "depth_range", labels)


DEPTH_BAND_PROFILE_SQL = band_profile_sql(CLEAN_READINGS_SQL)


def monthly_series(clean: DataFrame, time: str = "time", value: str = "temp_adjusted") -> DataFrame:
    """Row count and mean temperature per month (first seven characters of the time text)."""
    return (clean.groupBy(year_month(time).alias("year_month"))
            .agg(F.count(F.lit(1)).alias("measurement_count"), F.avg(value).alias("avg_temp"))
            .orderBy("year_month"))


MONTHLY_TEMPERATURE_SERIES_SQL = f"""
SELECT substr(time, 1, 7) AS year_month, count(*) AS measurement_count,
       avg(temp_adjusted) AS avg_temp
FROM ({CLEAN_READINGS_SQL}) c
GROUP BY 1 ORDER BY 1
"""


def first_periods(series: DataFrame, n: int = 5, key: str = "year_month") -> DataFrame:
    """The ``n`` rows with the lowest key (a top-n, run as a take-ordered per task)."""
    return series.orderBy(key).limit(n)


FIRST_MONTHS_SQL = f"""
SELECT * FROM ({MONTHLY_TEMPERATURE_SERIES_SQL}) m ORDER BY year_month LIMIT 5
"""


def band_month_profile(clean: DataFrame, value: str = "temp_adjusted") -> DataFrame:
    """Count and mean temperature per month and depth band; absent combinations are not filled."""
    return (with_depth_band(clean)
            .groupBy(year_month("time").alias("year_month"), "depth_range")
            .agg(F.count(F.lit(1)).alias("measurement_count"), F.avg(value).alias("avg_temp")))


BAND_MONTH_PROFILE_SQL = f"""
SELECT substr(time, 1, 7) AS year_month, {DEPTH_BAND_SQL} AS depth_range,
       count(*) AS measurement_count, avg(temp_adjusted) AS avg_temp
FROM ({CLEAN_READINGS_SQL}) c
GROUP BY 1, 2
"""


def describe(clean: DataFrame, numeric: Sequence[str] = MEASUREMENTS, text: Sequence[str] = ("time",)
             ) -> DataFrame:
    """Count, mean, sample deviation, min and max per column, from one aggregation.

    Text columns report their lowest and highest text; numeric columns their
    statistics as doubles. One row per column, text columns first.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in text:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    for c in numeric:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__sd"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    wide = clean.agg(*aggs)
    none_d = F.lit(None).cast("double")
    none_s = F.lit(None).cast("string")
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("n"), none_d.alias("mean"),
                     none_d.alias("stddev"), none_d.alias("min_value"), none_d.alias("max_value"),
                     F.col(f"{c}__min").alias("min_text"), F.col(f"{c}__max").alias("max_text"))
            for c in text]
    rows += [F.struct(F.lit(c).alias("column_name"), F.col("n"), F.col(f"{c}__mean").alias("mean"),
                      F.col(f"{c}__sd").alias("stddev"), F.col(f"{c}__min").alias("min_value"),
                      F.col(f"{c}__max").alias("max_value"), none_s.alias("min_text"),
                      none_s.alias("max_text"))
             for c in numeric]
    return wide.select(F.inline(F.array(*rows)))


def _describe_sql_numeric(c: str) -> str:
    return (f"SELECT '{c}' AS column_name, count(*) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev,"
            f" min({c}) AS min_value, max({c}) AS max_value, CAST(NULL AS VARCHAR) AS min_text,"
            f" CAST(NULL AS VARCHAR) AS max_text FROM clean")


DESCRIBE_CLEAN_SQL = (
    f"WITH clean AS ({CLEAN_READINGS_SQL})\n"
    "SELECT 'time' AS column_name, count(*) AS n, CAST(NULL AS DOUBLE) AS mean,"
    " CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_value,"
    " CAST(NULL AS DOUBLE) AS max_value, min(time) AS min_text, max(time) AS max_text FROM clean\n"
    + "".join(f"UNION ALL {_describe_sql_numeric(c)}\n" for c in MEASUREMENTS)
)


def mean_range(clean: DataFrame, value: str = "temp_adjusted") -> DataFrame:
    """Mean, lowest and highest value in one aggregation."""
    return clean.agg(F.avg(value).alias("mean_temp"), F.min(value).alias("min_temp"),
                     F.max(value).alias("max_temp"))


TEMPERATURE_MEAN_RANGE_SQL = f"""
SELECT avg(temp_adjusted) AS mean_temp, min(temp_adjusted) AS min_temp, max(temp_adjusted) AS max_temp
FROM ({CLEAN_READINGS_SQL}) c
"""


def label_above_mean(df: DataFrame, value: str = "temp_adjusted", threshold: float | None = None,
                     name: str = "label") -> DataFrame:
    """Add 1.0 where the value is strictly above the threshold, else 0.0.

    Without a threshold the mean of ``df`` is used, as a scalar subquery: Spark
    computes it once and the rows see a literal, with no join and no round trip
    through Python.
    """
    if threshold is None:
        limit = df.select(F.avg(value)).scalar()
    else:
        limit = F.lit(float(threshold))
    return df.withColumn(name, F.when(F.col(value) > limit, 1.0).otherwise(0.0))


def warm_cold_labels(clean: DataFrame, threshold: float | None = None, divisor: float = 10.0,
                     carry: Sequence[str] = ()) -> DataFrame:
    """Clean rows with the approximate depth feature and the warm (1.0) / cold (0.0) label.

    ``carry`` names further columns kept after the label.
    """
    featured = clean.withColumn("depth_approx", depth_approx("pres_adjusted", divisor))
    labelled = label_above_mean(featured, "temp_adjusted", threshold)
    return labelled.select("reading_id", *MEASUREMENTS, "depth_approx", "label", *carry)


WARM_COLD_LABELS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT reading_id, latitude, longitude, pres_adjusted, temp_adjusted,
       pres_adjusted / 10 AS depth_approx,
       CASE WHEN temp_adjusted > (SELECT avg(temp_adjusted) FROM clean) THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM clean
"""


def seasonal_anomaly(clean: DataFrame, value: str = "temp_adjusted") -> DataFrame:
    """Per depth band and calendar month (1-12): rows, mean, and mean minus the band's mean.

    Two aggregations on four bands times twelve months; the band means are
    joined back on a table of at most four rows.
    """
    banded = with_depth_band(clean).withColumn(
        "month", F.substring("time", 6, 2).try_cast("int"))
    per_month = (banded.filter(F.col("month").between(1, 12))
                 .groupBy("depth_range", "month")
                 .agg(F.count(F.lit(1)).alias("measurement_count"),
                      F.sum(value).alias("_sum")))
    per_band = per_month.groupBy("depth_range").agg(
        (F.sum("_sum") / F.sum("measurement_count")).alias("_band_mean"))
    return (per_month.join(F.broadcast(per_band), "depth_range")
            .select("depth_range", F.col("month").cast("int").alias("month"), "measurement_count",
                    (F.col("_sum") / F.col("measurement_count")).alias("avg_temp"),
                    (F.col("_sum") / F.col("measurement_count") - F.col("_band_mean"))
                    .alias("anomaly"),
                    band_rank("depth_range").alias("band_rank"))
            .orderBy("band_rank", "month"))


SEASONAL_ANOMALY_BY_BAND_SQL = f"""
WITH b AS (SELECT {DEPTH_BAND_SQL} AS depth_range, TRY_CAST(substr(time, 6, 2) AS INTEGER) AS month,
                  temp_adjusted FROM ({CLEAN_READINGS_SQL}) c),
m AS (SELECT depth_range, month, count(*) AS measurement_count, avg(temp_adjusted) AS avg_temp
      FROM b WHERE month BETWEEN 1 AND 12 GROUP BY 1, 2),
bm AS (SELECT depth_range, avg(temp_adjusted) AS band_mean FROM b WHERE month BETWEEN 1 AND 12 GROUP BY 1)
SELECT m.depth_range, m.month, m.measurement_count, m.avg_temp, m.avg_temp - bm.band_mean AS anomaly,
       CAST(CASE m.depth_range WHEN 'Surface (<100)' THEN 1 WHEN 'Mid (100-500)' THEN 2
            WHEN 'Deep (500-1000)' THEN 3 WHEN 'Very Deep (>1000)' THEN 4 ELSE 5 END AS INTEGER) AS band_rank
FROM m JOIN bm USING (depth_range)
ORDER BY band_rank, month
"""


def regional_trend(clean: DataFrame, cell: float = 10.0) -> DataFrame:
    """Warming in °C per decade per map cell and depth band, without the seasonal cycle.

    Each month's mean is compared with the mean of the same calendar month over all
    years, and a line is fitted through these differences, every month weighing the
    same. Rows with an infinite number or a time without year and month are left out;
    a single month has no trend.
    """
    dated = finite_rows(clean, MEASUREMENTS).filter(F.col("time").rlike(r"^\d{4}-(0[1-9]|1[0-2])"))
    region = ("lon_cell", "lat_cell", "depth_range")
    month = F.substring("time", 1, 4).cast("int") * 12 + F.substring("time", 6, 2).cast("int")
    monthly = (with_depth_band(dated)
               .groupBy(F.floor(F.col("longitude") / cell).alias("lon_cell"),
                        F.floor(F.col("latitude") / cell).alias("lat_cell"), "depth_range",
                        month.alias("month"))
               .agg(F.avg("temp_adjusted").alias("monthly_temp")))
    season = W.partitionBy(*region, F.col("month") % 12)
    anomaly = F.col("monthly_temp") - F.avg("monthly_temp").over(season)
    slope = F.try_divide(F.covar_pop("anomaly", "month"), F.var_pop("month"))
    return (monthly.withColumn("anomaly", anomaly).groupBy(*region)
            .agg(F.count(F.lit(1)).alias("month_count"), (slope * 120).alias("trend")))


REGIONAL_TREND_SQL = f"""
WITH monthly AS (
  SELECT CAST(floor(longitude / 10) AS BIGINT) AS lon_cell, CAST(floor(latitude / 10) AS BIGINT) AS lat_cell,
         {DEPTH_BAND_SQL} AS depth_range, CAST(time[1:4] AS INTEGER) AS year,
         CAST(time[6:7] AS INTEGER) AS month, avg(temp_adjusted) AS temp
  FROM ({clean_sql(f"({PROFILE_VERSION_UPSERT_SQL}) v")}) c
  WHERE regexp_matches(time, '^[0-9]{{4}}-(0[1-9]|1[0-2])') AND isfinite(latitude)
    AND isfinite(longitude) AND isfinite(pres_adjusted) AND isfinite(temp_adjusted)
  GROUP BY ALL),
seasons AS (SELECT lon_cell, lat_cell, depth_range, month, avg(temp) AS usual FROM monthly GROUP BY ALL)
SELECT lon_cell, lat_cell, depth_range, count(*) AS month_count,
       CASE WHEN count(*) > 1 THEN regr_slope(temp - usual, year * 12 + month) * 120 END AS trend
FROM monthly JOIN seasons USING (lon_cell, lat_cell, depth_range, month)
GROUP BY ALL
"""
