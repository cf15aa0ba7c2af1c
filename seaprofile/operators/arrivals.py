"""Arrival delays: how long after measurement landed lines are received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaprofile.functions import parse_reading_time, trimmed_platform, year_month

_MICROS_PER_DAY = 86_400_000_000.0


def delay_days(time_text: str = "time", received: str = "received_at"):
    """Days from the parsed reading time to receipt; null when the time does not parse."""
    t = parse_reading_time(time_text)
    return (F.unix_micros(F.col(received)) - F.unix_micros(t)) / F.lit(_MICROS_PER_DAY)


def late_arrivals(lines: DataFrame, late_days: float = 30.0) -> DataFrame:
    """Per month: lines, lines later than ``late_days`` and the largest delay in days.

    Lines without a float id or with an unparsable time are left out.
    """
    timed = (lines.filter(F.col("platform_number").isNotNull())
             .withColumn("_delay", delay_days())
             .filter(F.col("_delay").isNotNull()))
    return (timed.groupBy(year_month("time").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_if(F.col("_delay") > F.lit(float(late_days))).alias("late_lines"),
                 F.max("_delay").alias("max_delay_days")))


def reporting_periods(lines: DataFrame, max_days: int = 15) -> DataFrame:
    """Periods in which a float measured at least every ``max_days`` days, that distance included.

    A float's lines are first reduced to its distinct times. Lines without a float id or
    with an unparsable time are left out.
    """
    times = (lines.filter(F.col("platform_number").isNotNull())
             .select(trimmed_platform().alias("platform_number"), parse_reading_time("time").alias("at"))
             .filter(F.col("at").isNotNull()).distinct())
    # a session ends before its gap is over, so the gap is a microsecond longer
    period = F.session_window("at", f"{max_days} days 1 microsecond")
    return (times.groupBy("platform_number", period)
            .agg(F.min("at").alias("first_time"), F.max("at").alias("last_time"), F.count(F.lit(1)).alias("time_count"))
            .drop("session_window"))


_TIMED_SQL = """
  SELECT platform_number, time, received_at,
         CASE WHEN regexp_full_match(time, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
                   THEN try_strptime(time, '%Y-%m-%dT%H:%M:%SZ')
              WHEN regexp_full_match(time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                   THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM float_readings WHERE platform_number IS NOT NULL
"""

LATE_ARRIVALS_SQL = f"""
WITH t AS ({_TIMED_SQL}), d AS (
  SELECT substr(time, 1, 7) AS year_month,
         (epoch_us(received_at) - epoch_us(ts)) / 86400000000.0 AS delay
  FROM t WHERE ts IS NOT NULL
)
SELECT year_month, count(*) AS line_count, count_if(delay > 30) AS late_lines,
       max(delay) AS max_delay_days
FROM d GROUP BY 1
"""

REPORTING_PERIODS_SQL = f"""
WITH times AS (SELECT DISTINCT trim(platform_number) AS platform_number, ts FROM ({_TIMED_SQL}) t WHERE ts IS NOT NULL),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 15 DAY, false) AS broken
           FROM times WINDOW w AS (PARTITION BY platform_number ORDER BY ts)),
numbered AS (SELECT *, count_if(broken) OVER (PARTITION BY platform_number ORDER BY ts) AS period FROM marked)
SELECT platform_number, min(ts) AS first_time, max(ts) AS last_time, count(*) AS time_count
FROM numbered GROUP BY platform_number, period
"""
