"""Automatic quality flags for temperatures that arrive without any."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from seaprofile.functions import blank_to_null, parse_number
from seaprofile.operators.plain_sql import cast_sql
from seaprofile.operators.versions import PROFILE_KEY, profile_lines

# One profile as one delivery holds it.
DELIVERY_KEY = (*PROFILE_KEY, "received_at")

GOOD, BAD, MISSING = "1", "4", "9"
LOWEST_TEMPERATURE, HIGHEST_TEMPERATURE = -2.5, 40.0

# A spike stands out by more than this many °C, above and below this pressure (dbar).
DEEP_PRESSURE = 500.0
SHALLOW_SPIKE, DEEP_SPIKE = 6.0, 2.0


def automatic_flags(lines: DataFrame) -> DataFrame:
    """Each reading's flag: '9' missing, '4' impossible or a spike, '1' good.

    A spike is a reading that departs from the mean of the readings just above and
    below it by more than these differ between themselves. It is sought among the
    readings of one delivery of a profile that are not flagged yet. Re-sent copies of
    a reading count once.
    """
    pres, temp = F.col("pres"), F.col("temp")
    readings = (profile_lines(lines).dropDuplicates(["reading_id"])
                .select("reading_id", *DELIVERY_KEY, parse_number(blank_to_null("pres_adjusted")).alias("pres"),
                        parse_number(blank_to_null("temp_adjusted")).alias("temp")))
    first = (F.when(pres.isNull() | F.isnan(pres) | temp.isNull() | F.isnan(temp), MISSING)
             .when((F.abs(pres) == float("inf"))
                   | ~temp.between(LOWEST_TEMPERATURE, HIGHEST_TEMPERATURE), BAD))
    down = W.partitionBy(*DELIVERY_KEY, F.col("first_flag").isNull()).orderBy("pres", "reading_id")
    above, below = F.lag(temp).over(down), F.lead(temp).over(down)
    height = F.abs(temp - (above + below) / 2) - F.abs((below - above) / 2)
    return (readings.withColumn("first_flag", first).withColumn("height", height)
            .select("reading_id", F.coalesce(
                "first_flag",
                F.when(F.col("height") > F.when(pres < DEEP_PRESSURE, SHALLOW_SPIKE).otherwise(DEEP_SPIKE), BAD),
                F.lit(GOOD)).alias("auto_flag")))


AUTOMATIC_FLAGS_SQL = f"""
WITH readings AS (
  SELECT DISTINCT reading_id, trim(platform_number) AS platform_number, cycle_number, direction,
         received_at, pres_adjusted AS pres, temp_adjusted AS temp
  FROM ({cast_sql(carry=("platform_number", "cycle_number", "direction", "received_at"))}) c
  WHERE platform_number IS NOT NULL),
first AS (
  SELECT *, CASE WHEN pres IS NULL OR isnan(pres) OR temp IS NULL OR isnan(temp) THEN '9'
                 WHEN isinf(pres) OR temp < -2.5 OR temp > 40 THEN '4' END AS flag
  FROM readings),
spikes AS (
  SELECT reading_id FROM first WHERE flag IS NULL
  WINDOW w AS (PARTITION BY platform_number, cycle_number, direction, received_at
               ORDER BY pres, reading_id)
  QUALIFY abs(temp - (lag(temp) OVER w + lead(temp) OVER w) / 2)
          - abs((lead(temp) OVER w - lag(temp) OVER w) / 2) > CASE WHEN pres < 500 THEN 6 ELSE 2 END)
SELECT reading_id, coalesce(flag, CASE WHEN reading_id IN (FROM spikes) THEN '4' END, '1') AS auto_flag
FROM first
"""
