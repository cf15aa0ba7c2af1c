"""When a float's temperature sensor began to drift, judged by other floats in the same waters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from seaprofile.operators.profiles import MICROS_PER_DAY, PLACED_DEEP_SQL

# Cells of one degree that still count as the same waters, in each direction.
REACH = 3
MIN_TIMES = 10
LATER_TIMES = 4
DAYS_PER_YEAR = 365.25


def _cells() -> tuple:
    """One-degree cells, longitudes a full turn apart being the same."""
    return (F.pmod(F.floor("longitude"), F.lit(360)).alias("x"), F.floor("latitude").alias("y"))


def neighbourhood_offsets(placed: DataFrame, reach: int = REACH) -> DataFrame:
    """Each profile's temperature minus the mean of all other floats' profiles around it.

    Sums per cell are spread to the cells around, for all floats and for each, so
    profiles are never paired. Profiles without others around are left out.
    """
    rows = placed.select("platform_number", "profile_time", "temperature", *_cells())
    # temperatures are summed from a common middle, which keeps the sums exact enough
    around = F.explode(F.sequence(F.lit(-reach), F.lit(reach)))
    per_float = rows.groupBy("platform_number", "x", "y").agg(
        F.sum("temperature").alias("total"), F.count(F.lit(1)).alias("n"))

    def spread(cells: DataFrame, *keys: str) -> DataFrame:
        wide = cells.withColumn("dx", around).withColumn("dy", around)
        return (wide.groupBy(*keys, F.pmod(F.col("x") + F.col("dx"), F.lit(360)).alias("x"),
                             (F.col("y") + F.col("dy")).alias("y"))
                .agg(F.sum("total").alias("total"), F.sum("n").alias("n")))

    everyone = spread(per_float.groupBy("x", "y").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    own = (spread(per_float, "platform_number").withColumnRenamed("total", "own_total")
           .withColumnRenamed("n", "own_n"))
    others = (own.join(everyone, ["x", "y"]).filter("n > own_n")
              .select("platform_number", "x", "y",
                      ((F.col("total") - F.col("own_total")) / (F.col("n") - F.col("own_n"))).alias("usual")))
    return (rows.join(others, ["platform_number", "x", "y"])
            .select("platform_number", "profile_time", (F.col("temperature") - F.col("usual")).alias("offset")))


def drift_onsets(offsets: DataFrame) -> DataFrame:
    """For each float, when its offsets leave a flat line for a rising or falling one.

    Every time with at least LATER_TIMES later ones is tried as the onset. The least
    squares of its line follow from sums over the later offsets, which a window keeps,
    so all onsets of a float are tried in one pass. Offsets are summed per time first.
    A float has some thousand profiles at most.
    """
    of_float = W.partitionBy("platform_number")
    first = F.min(F.unix_micros("profile_time")).over(of_float)
    centred = F.col("offset") - F.avg("offset").over(of_float)
    times = (offsets.withColumn("t", (F.unix_micros("profile_time") - first) / MICROS_PER_DAY)
             .withColumn("v", centred)
             .groupBy("platform_number", "profile_time", "t")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("v"), F.sum(F.col("v") * F.col("v")).alias("vv")))
    later = of_float.orderBy("t").rowsBetween(1, W.unboundedFollowing)
    sums = times.select(
        "platform_number", "profile_time",
        F.count(F.lit(1)).over(of_float).alias("times"), F.count(F.lit(1)).over(later).alias("later_times"),
        F.sum("n").over(of_float).alias("all_n"), F.sum("vv").over(of_float).alias("all_vv"),
        F.col("t").alias("onset"), F.sum("n").over(later).alias("n"), F.sum("v").over(later).alias("v"),
        F.sum(F.col("n") * F.col("t")).over(later).alias("t"),
        F.sum(F.col("n") * F.col("t") * F.col("t")).over(later).alias("tt"),
        F.sum(F.col("t") * F.col("v")).over(later).alias("tv"))
    # x is the time since the onset, 0 before it; the offsets v have mean 0
    x = F.col("t") - F.col("n") * F.col("onset")
    xx = F.col("tt") - 2 * F.col("onset") * F.col("t") + F.col("n") * F.col("onset") * F.col("onset")
    xv = F.col("tv") - F.col("onset") * F.col("v")
    fitted = (sums.filter((F.col("times") >= MIN_TIMES) & (F.col("later_times") >= LATER_TIMES))
              .withColumn("slope", xv / (xx - x * x / F.col("all_n"))).withColumn("gain", F.col("slope") * xv))
    # offsets that are equal but for rounding explain nothing
    varied = F.col("all_vv") > 1e-18 * F.col("all_n")
    explained = F.when(varied, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("gain") / F.col("all_vv"))))
    order = F.struct(-F.coalesce(F.round(explained, 12), F.lit(0.0)), "profile_time")
    return (fitted.withColumn("explained", explained).groupBy("platform_number")
            .agg(F.min_by(F.struct(F.col("profile_time").alias("onset"), (F.col("slope") * DAYS_PER_YEAR)
                                   .alias("drift_per_year"), "explained"), order).alias("best"))
            .select("platform_number", "best.*"))


# Every onset tried by its own regression over pairs of a float's profiles.
DRIFT_ONSETS_SQL = f"""
WITH placed AS ({PLACED_DEEP_SQL}),
cells AS (SELECT platform_number, temperature, profile_time, CAST(floor(longitude) AS BIGINT) % 360 AS x,
                 CAST(floor(latitude) AS BIGINT) AS y FROM placed),
offsets AS (
  SELECT a.platform_number, epoch_us(a.profile_time) / 864e8 AS t, a.profile_time, a.temperature - avg(b.temperature) AS v
  FROM (SELECT *, row_number() OVER () AS id FROM cells) a JOIN cells b ON a.platform_number <> b.platform_number
   AND abs(a.y - b.y) <= 3 AND ((a.x - b.x) % 360 + 360) % 360 IN (0, 1, 2, 3, 357, 358, 359)
  GROUP BY a.id, a.platform_number, a.profile_time, a.temperature),
tried AS (
  SELECT o.platform_number, o.profile_time AS onset, regr_slope(p.v, greatest(p.t - o.t, 0)) * 365.25 AS drift_per_year,
         regr_r2(p.v, greatest(p.t - o.t, 0)) AS explained
  FROM (SELECT DISTINCT platform_number, t, profile_time FROM offsets) o JOIN offsets p USING (platform_number)
  GROUP BY ALL
  HAVING count(DISTINCT p.t) >= 10 AND count(DISTINCT p.t) FILTER (p.t > o.t) >= 4)
SELECT * FROM tried QUALIFY row_number() OVER (PARTITION BY platform_number ORDER BY round(explained, 12) DESC, onset) = 1
"""
