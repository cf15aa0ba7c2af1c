"""What single profiles show: temperatures at standard pressures, mixed layers, drift, neighbours.

A profile is one descent or ascent of a float (float, cycle, direction). Its levels
are its distinct pressures, each with the mean temperature measured there; between
two neighbouring levels temperature runs linearly in pressure.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from seaprofile.functions import platform_id, trimmed
from seaprofile.operators.features import finite_rows
from seaprofile.operators.plain_sql import clean_sql
from seaprofile.operators.versions import (
    PROFILE_INDEX_LOAD_SQL,
    PROFILE_KEY,
    PROFILE_VERSION_UPSERT_SQL,
    file_mode_rank,
)

STANDARD_PRESSURES = (10, 50, 100, 200, 300, 500, 700, 1000, 1500, 2000)

EARTH_RADIUS_KM = 6371.0

# The mixed layer ends where temperature is this far (°C) from that at the surface pressure.
SURFACE_PRESSURE = 10.0
MIXED_LAYER_STEP = 0.2
# Differences of decimal readings are this exact.
ROUNDING = 1e-9

NEIGHBOUR_KM = 200.0
NEIGHBOUR_DAYS = 365
MICROS_PER_DAY = 86_400 * 1_000_000


def level_segments(clean: DataFrame) -> DataFrame:
    """One row per level of every profile, with the next deeper level beside it.

    ``clean`` rows carry the profile key; rows lacking a part of it or a finite
    pressure and temperature are left out. Readings are combined per level before
    the window, which so holds no more rows of a profile than it has levels.
    """
    keyed = clean.filter(F.col("cycle_number").isNotNull() & F.col("direction").isNotNull())
    levels = (finite_rows(keyed, ("pres_adjusted", "temp_adjusted"))
              .groupBy(*PROFILE_KEY, F.col("pres_adjusted").alias("level"))
              .agg(F.avg("temp_adjusted").alias("level_temp")))
    down = W.partitionBy(*PROFILE_KEY).orderBy("level")
    return levels.select("*", F.lead("level").over(down).alias("next_level"),
                         F.lead("level_temp").over(down).alias("next_temp"))


def _within(pressure: Column) -> Column:
    """Whether a segment gives the temperature at ``pressure``; one segment of a profile does."""
    return (pressure == F.col("level")) | ((pressure > F.col("level")) & (pressure < F.col("next_level")))


def _temperature_at(pressure: Column) -> Column:
    """Temperature of a segment at a pressure within it, never outside its two levels'."""
    a, b = F.col("level_temp"), F.col("next_temp")
    line = a + (b - a) * (pressure - F.col("level")) / (F.col("next_level") - F.col("level"))
    return F.when(pressure == F.col("level"), a).otherwise(
        F.greatest(F.least(a, b), F.least(F.greatest(a, b), line)))


def standard_levels(clean: DataFrame, pressures: Sequence[int] = STANDARD_PRESSURES) -> DataFrame:
    """Temperature of every profile at each standard pressure that its levels enclose."""
    wanted = F.filter(F.array(*[F.lit(int(p)) for p in pressures]), _within)
    return (level_segments(clean).withColumn("pressure", F.explode(wanted))
            .select(*PROFILE_KEY, "pressure", _temperature_at(F.col("pressure")).alias("temperature")))


def mixed_layer(clean: DataFrame, surface: float = SURFACE_PRESSURE,
                step: float = MIXED_LAYER_STEP) -> DataFrame:
    """Where each profile's temperature first differs by ``step`` from that at ``surface`` dbar.

    Profiles without a temperature at ``surface`` are left out; one that ends before
    its temperature differs has a null depth.
    """
    at_surface = F.when(_within(F.lit(surface)), _temperature_at(F.lit(surface)))
    rows = level_segments(clean).withColumn(
        "surface_temp", F.max(at_surface).over(W.partitionBy(*PROFILE_KEY)))
    change = F.col("next_temp") - F.col("surface_temp")
    # the first level beyond the step ends the segment in which the step is reached
    beyond = (F.col("next_level") > surface) & (F.abs(change) >= step - ROUNDING)
    reached = F.col("surface_temp") + F.signum(change) * step
    share = F.try_divide(reached - F.col("level_temp"), F.col("next_temp") - F.col("level_temp"))
    depth = F.col("level") + F.least(share, F.lit(1.0)) * (F.col("next_level") - F.col("level"))
    return (rows.filter(F.col("surface_temp").isNotNull())
            .groupBy(*PROFILE_KEY)
            .agg(F.first("surface_temp").alias("surface_temp"),
                 F.min_by(depth, F.when(beyond, F.col("next_level"))).alias("mixed_layer_dbar")))


def listed_profiles(listing: DataFrame) -> DataFrame:
    """Time and position of every listed profile: delayed mode over real time, then the latest.

    Entries without a time or a finite position are left out. Equal entries collapse.
    """
    placed = finite_rows(listing, ("latitude", "longitude")).filter(
        F.col("platform_number").isNotNull() & F.col("cycle_number").isNotNull()
        & F.col("profile_time").isNotNull())
    best = F.max(F.struct(file_mode_rank().alias("mode"), "date_update", "profile_time",
                          "latitude", "longitude"))
    return (placed.groupBy(*PROFILE_KEY).agg(best.alias("best"))
            .select(*PROFILE_KEY, "best.profile_time", "best.latitude", "best.longitude"))


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on the sphere by the haversine formula; longitudes may lie on both sides of 180°."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c) for c in (lat_a, lon_a, lat_b, lon_b))
    h = (F.pow(F.sin((lat_b - lat_a) / 2), 2)
         + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def with_position(measured: DataFrame, listing: DataFrame) -> DataFrame:
    """``measured`` profiles with their listed time and position; unlisted ones are left out.

    The listing numbers floats and cycles, so their text is read as integers.
    """
    return (measured.withColumn("platform_number", platform_id("platform_number"))
            .withColumn("cycle_number", trimmed("cycle_number").try_cast("int"))
            .join(listed_profiles(listing), list(PROFILE_KEY)))


def drift_segments(listing: DataFrame) -> DataFrame:
    """Hours, distance and speed from each listed profile of a float to its next one."""
    track = W.partitionBy("platform_number").orderBy("profile_time", "cycle_number", "direction")
    before = F.lag(F.struct("profile_time", "latitude", "longitude")).over(track)
    hours = (F.unix_micros("profile_time") - F.unix_micros("before.profile_time")) / 3.6e9
    distance = great_circle_km(F.col("before.latitude"), F.col("before.longitude"),
                               F.col("latitude"), F.col("longitude"))
    return (listed_profiles(listing).withColumn("before", before)
            .filter(F.col("before").isNotNull())
            .select(*PROFILE_KEY, hours.alias("hours"), distance.alias("distance_km"))
            .withColumn("speed_cm_s", F.try_divide(F.col("distance_km") * 1e5, F.col("hours") * 3600)))


def neighbour_offsets(clean: DataFrame, listing: DataFrame, pressure: int = 1000,
                      km: float = NEIGHBOUR_KM, days: int = NEIGHBOUR_DAYS) -> DataFrame:
    """How each float's temperature at ``pressure`` differs from that of floats near it.

    Profiles are put into cubes of ``km`` a side around the earth's centre and into
    periods of ``days``: those near each other are at most one cube and one period
    apart, at the poles and across 180° longitude too, so only such profiles meet.
    Each looks into its own cell and half of those around it, so a pair meets once
    and then counts for both floats.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    profiles = with_position(standard_levels(clean, (pressure,)), listing).select(
        "platform_number", "temperature", "latitude", "longitude",
        F.unix_micros("profile_time").alias("micros"),
        *[F.floor(axis * EARTH_RADIUS_KM / km).alias(name) for name, axis in axes.items()],
        F.floor(F.unix_micros("profile_time") / (days * MICROS_PER_DAY)).alias("period"))
    cell = ("x", "y", "z", "period")
    others = profiles.select([F.col(c).alias(c if c in cell else f"other_{c}") for c in profiles.columns])
    steps = [s for s in product((-1, 0, 1), repeat=len(cell)) if s >= (0,) * len(cell)]
    others = (others.withColumn("step", F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps])))
              .withColumns({c: F.col(c) + F.col("step")[k] for k, c in enumerate(cell)})
              .withColumn("same_cell", F.col("step") == F.array(*[F.lit(0)] * len(cell))).drop("step"))
    in_order = F.col("platform_number") < F.col("other_platform_number")
    near = ((F.col("platform_number") != F.col("other_platform_number"))
            & (in_order | ~F.col("same_cell"))
            & (F.abs(F.col("micros") - F.col("other_micros")) <= days * MICROS_PER_DAY)
            & (great_circle_km(F.col("latitude"), F.col("longitude"),
                               F.col("other_latitude"), F.col("other_longitude")) <= km))
    # pairs are summed per two floats first, so they never travel one by one
    difference = F.col("temperature") - F.col("other_temperature")
    return (profiles.join(others, list(cell)).filter(near)
            .groupBy(F.least("platform_number", "other_platform_number").alias("a"),
                     F.greatest("platform_number", "other_platform_number").alias("b"))
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.sum(F.when(in_order, difference).otherwise(-difference)).alias("offset"))
            .select("pairs", F.inline(F.array(
                F.struct(F.col("a").alias("platform_number"), F.col("offset")),
                F.struct(F.col("b").alias("platform_number"), (-F.col("offset")).alias("offset")))))
            .groupBy("platform_number")
            .agg(F.sum("pairs").alias("pair_count"), F.count(F.lit(1)).alias("neighbour_count"),
                 (F.sum("offset") / F.sum("pairs")).alias("mean_offset")))


_KEY = ", ".join(PROFILE_KEY)

_LEVELS_SQL = f"""
SELECT {_KEY}, pres_adjusted AS level, avg(temp_adjusted) AS temp
FROM ({clean_sql(f"({PROFILE_VERSION_UPSERT_SQL}) v", PROFILE_KEY)}) c
WHERE cycle_number IS NOT NULL AND direction IS NOT NULL
  AND isfinite(pres_adjusted) AND isfinite(temp_adjusted)
GROUP BY ALL
"""


def levels_sql() -> str:
    """Every level of every profile with its mean temperature."""
    return _LEVELS_SQL


def at_pressure_sql(pressures: Sequence[float]) -> str:
    """Interpolation from the nearest levels at or above and at or below each pressure."""
    values = ", ".join(f"({p})" for p in pressures)
    return f"""
SELECT {_KEY}, pressure,
       CASE WHEN upper.level = lower.level THEN upper.temp
            ELSE upper.temp + (lower.temp - upper.temp) * (pressure - upper.level)
                              / (lower.level - upper.level) END AS temperature
FROM (SELECT {_KEY}, pressure,
             max({{'level': level, 'temp': temp}}) FILTER (level <= pressure) AS upper,
             min({{'level': level, 'temp': temp}}) FILTER (level >= pressure) AS lower
      FROM ({_LEVELS_SQL}) l, (VALUES {values}) s(pressure) GROUP BY ALL) n
WHERE upper IS NOT NULL AND lower IS NOT NULL
"""


STANDARD_LEVELS_SQL = at_pressure_sql(STANDARD_PRESSURES)

MIXED_LAYER_SQL = f"""
WITH levels AS ({_LEVELS_SQL}),
surface AS (SELECT {_KEY}, temperature AS surface_temp FROM ({at_pressure_sql((10,))}) s),
-- the profile below the surface pressure, which itself is a level of it
below AS (SELECT {_KEY}, 10.0 AS level, surface_temp AS temp FROM surface
          UNION ALL SELECT {_KEY}, level, temp FROM levels WHERE level > 10),
steps AS (SELECT *, lag(level) OVER w AS last_level, lag(temp) OVER w AS last_temp
          FROM below JOIN surface USING ({_KEY})
          WINDOW w AS (PARTITION BY {_KEY} ORDER BY level)),
ends AS (SELECT * FROM steps WHERE abs(temp - surface_temp) >= 0.2 - 1e-9
         QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY level) = 1)
SELECT {_KEY}, surface.surface_temp,
       last_level + (level - last_level) * least(1, (0.2 - sign(temp - ends.surface_temp) * (last_temp - ends.surface_temp))
           / abs(temp - last_temp)) AS mixed_layer_dbar
FROM surface LEFT JOIN ends USING ({_KEY})
"""

LISTED_SQL = f"""
SELECT {_KEY}, profile_time, latitude, longitude FROM ({PROFILE_INDEX_LOAD_SQL}) p
WHERE platform_number IS NOT NULL AND cycle_number IS NOT NULL AND profile_time IS NOT NULL
  AND isfinite(latitude) AND isfinite(longitude)
QUALIFY row_number() OVER (PARTITION BY {_KEY}
                           ORDER BY file_mode, date_update DESC NULLS LAST, profile_time DESC,
                                    latitude DESC, longitude DESC) = 1
"""


def _angle_sql(a: str, b: str) -> str:
    """Great-circle distance from the chord between two points on the unit sphere."""
    def axes(t: str) -> list[str]:
        lat, lon = f"radians({t}.latitude)", f"radians({t}.longitude)"
        return [f"cos({lat}) * cos({lon})", f"cos({lat}) * sin({lon})", f"sin({lat})"]

    chord = " + ".join(f"pow({p} - {q}, 2)" for p, q in zip(axes(a), axes(b)))
    return f"2 * 6371 * asin(least(1, sqrt({chord}) / 2))"


DRIFT_SEGMENTS_SQL = f"""
WITH listed AS (SELECT *, row_number() OVER (PARTITION BY platform_number
                                             ORDER BY profile_time, cycle_number, direction) AS n
                FROM ({LISTED_SQL}) l),
moves AS (SELECT b.platform_number, b.cycle_number, b.direction,
                 (epoch_us(b.profile_time) - epoch_us(a.profile_time)) / 3.6e9 AS hours,
                 {_angle_sql('a', 'b')} AS distance_km
          FROM listed a JOIN listed b ON a.platform_number = b.platform_number AND a.n + 1 = b.n)
SELECT *, CASE WHEN hours <> 0 THEN distance_km * 1e5 / (hours * 3600) END AS speed_cm_s FROM moves
"""

def placed_sql(levels: str) -> str:
    """Standard levels with the listed time and position of their profile."""
    return f"""
  SELECT l.*, t.pressure, t.temperature
  FROM (SELECT TRY_CAST(trim(platform_number) AS BIGINT) AS platform_number,
               TRY_CAST(trim(cycle_number) AS INTEGER) AS cycle_number, direction, pressure, temperature
        FROM ({levels}) s) t
  JOIN ({LISTED_SQL}) l USING ({_KEY})"""


PLACED_DEEP_SQL = placed_sql(at_pressure_sql((1000,)))

NEIGHBOUR_OFFSETS_SQL = f"""
WITH placed AS ({PLACED_DEEP_SQL})
SELECT a.platform_number, count(*) AS pair_count, count(DISTINCT b.platform_number) AS neighbour_count,
       avg(a.temperature - b.temperature) AS mean_offset
FROM placed a JOIN placed b ON a.platform_number <> b.platform_number
WHERE abs(epoch_us(a.profile_time) - epoch_us(b.profile_time)) <= 365 * 86400e6
  AND {_angle_sql('a', 'b')} <= 200
GROUP BY 1
"""
