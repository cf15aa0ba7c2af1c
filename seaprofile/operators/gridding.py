"""Temperature maps interpolated from nearby measurements, with their uncertainty.

Optimal interpolation: measured cells near a map cell are weighted by how closely their
temperatures are expected to follow the cell's, which fades with distance, and less where
they repeat each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaprofile.operators.features import finite_rows
from seaprofile.operators.profiles import EARTH_RADIUS_KM

# Measured cells so near (km) count, the distance over which likeness fades, and the share
# of a measured mean's variance that is noise.
REACH_KM = 300.0
FADE_KM = 150.0
NOISE = 0.25

CELL = ("pressure", "month", "lon_bin", "lat_bin")
MAP_TYPE = ("pressure int, month int, lon_bin bigint, lat_bin bigint, temperature double, "
            "error_share double, measured_cells bigint")


def _distances(lat_a, lon_a, lat_b, lon_b) -> np.ndarray:
    """Great-circle distances (km) between the centres of one-degree cells."""
    lat_a, lon_a, lat_b, lon_b = (np.radians(np.asarray(v) + 0.5) for v in (lat_a, lon_a, lat_b, lon_b))
    h = (np.sin((lat_b - lat_a) / 2) ** 2
         + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1)))


def cells_in_reach(reach_km: float = REACH_KM) -> list[tuple[int, int, int]]:
    """(latitude, other latitude, steps east) of all one-degree cells within ``reach_km`` of each other.

    Longitudes only matter by their difference, so these few rows hold for the whole globe.
    """
    rows, east = [], np.arange(-180, 180)
    for lat in range(-90, 90):
        for other in range(max(-90, lat - int(reach_km / 111) - 1), min(90, lat + int(reach_km / 111) + 2)):
            near = _distances(lat, 0, other, east) <= reach_km
            rows += [(lat, other, int(step)) for step in east[near]]
    return rows


def interpolate(lat: int, lon: int, lats: np.ndarray, lons: np.ndarray, temps: np.ndarray,
                fade_km: float = FADE_KM, noise: float = NOISE) -> tuple[float, float]:
    """(temperature, share of variance left unexplained) of one cell from the measured ones near it."""
    likeness = np.exp(-_distances(lat, lon, lats, lons) / fade_km)
    among = np.exp(-_distances(lats[:, None], lons[:, None], lats, lons) / fade_km)
    weights = np.linalg.solve(among + noise * np.eye(len(temps)), likeness)
    mean = temps.mean()
    return mean + weights @ (temps - mean), 1 - weights @ likeness


def gridded_temperature(placed: DataFrame, reach_km: float = REACH_KM, fade_km: float = FADE_KM,
                        noise: float = NOISE) -> DataFrame:
    """One map per pressure and calendar month of standard levels with time and position.

    Levels are first averaged per cell, of which the globe has 64,800, so the rest of the
    work does not grow with the readings. Each map cell gathers the measured ones near it
    and solves a small linear system.
    """
    spark = placed.sparkSession
    lon = F.pmod(F.floor("longitude") + 180, F.lit(360)) - 180
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("profile_time") / 86_400).cast("int"))
    measured = (finite_rows(placed, ("latitude", "longitude")).filter("latitude >= -90 AND latitude < 90")
                .groupBy(F.col("pressure").cast("int").alias("pressure"), F.month(day).alias("month"),
                         lon.alias("from_lon"), F.floor("latitude").alias("from_lat"))
                .agg(F.avg("temperature").alias("temp")))
    near = spark.createDataFrame(cells_in_reach(reach_km), "from_lat bigint, lat_bin bigint, east int")
    # the pairs of latitudes and steps are the same few thousand rows for any table
    gathered = (measured.join(F.broadcast(near), "from_lat")
                .withColumn("lon_bin", F.pmod(F.col("from_lon") + F.col("east") + 180, F.lit(360)) - 180)
                .groupBy(*CELL).agg(F.array_sort(F.collect_list(F.struct("from_lat", "from_lon", "temp"))).alias("near")))

    def solve(batches):
        for batch in batches:
            cells, near = batch.select(list(CELL)), batch["near"]
            ends = near.offsets.to_numpy()
            flat = near.values
            lats, lons, temps = (flat.field(i).to_numpy() for i in range(3))
            solved = [interpolate(lat, lon, lats[a:b], lons[a:b], temps[a:b], fade_km, noise)
                      for lat, lon, a, b in zip(cells["lat_bin"].to_pylist(), cells["lon_bin"].to_pylist(), ends, ends[1:])]
            values = np.array(solved).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*cells.columns, pa.array(values[:, 0]), pa.array(values[:, 1]), pa.array(np.diff(ends).astype(np.int64))],
                [f.split()[0] for f in MAP_TYPE.split(", ")])

    return gathered.mapInArrow(solve, MAP_TYPE)
