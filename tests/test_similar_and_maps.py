"""Similar profiles and interpolated maps against brute force over the same rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from conftest import duck, tables_dir
from pyspark.sql import functions as F

from seaprofile.operators import gridding, similar
from seaprofile.operators.profiles import STANDARD_LEVELS_SQL, placed_sql
from seaprofile.operators.versions import PROFILE_KEY
from seaprofile.plans import profiles as jobs

SHAPE = "platform_number string, cycle_number string, direction string, shape array<double>"


def _true_fifth(floats, shapes, n=5):
    out = []
    for own, shape in zip(floats, shapes):
        distance = np.sqrt(((shapes[floats != own] - shape) ** 2).mean(1))
        out.append(np.sort(distance)[:n][-1] if len(distance) else np.nan)
    return np.array(out)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_most_similar_profiles_are_found(spark, folder):
    levels = duck(tables_dir(folder)).sql(f"""
        SELECT {', '.join(PROFILE_KEY)}, list(temperature ORDER BY pressure) AS shape
        FROM ({STANDARD_LEVELS_SQL}) s WHERE pressure <= 1000 GROUP BY ALL HAVING count(*) = 8""").df()
    shapes = np.stack(levels["shape"])
    levels["fifth"] = _true_fifth(levels.platform_number.to_numpy(), shapes)
    found = jobs.similar_profiles(spark, tables_dir(folder)).toPandas()
    key = list(PROFILE_KEY)
    assert len(found) == 5 * len(levels) == len(found.drop_duplicates([*key, *(f"other_{c}" for c in key)]))
    assert (found.platform_number != found.other_platform_number).all()
    row_of = {k: i for i, k in enumerate(levels[key].itertuples(index=False, name=None))}
    own = shapes[[row_of[k] for k in found[key].itertuples(index=False, name=None)]]
    other = shapes[[row_of[k] for k in found[[f"other_{c}" for c in key]].itertuples(index=False, name=None)]]
    assert np.allclose(found.distance, np.sqrt(((own - other) ** 2).mean(1)))
    near = found.merge(levels[[*key, "fifth"]], on=key)
    assert (near.distance <= near.fifth + 1e-9).mean() > 0.95


def test_few_or_equal_profiles_are_all_returned(spark):
    rows = [("a", str(i), "A", [1.0] * 8) for i in range(70)] + [("b", "1", "A", [1.0] * 8), ("c", "1", "A", [9.0] * 8)]
    found = similar.similar_profiles(spark.createDataFrame(rows, SHAPE)).groupBy("platform_number").count().collect()
    assert {r.platform_number: r["count"] for r in found} == {"a": 140, "b": 5, "c": 5}
    assert similar.similar_profiles(spark.createDataFrame([], SHAPE)).count() == 0


def _maps(placed: pd.DataFrame) -> dict:
    """Every cell of every map, by looking at all measured cells of its month and pressure."""
    placed = placed[(placed.latitude >= -90) & (placed.latitude < 90)].assign(
        month=placed.profile_time.dt.month, lat=np.floor(placed.latitude), lon=(np.floor(placed.longitude) + 180) % 360 - 180)
    cells = placed.groupby(["pressure", "month", "lon", "lat"]).temperature.mean().reset_index()
    lats, lons = (a.ravel() for a in np.meshgrid(np.arange(-90, 90), np.arange(-180, 180)))

    def unit(lat, lon):
        lat, lon = np.radians(np.asarray(lat) + 0.5), np.radians(np.asarray(lon) + 0.5)
        return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], -1)

    def km(a, b):
        return 2 * 6371 * np.arcsin(np.minimum(1, np.linalg.norm(a[:, None] - b[None], axis=2) / 2))

    out = {}
    for (pressure, month), own in cells.groupby(["pressure", "month"]):
        points, temps = unit(own.lat, own.lon), own.temperature.to_numpy()
        distance = km(unit(lats, lons), points)
        for i in np.flatnonzero((distance <= 300).any(1)):
            near = distance[i] <= 300
            c, y = np.exp(-distance[i, near] / 150), temps[near]
            m = np.exp(-km(points[near], points[near]) / 150) + 0.25 * np.eye(near.sum())
            out[pressure, month, lons[i], lats[i]] = (
                y.mean() + c @ np.linalg.solve(m, y - y.mean()), 1 - c @ np.linalg.solve(m, c), near.sum())
    return out


def test_maps_equal_those_from_all_cells(spark, small):
    expected = _maps(duck(small).sql(placed_sql(STANDARD_LEVELS_SQL)).df())
    found = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.gridded_temperature_analysis(spark, small).collect()}
    assert found.keys() == expected.keys()
    assert np.allclose([found[k] for k in expected], list(expected.values()), atol=1e-6)


def test_maps_cross_the_date_line_and_reach_the_pole(spark):
    # made-up temperatures beside the date line and at both poles
    placed = spark.createDataFrame([(10, 5.0, 0.5, 179.9), (10, 7.0, 0.5, -180.0), (10, 3.0, 89.5, 0.5), (10, 9.0, 90.0, 0.5)],
                                   "pressure int, temperature double, latitude double, longitude double")
    found = gridding.gridded_temperature(placed.withColumn("profile_time", F.timestamp_seconds(F.lit(0))))
    cells = {(r.lon_bin, r.lat_bin): r for r in found.collect()}
    assert cells[179, 0].measured_cells == 2 and 5 < cells[179, 0].temperature < 6 < cells[-180, 0].temperature < 7
    assert sum(lat == 89 for _, lat in cells) == 360
    assert cells[0, 89].temperature == pytest.approx(3) and cells[0, 89].error_share == pytest.approx(0.2)
