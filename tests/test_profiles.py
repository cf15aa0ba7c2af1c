"""Profile jobs against their SQL statements, and on small tables with the expected rows written out."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import assert_same_rows, duck, tables_dir
from pyspark.sql import functions as F

from seaprofile.operators import arrivals, auto_flags, density, profiles, sensor_drift, summaries, waters
from seaprofile.plans import profiles as jobs
from seaprofile.plans import registry

CASES = [
    (jobs.profile_standard_levels, profiles.STANDARD_LEVELS_SQL),
    (jobs.mixed_layer_depth, profiles.MIXED_LAYER_SQL),
    (jobs.float_drift_segments, profiles.DRIFT_SEGMENTS_SQL),
    (jobs.neighbour_float_comparison, profiles.NEIGHBOUR_OFFSETS_SQL),
    (jobs.regional_temperature_trend, summaries.REGIONAL_TREND_SQL),
    (jobs.automatic_temperature_flags, auto_flags.AUTOMATIC_FLAGS_SQL),
    (jobs.density_inversions, density.DENSITY_INVERSIONS_SQL),
    (jobs.regional_heat_content, waters.HEAT_CONTENT_SQL),
    (jobs.delayed_mode_corrections, waters.MODE_CORRECTIONS_SQL),
    (jobs.sensor_drift_onset, sensor_drift.DRIFT_ONSETS_SQL),
    (registry.reporting_periods, arrivals.REPORTING_PERIODS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same_rows(job(spark, d).toPandas(), duck(d).sql(sql).df(), rel=1e-6)


def _profile(spark, levels, platform="9100001"):
    """Clean rows of one made-up profile from its (pressure, temperature) pairs."""
    return spark.createDataFrame(
        [(platform, "1", "A", float(p), float(t)) for p, t in levels],
        "platform_number string, cycle_number string, direction string, "
        "pres_adjusted double, temp_adjusted double")


def test_standard_levels_interpolate_but_never_extrapolate(spark):
    clean = _profile(spark, [(5, 20), (15, 18), (15, 16), (100, 10), (110, float("inf"))])
    got = {r.pressure: r.temperature for r in profiles.standard_levels(clean).collect()}
    assert got == pytest.approx({10: 18.5, 50: 17 - 7 * 35 / 85, 100: 10})


@pytest.mark.parametrize("levels,depth", [
    ([(10, 20), (20, 19.9), (30, 19.7)], 25.0),
    ([(0, 21), (20, 19)], 12.0),  # reached within the segment that holds the surface
    ([(10, 20), (20, 20.1), (30, 20.3), (40, 20)], 25.0),  # warmer counts too
    ([(10, 20), (20, 19.8), (30, 20)], 20.0),  # reached exactly at a level
    ([(10, 20), (20, 20), (30, 19.9)], None),
])
def test_mixed_layer_ends_where_temperature_changed_enough(spark, levels, depth):
    row, = profiles.mixed_layer(_profile(spark, levels)).collect()
    assert row.surface_temp == pytest.approx(20)
    assert row.mixed_layer_dbar == (depth if depth is None else pytest.approx(depth))


def test_drift_crosses_the_date_line(spark):
    # made-up listing: one degree of longitude along the equator in ten hours
    listing = spark.sql("""
        SELECT 1L platform_number, c cycle_number, 'A' direction, 'R' file_mode, t profile_time,
               0D latitude, x longitude, t date_update
        FROM VALUES (1, timestamp'2020-01-01 00:00:00', 179.5D), (2, timestamp'2020-01-01 10:00:00', -179.5D),
                    (2, timestamp'2020-01-01 10:00:00', -179.5D) v(c, t, x)""")
    row, = profiles.drift_segments(listing).collect()
    assert (row.cycle_number, row.hours) == (2, 10)
    assert row.distance_km == pytest.approx(111.195, abs=0.001)
    assert row.speed_cm_s == pytest.approx(308.875, abs=0.01)


def test_density_has_the_published_check_value(spark):
    row = spark.range(1).select(
        density.sea_water_density(F.lit(35.0), F.lit(5.0), F.lit(10_000.0)).alias("deep"),
        density.sea_water_density(F.lit(0.0), F.lit(5.0), F.lit(0.0)).alias("fresh")).first()
    assert row.deep == pytest.approx(1069.48914, abs=1e-5) and row.fresh == pytest.approx(999.96675, abs=1e-5)


def test_heat_of_water_of_ten_degrees(spark):
    clean = _profile(spark, [(0, 10), (300, 10), (800, 10)]).union(_profile(spark, [(20, 10), (800, 10)], "9100002"))
    # made-up listing of both profiles
    listing = spark.sql("""
        SELECT p platform_number, 1 cycle_number, 'A' direction, 'R' file_mode, timestamp'2020-02-01 00:00:00' profile_time,
               -5D latitude, 12D longitude, timestamp'2020-02-02 00:00:00' date_update
        FROM VALUES (9100001L), (9100002L) v(p)""")
    row, = waters.heat_content(clean, listing).collect()
    assert (row.lon_cell, row.lat_cell, row.profile_count) == (1, -1, 1)
    assert row.heat_gj_m2 == pytest.approx(28.06, abs=0.01) and row.anomaly_gj_m2 == 0


def test_a_drift_is_found_where_it_begins(spark):
    # made-up offsets: flat for 20 profiles, then 0.1 degrees a year
    days = [10 * i for i in range(60)]
    rows = [(1, d, 0.3 + max(0, d - 190) * 0.1 / 365.25) for d in days] + [(2, d, 0.5) for d in days]
    rows += [(3, d % 90, float(d)) for d in days]
    offsets = (spark.createDataFrame(rows, "platform_number long, day int, offset double")
               .withColumn("profile_time", F.timestamp_seconds(F.col("day") * 86_400)))
    found = {r.platform_number: r for r in sensor_drift.drift_onsets(offsets)
             .withColumn("day", F.unix_seconds("onset") / 86_400).collect()}
    assert found.keys() == {1, 2}  # the third has nine distinct times
    assert (found[1].day, found[1].drift_per_year, found[1].explained) == (190, pytest.approx(0.1), pytest.approx(1))
    assert (found[2].day, found[2].explained) == (0, None)


def test_modes_are_those_of_the_covariances(spark, tmp_path):
    draw = np.random.default_rng(3)
    shapes = draw.normal(size=(200, 2)) @ draw.normal(size=(2, 8)) + 10
    table = spark.createDataFrame([("9100001", str(i), "A", s.tolist()) for i, s in enumerate(shapes)],
                                  "platform_number string, cycle_number string, direction string, shape array<double>")
    modes = waters.vertical_modes(table).toPandas()
    assert modes["mode"].unique().tolist() == [1, 2]  # only two patterns were mixed
    _, sizes, vectors = np.linalg.svd(shapes - shapes.mean(0), full_matrices=False)
    for mode in (1, 2):
        own = modes[modes["mode"] == mode]
        assert abs(own.loading @ vectors[mode - 1]) == pytest.approx(1)
        assert own.loading[own.loading.abs().idxmax()] > 0
        assert own.share.iloc[0] == pytest.approx(sizes[mode - 1] ** 2 / (sizes ** 2).sum())
        scores = waters.mode_scores(table, spark.createDataFrame(modes)).filter(F.col("mode") == mode).toPandas()
        assert np.allclose(scores.score.var(), sizes[mode - 1] ** 2 / 199)
    assert waters.vertical_modes(table.limit(1)).count() == 0


def test_periods_end_after_a_longer_gap_only(spark):
    times = ["2020-01-01T00:00:00Z", "2020-01-16 00:00:00", "2020-01-31T00:00:01Z", "2020-01-01T00:00:00Z", "soon"]
    lines = spark.createDataFrame([(" 9100001 ", t) for t in times] + [(None, times[0])], "platform_number string, time string")
    found = arrivals.reporting_periods(lines).orderBy("first_time").collect()
    assert [(r.platform_number, r.time_count) for r in found] == [("9100001", 2), ("9100001", 1)]
    assert found[1].first_time == found[1].last_time
