"""Hand-made edge cases: a landed CSV with a units line, band edges and bad flags."""

from __future__ import annotations

import os
import tempfile

import pytest

from seaprofile.operators import  quality, summaries
from seaprofile.sources.readings import scan_readings
from seaprofile.sources.sinks import write_results
from seaprofile.sources.views import query

# made-up landed lines: a units line, six clean rows on band edges and month
# boundaries, five incomplete rows and three rows with bad flags
EDGE_CSV = """reading_id,time,latitude,longitude,pres_adjusted,temp_adjusted,pres_adjusted_qc,temp_adjusted_qc
0,UTC,degrees_north,degrees_east,decibar,degree_Celsius,,
1,2020-01-05T00:00:00Z,50,-20,-5.5,12,1,1
2,2020-01-06T00:00:00Z,50,-20,99.5,10,1,1
3,2020-01-31T23:59:59Z,51,-21,100,8,1,1
4,2020-02-01T00:00:00Z,52,-22,500,7,1,1
5,2020-02-02T00:00:00Z,53,-23,1000,6,1,1
6,2020-04-01T00:00:00Z,54,-24,2000,-1,1,1
7,2020-04-02T00:00:00Z,,-24,10,8,1,1
8,2020-04-03T00:00:00Z,55,"",10,8,1,1
9,2020-04-04T00:00:00Z,55,-25,NaN,8,1,1
10,2020-04-05T00:00:00Z,55,-25,10,n/a,1,1
11,,55,-25,10,8,1,1
12,2020-04-07T00:00:00Z,55,-25,10,8,4,1
13,2020-04-08T00:00:00Z,55,-25,10,8,1,1.0
14,2020-04-09T00:00:00Z,55,-25,10,8,1,
"""


@pytest.fixture(scope="module")
def edge(spark):
    folder = tempfile.mkdtemp(prefix="edge-")
    path = os.path.join(folder, "lines.csv")
    with open(path, "w") as f:
        f.write(EDGE_CSV)
    return scan_readings(spark, path, fmt="csv")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_counts_and_clean(spark, edge, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert tuple(quality.missing_counts(edge).first()) == (1, 1, 0, 0)
        assert tuple(quality.nan_counts(quality.cast_numeric(edge)).first()) == (0, 0, 1, 0)
        stages = {r.stage: r.row_count for r in quality.stage_counts(edge).collect()}
        assert stages == {"raw": 15, "flag_filtered": 11, "clean": 6}
        clean = quality.clean_readings(edge)
        assert sorted(r.reading_id for r in clean.collect()) == [1, 2, 3, 4, 5, 6]
        mr = summaries.mean_range(clean).first()
        assert (mr.mean_temp, mr.min_temp, mr.max_temp) == (7.0, -1.0, 12.0)
        bands = [(r.depth_range, r.avg_temp, r.measurement_count)
                 for r in summaries.depth_band_profile(clean).collect()]
        assert bands == [("Surface (<100)", 11.0, 2), ("Mid (100-500)", 8.0, 1),
                         ("Deep (500-1000)", 7.0, 1), ("Very Deep (>1000)", 2.5, 2)]
        months = [(r.year_month, r.measurement_count, r.avg_temp)
                  for r in summaries.monthly_series(clean).collect()]
        assert months == [("2020-01", 3, 10.0), ("2020-02", 2, 6.5), ("2020-04", 1, -1.0)]
        labels = {r.reading_id: r.label for r in summaries.warm_cold_labels(clean).collect()}
        assert labels == {1: 1.0, 2: 1.0, 3: 1.0, 4: 0.0, 5: 0.0, 6: 0.0}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_fallback_without_a_flag(spark, edge):
    out = quality.qc_filter(edge.drop("pres_adjusted_qc"))
    assert out.count() == 15


def test_quarantine_reasons(spark, edge):
    reasons = {r.reading_id: r.reason for r in
               quality.quarantine_readings(edge, carry=("reading_id",)).collect()}
    assert reasons == {0: "units_line", 7: "missing", 8: "missing", 9: "nan",
                       10: "not_numeric", 11: "missing", 12: "bad_flag", 13: "bad_flag",
                       14: "bad_flag"}


def test_cleaning_is_idempotent(spark, edge):
    clean = quality.clean_readings(edge)
    again = quality.drop_incomplete(clean)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clean.collect()))


def test_sql_view_and_write_round_trip(spark, edge):
    clean = quality.clean_readings(edge)
    out = query(spark, "SELECT count(*) AS n FROM clean_rows WHERE pres_adjusted >= 100",
                clean_rows=clean).first().n
    assert out == 4
    folder = tempfile.mkdtemp(prefix="write-")
    paths = write_results({"clean": clean}, os.path.join(folder, "out"))
    back = spark.read.parquet(paths["clean"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, clean.collect()))
