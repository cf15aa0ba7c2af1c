"""Valid but unusual input, with the expected rows written out. All readings are made up."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from seaprofile.operators import  versions
from seaprofile.operators.quality import clean_readings
from seaprofile.plans import registry
from seaprofile.sources.readings import scan_readings

HEADER = "time,latitude,longitude,pres_adjusted,temp_adjusted,pres_adjusted_qc,temp_adjusted_qc"
GOOD = "2020-01-01T00:00:00Z,50,-20,10,8.5,1,1"
BAD = "2020-01-01T00:00:00Z,50,-20,10,9.5,4,1"


def _csv(folder, header, *rows):
    path = folder / "lines.csv"
    path.write_text("\n".join([header, *rows]) + "\n")
    return str(path)


def _temperatures(df):
    return sorted(r.temp_adjusted for r in clean_readings(df).collect())


def test_csv_columns_are_found_by_name(spark, tmp_path):
    header = ",".join(["station", *reversed(HEADER.split(","))])
    rows = [",".join(["x", *reversed(r.split(","))]) for r in (GOOD, BAD)]
    assert _temperatures(scan_readings(spark, _csv(tmp_path, header, *rows), "csv")) == [8.5]


def test_a_missing_flag_column_lets_every_complete_line_pass(spark, tmp_path):
    def cut(line):
        return line.rsplit(",", 1)[0]

    path = _csv(tmp_path, cut(HEADER), cut(GOOD), cut(BAD), "2020-01-01T00:00:00Z,50,-20,10,,1")
    assert _temperatures(scan_readings(spark, path, "csv")) == [8.5, 9.5]
    stored = str(tmp_path / "stored.parquet")
    spark.read.csv(path, header=True).write.parquet(stored)
    assert _temperatures(scan_readings(spark, stored, good_flags=("1",))) == [8.5, 9.5]


def test_the_best_delivery_keeps_its_lines_without_a_mode(spark):
    early, late = datetime(2020, 1, 1), datetime(2020, 6, 1)
    lines = spark.createDataFrame(
        [(1, "7", "1", "A", "R", early), (2, "7", "1", "A", "D", late), (3, "7", "1", "A", None, late)],
        "reading_id long, platform_number string, cycle_number string, direction string, "
        "data_mode string, received_at timestamp")
    assert {r.reading_id for r in versions.best_delivery_lines(lines).collect()} == {2, 3}


def test_receipt_ranges_hold_each_line_once_when_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        first = int(datetime(2020, 11, 1, 5, 30, tzinfo=timezone.utc).timestamp()) * 1_000_000
        lines = spark.range(3).select(
            F.timestamp_micros(F.lit(first) + F.col("id") * 1_800_000_000).alias("received_at"))
        ranges = registry.receipt_ranges(first, first + 3_600_000_000, 2)
        assert [lines.where(r).count() for r in ranges] == [1, 2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
