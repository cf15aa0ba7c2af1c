"""The whole analysis run, the chart export and incremental loading with stops."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from conftest import assert_same_rows, duck

from seaprofile.operators import plain_sql
from seaprofile.plans import incremental
from seaprofile.plans.common import readings_path
from seaprofile.sources.readings import READINGS_SCHEMA


def test_incremental_load_survives_a_stop(spark, medium):
    target = tempfile.mkdtemp(prefix="incremental-")
    path = readings_path(medium)
    assert incremental.load_run(spark, path, target, max_files=4) == 4
    # a run stopped after writing its rows but before committing them
    assert incremental.load_run(spark, path, target, max_files=3, commit=False) == 3
    partial = incremental.committed_table(spark, target).count()
    table = incremental.load_all(spark, path, target, max_files=5)
    expected = duck(medium).sql(plain_sql.CLEAN_READINGS_SQL).df()
    assert partial < len(expected)
    assert_same_rows(table.toPandas(), expected)
    assert incremental.load_run(spark, path, target, max_files=5) == 0
    runs = incremental.run_counts(spark, target)
    assert runs.select("run_id").distinct().count() >= 4


def test_incremental_grouping_does_not_matter(spark, small):
    path = readings_path(small)
    a = incremental.load_all(spark, path, tempfile.mkdtemp(prefix="inc-a-"), max_files=1)
    b = incremental.load_all(spark, path, tempfile.mkdtemp(prefix="inc-b-"), max_files=100)
    assert_same_rows(a.toPandas(), b.toPandas())


def test_a_large_backlog_takes_few_runs(spark, tmp_path):
    # made-up lines, each in a source file of its own
    values = {"time": "2020-01-01T00:00:00Z", "latitude": "1", "longitude": "2", "pres_adjusted": "3",
              "temp_adjusted": "4", "pres_adjusted_qc": "1", "temp_adjusted_qc": "1"}
    lines = [values | {"reading_id": n, "source_file": f"f{n}", "received_at": dt.datetime(2020, 1, 1 + n)}
             for n in range(16)]
    rows = [tuple(line.get(f.name) for f in READINGS_SCHEMA) for line in lines]
    spark.createDataFrame(rows, READINGS_SCHEMA).write.parquet(readings_path(str(tmp_path)))
    table = incremental.readings_incremental_load(spark, str(tmp_path), max_files=1)
    assert sorted(r.reading_id for r in table.collect()) == list(range(16))
    assert len({path.split("run_id=")[1].split("/")[0] for path in table.inputFiles()}) == 4
