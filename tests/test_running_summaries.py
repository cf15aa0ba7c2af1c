"""Running summaries keep few state stores, since every micro-batch commits each of them."""

from __future__ import annotations

import os

import pytest

from seaprofile.sources.readings import read_readings, table_path
from seaprofile.streaming import readings as streams


@pytest.mark.parametrize("summary", [streams.band_profile_to_table, streams.monthly_series_to_table])
def test_a_summary_keeps_few_state_stores(spark, small, tmp_path, summary):
    read_readings(spark, table_path(small, "float_readings")).write.parquet(str(tmp_path / "landing"))
    partitions = spark.conf.get(streams.SHUFFLE_PARTITIONS)
    assert int(partitions) > streams.GROUP_STORES
    summary(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "checkpoint"),
            max_files_per_trigger=100).awaitTermination()
    stores = [name for name in os.listdir(tmp_path / "checkpoint" / "state" / "0") if name.isdigit()]
    assert len(stores) == streams.GROUP_STORES
    assert spark.conf.get(streams.SHUFFLE_PARTITIONS) == partitions
