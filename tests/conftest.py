"""Shared fixtures: a local Spark session, the table folders and a DuckDB checker."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]

TABLES = ("float_readings", "profile_index", "platforms", "qc_flag_codes")


def tables_dir(name: str) -> str:
    """Folder of one copy of the tables (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("seaprofile-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="seaprofile-tests-"))
    yield session


@pytest.fixture(scope="session")
def small():
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return tables_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     ordered: bool = False):
    """Same columns, same multiset of rows; floats compared within ``rel``."""
    assert list(actual.columns) == list(expected.columns)
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e)
    if not ordered:
        key = lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in r)
        a, e = sorted(a, key=key), sorted(e, key=key)
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, re_)
                elif math.isinf(x) or math.isinf(y):
                    assert x == y, (ra, re_)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                if hasattr(x, "tz_localize") or hasattr(y, "tz_localize"):
                    x, y = pd.Timestamp(x), pd.Timestamp(y)
                    x = x.tz_localize(None) if x.tzinfo else x
                    y = y.tz_localize(None) if y.tzinfo else y
                assert x == y, (ra, re_)


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
