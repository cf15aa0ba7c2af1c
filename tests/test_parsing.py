"""Number and time parsing against plain-Python readings of the same rules."""

from __future__ import annotations

import math
import re
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seaprofile.functions import NUMBER_PATTERN, parse_number, parse_reading_time
from seaprofile.sources.views import cut_lineage

TOKENS = ["NaN", "nan", "-NaN", "Infinity", "-infinity", "INFINITY", "inf", "n/a", "1d", "1f",
          "0x1p3", "", " ", "decibar", "degree_Celsius", "99999.0", "1e5", ".5", "5.", "-.5e-2",
          "1_000", "1e", "e3", "+", "-", "."]
TEXT = st.one_of(
    st.sampled_from(TOKENS),
    st.text(alphabet="0123456789.eE+-nNaAiIfFtTyYdx \t", max_size=10),
    st.builds(lambda a, b: f"{a}{b}", st.sampled_from([" ", "", "\t"]),
              st.floats(allow_nan=False).map(repr)),
)


def python_reading(text: str | None) -> float | None:
    """The pattern's rule in plain Python: accepted text read by float(), anything else None."""
    if text is None or not re.fullmatch(NUMBER_PATTERN, text, flags=re.ASCII):
        return None
    return float(text.strip())


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=200))
def test_parse_number_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r.p for r in df.select(parse_number("x").alias("p")).collect()]
    for text, value in zip(values, got):
        want = python_reading(text)
        if want is None:
            assert value is None, text
        elif math.isnan(want):
            assert value is not None and math.isnan(value), text
        else:
            assert value == want, text


def test_reading_time_formats(spark):
    rows = [("2019-05-03T04:05:06Z",), ("2019-05-03 04:05:06",), ("2019-05-03",), ("",), (None,),
            ("2019-13-03T04:05:06Z",), ("UTC",)]
    got = [r.t for r in spark.createDataFrame(rows, "x string")
           .select(F.unix_micros(parse_reading_time("x")).alias("t")).collect()]
    stamp = int(datetime(2019, 5, 3, 4, 5, 6, tzinfo=timezone.utc).timestamp() * 1_000_000)
    assert got == [stamp, stamp, None, None, None, None, None]


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(100).withColumn("v", F.col("id") * 2)
    cut = cut_lineage(df)
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, df.collect()))
    assert "Range" not in cut._jdf.queryExecution().optimizedPlan().toString()
