"""Readers for landed reading lines.

Every value column of a landed line is text: the analysis decides how to parse
it. Readers pass an explicit schema, so nothing is inferred, and select only the
columns a job needs, so Parquet scans prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seaprofile.functions import blank_to_null

# The columns of a landed reading line, in landing order.
READING_TEXT_COLUMNS = (
    "platform_number", "cycle_number", "direction", "data_mode", "time",
    "latitude", "longitude", "position_qc", "pres", "pres_qc", "pres_adjusted",
    "pres_adjusted_qc", "pres_adjusted_error", "temp", "temp_qc", "temp_adjusted",
    "temp_adjusted_qc", "temp_adjusted_error", "psal", "psal_qc", "psal_adjusted",
    "psal_adjusted_qc", "calib_comment", "source_file",
)

READINGS_SCHEMA = T.StructType(
    [T.StructField("reading_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in READING_TEXT_COLUMNS]
    + [T.StructField("received_at", T.TimestampType())]
)

# The four measurement columns the analysis parses as numbers.
MEASUREMENTS = ("latitude", "longitude", "pres_adjusted", "temp_adjusted")
# Quality flags of the adjusted pressure and temperature.
FLAGS = ("pres_adjusted_qc", "temp_adjusted_qc")
# The columns of a line as the analysis reads it: id, time, measurements, flags.
ANALYSIS_COLUMNS = ("reading_id", "time", *MEASUREMENTS, *FLAGS)

# Lines that one task sorts or caches, and the fewest tasks that lines are dealt out over.
LINES_PER_TASK = 500_000
LEAST_TASKS = 12


def tasks_for(n_lines: int) -> int:
    """Tasks that ``n_lines`` lines are dealt out over, so that a task's share stays the same size."""
    return max(LEAST_TASKS, -(-n_lines // LINES_PER_TASK))


def in_even_parts(rows: DataFrame, n_rows: int) -> DataFrame:
    """Deal rows out by ``reading_id`` in parts of a fixed size; few rows stay as they are.

    For steps that hold a whole part, such as a cache or the sort before a partitioned
    write. ``n_rows`` may be an upper bound.
    """
    tasks = tasks_for(n_rows)
    return rows.repartition(tasks, "reading_id") if tasks > LEAST_TASKS else rows


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table stored as ``{tables_dir}/{name}.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def readings_schema(columns=None) -> T.StructType:
    """The landed-line schema, narrowed to ``columns`` when given."""
    if columns is None:
        return READINGS_SCHEMA
    by_name = {f.name: f for f in READINGS_SCHEMA.fields}
    return T.StructType([by_name[c] for c in columns])


def read_readings(
    spark: SparkSession, path: str, columns=None, fmt: str = "parquet", multi_line: bool = False
) -> DataFrame:
    """Landed lines with their stored values unchanged, every line kept.

    ``fmt='csv'`` reads headed CSV files, every column as text, as the lines
    land; ``reading_id`` and ``received_at`` are cast. Columns are found by name,
    whatever their order, and others than the known ones are ignored. A flag column
    that the input lacks stays absent, since cleaning then takes every line as
    unflagged; any other missing column is null. Quotes inside a value are doubled.
    Many tasks share a large CSV file; with ``multi_line``, which files need whose
    values hold line breaks, one task reads each file.
    """
    stored = (spark.read.csv(path, header=True, escape='"', multiLine=multi_line) if fmt == "csv"
              else spark.read.format(fmt).load(path))
    schema = T.StructType([f for f in readings_schema(columns)
                           if f.name in stored.columns or f.name not in FLAGS])
    if fmt == "csv":
        return stored.select(*[
            (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in stored.columns
             else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema])
    return spark.read.schema(schema).format(fmt).load(path)


def scan_readings(spark: SparkSession, path: str, fmt: str = "parquet",
                  good_flags=None, carry=(), multi_line: bool = False) -> DataFrame:
    """Lines as the analysis sees them: id, time, four measurements and two flags.

    Values stay text; only the empty string becomes null, as a CSV reader gives it.
    With ``good_flags``, only lines whose two flags are both good are read: the
    equality is applied to the stored text, where the Parquet reader can apply
    it, and gives the same rows because the empty string is never a good flag.
    ``carry`` names further landed columns to keep.
    """
    df = read_readings(spark, path, (*ANALYSIS_COLUMNS, *carry), fmt, multi_line)
    if good_flags is not None and all(flag in df.columns for flag in FLAGS):
        if "" in good_flags:
            raise ValueError("the empty string reads as a missing flag, not a good one")
        for flag in FLAGS:
            df = df.filter(F.col(flag).isin(list(good_flags)))
    return as_analysis_view(df, carry=carry)


def as_analysis_view(df: DataFrame, carry=()) -> DataFrame:
    """Project landed lines onto the analysis columns, blanks turned into null.

    ``carry`` names further landed columns kept unchanged after them.
    """
    text = [c for c in ANALYSIS_COLUMNS if c != "reading_id" and (c in df.columns or c not in FLAGS)]
    return df.select("reading_id", *[blank_to_null(c).alias(c) for c in text], *carry)
