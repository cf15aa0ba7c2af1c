"""Auditing and cleaning of landed reading lines.

The cleaning rule: both adjusted flags equal a good flag exactly (compared as
text, so '1.0', ' 1' and null fail), then time and the four measurements are
present and no measurement is NaN. Infinite values pass; there is no range
check and no deduplication. Everything is a narrow transformation, so cleaning
runs inside the scan's stage with no shuffle, and the flag equality is pushed
to the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seaprofile.functions import parse_number
from seaprofile.functions.numbers import NUMBER_PATTERN
from seaprofile.operators.plain_sql import (
    CAST_MEASUREMENTS_SQL,
    CLEAN_READINGS_SQL,
    SCAN_READINGS_SQL,
    number_sql,
)
from seaprofile.sources.readings import FLAGS, MEASUREMENTS
from seaprofile.sources.views import query

GOOD_FLAGS = ("1",)


def _all(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def _any(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def missing_counts(df: DataFrame, cols: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """One row: per column, rows whose text is null or empty. 'NaN' and blanks are not missing."""
    return df.agg(*[
        F.count_if(F.col(c).isNull() | (F.col(c) == "")).alias(c) for c in cols
    ])


def cast_numeric(df: DataFrame, cols: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Measurement text to doubles in place; malformed text becomes null, never an error."""
    return df.withColumns({c: parse_number(c) for c in cols})


def nan_counts(df: DataFrame, cols: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """One row: per column, rows whose value is NaN. Nulls and infinities do not count."""
    return df.agg(*[F.count_if(F.isnan(F.col(c))).alias(c) for c in cols])


def flags_pass(df: DataFrame, flags: Sequence[str] = FLAGS,
               good: Sequence[str] = GOOD_FLAGS) -> Column:
    """Condition that every flag column holds a good flag exactly.

    When any of the flag columns is absent, every row passes, the flag still
    present included: input without flags is treated as unflagged.
    """
    if any(f not in df.columns for f in flags):
        return F.lit(True)
    return F.coalesce(_all([F.col(f).isin(list(good)) for f in flags]), F.lit(False))


def qc_filter(df: DataFrame, flags: Sequence[str] = FLAGS,
              good: Sequence[str] = GOOD_FLAGS) -> DataFrame:
    """Keep rows whose flags are all good; see ``flags_pass`` for absent flag columns."""
    if any(f not in df.columns for f in flags):
        return df
    return df.filter(flags_pass(df, flags, good))


def complete(cols: Sequence[str] = ("time", *MEASUREMENTS),
             numeric: Sequence[str] = MEASUREMENTS) -> Column:
    """Condition that every column is non-null and no numeric column is NaN."""
    return _all([F.col(c).isNotNull() for c in cols]
                + [~F.isnan(F.col(c)) for c in numeric])


def select_measurements(df: DataFrame, keep: Sequence[str] = ("reading_id",)) -> DataFrame:
    """Carried columns, then time and the four measurements."""
    return df.select(*keep, "time", *MEASUREMENTS)


def drop_incomplete(df: DataFrame, cols: Sequence[str] = ("time", *MEASUREMENTS),
                    numeric: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Drop rows with a null in ``cols`` or a NaN in ``numeric``; other columns never drop a row."""
    return df.filter(complete(cols, numeric))


def clean_readings(scan: DataFrame, keep: Sequence[str] = ("reading_id",),
                   flags: Sequence[str] = FLAGS, good: Sequence[str] = GOOD_FLAGS) -> DataFrame:
    """Cast, flag-filter, project and drop incomplete rows, in that order.

    ``scan`` holds the analysis columns as text (``scan_readings``); ``keep``
    names extra columns to carry, such as the float id. Cleaning its own output
    again changes nothing.
    """
    cast = cast_numeric(scan)
    return drop_incomplete(select_measurements(qc_filter(cast, flags, good), keep))


def clean_condition(scan: DataFrame, flags: Sequence[str] = FLAGS,
                    good: Sequence[str] = GOOD_FLAGS) -> Column:
    """Condition, over the text columns of ``scan``, that a row survives cleaning."""
    parsed = [parse_number(c) for c in MEASUREMENTS]
    return (flags_pass(scan, flags, good)
            & F.col("time").isNotNull()
            & _all([p.isNotNull() & ~F.isnan(p) for p in parsed]))


def stage_counts(scan: DataFrame, flags: Sequence[str] = FLAGS,
                 good: Sequence[str] = GOOD_FLAGS) -> DataFrame:
    """Rows at each stage: 'raw', 'flag_filtered' and 'clean', counted in one pass."""
    passed = flags_pass(scan, flags, good)
    counts = scan.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(passed).alias("flag_filtered"),
        F.count_if(clean_condition(scan, flags, good)).alias("clean"),
    )
    return counts.unpivot([], ["raw", "flag_filtered", "clean"], "stage", "row_count")


def audit_aggregates(scan: DataFrame) -> list[Column]:
    """Aggregates of the one-pass audit: missing and NaN per measurement, rows per stage."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"missing__{c}") for c in MEASUREMENTS]
    aggs += [F.count_if(F.isnan(parse_number(c))).alias(f"nan__{c}") for c in MEASUREMENTS]
    aggs += [
        F.count(F.lit(1)).alias("stage__raw"),
        F.count_if(flags_pass(scan)).alias("stage__flag_filtered"),
        F.count_if(clean_condition(scan)).alias("stage__clean"),
    ]
    return aggs


def audit_counts(scan: DataFrame) -> DataFrame:
    """Missing, NaN and stage counts of a scan in one aggregation, as (audit, item, row_count)."""
    wide = scan.agg(*audit_aggregates(scan))
    long = wide.unpivot([], wide.columns, "key", "row_count")
    parts = F.split("key", "__")
    return long.select(parts.getItem(0).alias("audit"), parts.getItem(1).alias("item"),
                       "row_count")


def schema_report(spark: SparkSession, scan: DataFrame,
                  cast_cols: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Columns with position and type, as read ('raw') and after the numeric cast ('cast')."""
    rows = []
    for stage, frame in (("raw", scan), ("cast", cast_numeric(scan, cast_cols))):
        for pos, field in enumerate(frame.schema.fields, start=1):
            rows.append((stage, pos, field.name, field.dataType.simpleString()))
    schema = T.StructType([
        T.StructField("stage", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


def is_units_line(time: str = "time", latitude: str = "latitude") -> Column:
    """The header-like line each landed file starts with: unit names instead of values."""
    return (F.col(time) == "UTC") & (F.col(latitude) == "degrees_north")


def rejection_reason(scan: DataFrame, flags: Sequence[str] = FLAGS,
                     good: Sequence[str] = GOOD_FLAGS, numbers: Sequence[Column] | None = None) -> Column:
    """First failed check of a scanned row, or null for a clean row.

    Checks in order: 'units_line', 'bad_flag', 'missing', 'not_numeric', 'nan'.
    ``numbers`` are the measurements as ``parse_number`` reads them, where a caller has them.
    """
    required = ("time", *MEASUREMENTS)
    numbers = [parse_number(c) for c in MEASUREMENTS] if numbers is None else numbers
    return (
        F.when(is_units_line(), F.lit("units_line"))
        .when(~flags_pass(scan, flags, good), F.lit("bad_flag"))
        .when(_any([F.col(c).isNull() for c in required]), F.lit("missing"))
        .when(_any([n.isNull() for n in numbers]), F.lit("not_numeric"))
        .when(_any([F.isnan(n) for n in numbers]), F.lit("nan"))
    )


def quarantine_readings(scan: DataFrame, carry: Sequence[str] = ("reading_id", "source_file")
                        ) -> DataFrame:
    """Every row that cleaning rejects, with ``carry`` columns and its first failed check."""
    with_reason = scan.withColumn("reason", rejection_reason(scan))
    return with_reason.filter(F.col("reason").isNotNull()).select(*carry, "reason")


OUTCOME_COLUMNS = ("reading_id", "source_file", "time", *MEASUREMENTS, "reason")


def with_outcome(scan: DataFrame) -> DataFrame:
    """Every scanned row once, parsed, with its rejection reason (null when clean).

    Writing this partitioned by ``outcome`` ('clean' or 'quarantine') stores
    both tables from a single pass over the input. Each measurement is parsed once.
    """
    numbers = {c: f"{c}_number" for c in MEASUREMENTS}
    parsed = scan.withColumns({name: parse_number(c) for c, name in numbers.items()})
    reason = rejection_reason(parsed, numbers=[F.col(name) for name in numbers.values()])
    return parsed.withColumn("reason", reason).select(
        "reading_id", "source_file", "time", *[F.col(name).alias(c) for c, name in numbers.items()], "reason",
        F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")).alias("outcome"))


def clean_part(outcomes: DataFrame) -> DataFrame:
    """The clean rows of an outcome table, with the clean table's columns."""
    return outcomes.filter(F.col("outcome") == "clean").select(
        "reading_id", "time", *MEASUREMENTS)


def quarantine_part(outcomes: DataFrame) -> DataFrame:
    """The quarantined rows of an outcome table: reading_id, source_file, reason."""
    return outcomes.filter(F.col("outcome") == "quarantine").select(
        "reading_id", "source_file", "reason")


def dedupe_readings(df: DataFrame, key: str = "reading_id", tasks: int | None = None) -> DataFrame:
    """One row per key. Copies share every column, so which copy survives does not matter.

    With ``tasks``, rows are first dealt out by key over so many tasks, and only these
    sort them. Otherwise copies within a task collapse before the shuffle, which pays
    where most rows are copies.
    """
    return (df if tasks is None else df.repartition(tasks, key)).dropDuplicates([key])


def source_file_audit(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per landed file: lines, distinct lines, units lines, clean rows and first receipt.

    ``lines`` holds the analysis columns with ``source_file`` and ``received_at``.
    ``tasks`` deals the lines out by file and id over so many tasks, each of which
    holds its distinct ones.
    """
    checked = lines.select("source_file", "reading_id", "received_at", is_units_line().alias("units"),
                           clean_condition(lines).alias("clean"))
    dealt = checked if tasks is None else checked.repartition(tasks, "source_file", "reading_id")
    return dealt.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("reading_id").alias("distinct_lines"),
        F.count_if("units").alias("units_lines"),
        F.count_if("clean").alias("clean_rows"),
        F.min("received_at").alias("first_received_at"),
    )




MISSING_COUNTS_SQL = """
SELECT count_if(latitude IS NULL OR latitude = '') AS latitude,
       count_if(longitude IS NULL OR longitude = '') AS longitude,
       count_if(pres_adjusted IS NULL OR pres_adjusted = '') AS pres_adjusted,
       count_if(temp_adjusted IS NULL OR temp_adjusted = '') AS temp_adjusted
FROM float_readings
"""

NAN_COUNTS_SQL = f"""
SELECT count_if(isnan(latitude)) AS latitude, count_if(isnan(longitude)) AS longitude,
       count_if(isnan(pres_adjusted)) AS pres_adjusted, count_if(isnan(temp_adjusted)) AS temp_adjusted
FROM ({CAST_MEASUREMENTS_SQL}) c
"""

QC_FILTER_SQL = f"""
SELECT * FROM ({SCAN_READINGS_SQL}) s
WHERE pres_adjusted_qc = '1' AND temp_adjusted_qc = '1'
"""

STAGE_COUNTS_SQL = f"""
SELECT 'raw' AS stage, (SELECT count(*) FROM float_readings) AS row_count
UNION ALL SELECT 'flag_filtered', (SELECT count(*) FROM ({QC_FILTER_SQL}) f)
UNION ALL SELECT 'clean', (SELECT count(*) FROM ({CLEAN_READINGS_SQL}) c)
"""

READINGS_DEDUPE_SQL = "SELECT DISTINCT * FROM float_readings"

_UNITS_SQL = "(time = 'UTC' AND latitude = 'degrees_north')"

QUARANTINE_INVALID_READINGS_SQL = f"""
SELECT reading_id, source_file, reason FROM (
  SELECT reading_id, source_file,
    CASE WHEN {_UNITS_SQL} THEN 'units_line'
         WHEN NOT (coalesce(pres_adjusted_qc = '1', false) AND coalesce(temp_adjusted_qc = '1', false)) THEN 'bad_flag'
         WHEN time IS NULL OR latitude IS NULL OR longitude IS NULL
              OR pres_adjusted IS NULL OR temp_adjusted IS NULL THEN 'missing'
         WHEN NOT (regexp_full_match(latitude, '{NUMBER_PATTERN}')
                   AND regexp_full_match(longitude, '{NUMBER_PATTERN}')
                   AND regexp_full_match(pres_adjusted, '{NUMBER_PATTERN}')
                   AND regexp_full_match(temp_adjusted, '{NUMBER_PATTERN}')) THEN 'not_numeric'
         WHEN isnan({number_sql('latitude')}) OR isnan({number_sql('longitude')})
              OR isnan({number_sql('pres_adjusted')}) OR isnan({number_sql('temp_adjusted')}) THEN 'nan'
    END AS reason
  FROM (SELECT reading_id, source_file, NULLIF(time, '') AS time, NULLIF(latitude, '') AS latitude,
               NULLIF(longitude, '') AS longitude, NULLIF(pres_adjusted, '') AS pres_adjusted,
               NULLIF(temp_adjusted, '') AS temp_adjusted,
               NULLIF(pres_adjusted_qc, '') AS pres_adjusted_qc,
               NULLIF(temp_adjusted_qc, '') AS temp_adjusted_qc
        FROM float_readings) s
) r WHERE reason IS NOT NULL
"""

SOURCE_FILE_AUDIT_SQL = f"""
WITH clean_ids AS (
  SELECT source_file, count(*) AS clean_rows
  FROM (SELECT f.source_file, {number_sql('NULLIF(f.latitude, \'\')')} AS lat,
               {number_sql('NULLIF(f.longitude, \'\')')} AS lon,
               {number_sql('NULLIF(f.pres_adjusted, \'\')')} AS pres,
               {number_sql('NULLIF(f.temp_adjusted, \'\')')} AS temp, NULLIF(f.time, '') AS t,
               f.pres_adjusted_qc, f.temp_adjusted_qc
        FROM float_readings f) x
  WHERE pres_adjusted_qc = '1' AND temp_adjusted_qc = '1' AND t IS NOT NULL
    AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)
    AND pres IS NOT NULL AND NOT isnan(pres) AND temp IS NOT NULL AND NOT isnan(temp)
  GROUP BY source_file
)
SELECT r.source_file, count(*) AS line_count, count(DISTINCT reading_id) AS distinct_lines,
       count_if({_UNITS_SQL}) AS units_lines, coalesce(any_value(c.clean_rows), 0) AS clean_rows,
       min(received_at) AS first_received_at
FROM float_readings r LEFT JOIN clean_ids c ON r.source_file = c.source_file
GROUP BY r.source_file
"""


def flag_summary(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows per flag column and flag value over all lines, with the flag's meaning.

    Values outside the code table ('1.0', ' 1', blanks, null) get a null meaning. Both
    flags are counted in one pass.
    """
    return query(lines.sparkSession, """
        SELECT flag_column, f.flag, meaning, row_count
        FROM (SELECT flag_column, flag, count(*) AS row_count
              FROM (SELECT stack(2, 'pres_adjusted_qc', pres_adjusted_qc, 'temp_adjusted_qc', temp_adjusted_qc)
                           AS (flag_column, flag) FROM flagged_lines) GROUP BY ALL) f
        LEFT JOIN flag_codes c ON f.flag = c.flag""", flagged_lines=lines, flag_codes=codes)


QC_FLAG_SUMMARY_SQL = """
SELECT c.flag_column, c.flag, q.meaning, c.row_count
FROM (SELECT 'pres_adjusted_qc' AS flag_column, pres_adjusted_qc AS flag, count(*) AS row_count
      FROM float_readings GROUP BY pres_adjusted_qc
      UNION ALL
      SELECT 'temp_adjusted_qc', temp_adjusted_qc, count(*) FROM float_readings GROUP BY temp_adjusted_qc) c
LEFT JOIN qc_flag_codes q ON c.flag = q.flag
"""
