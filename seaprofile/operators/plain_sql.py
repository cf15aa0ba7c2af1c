"""Plain-SQL statements of what the cleaning computes, for checking results.

The statements run on DuckDB over views named after the tables
(``float_readings``); other modules build their own statements on top of
these. They restate the rules of ``quality`` in SQL, not the Spark plan.
"""

from seaprofile.functions.numbers import NUMBER_PATTERN


def number_sql(column: str) -> str:
    """SQL that reads measurement text as ``parse_number`` does."""
    stripped = rf"regexp_replace({column}, '^\s+|\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({column}, '{NUMBER_PATTERN}') "
        f"THEN coalesce(TRY_CAST({stripped} AS DOUBLE), CAST('NaN' AS DOUBLE)) END"
    )


def _carry(carry) -> str:
    return "".join(f", {c}" for c in carry)


def scan_sql(source: str = "float_readings", carry=()) -> str:
    """Analysis columns of every line of ``source``, the empty string read as null."""
    return f"""
SELECT reading_id,
       NULLIF(time, '') AS time,
       NULLIF(latitude, '') AS latitude,
       NULLIF(longitude, '') AS longitude,
       NULLIF(pres_adjusted, '') AS pres_adjusted,
       NULLIF(temp_adjusted, '') AS temp_adjusted,
       NULLIF(pres_adjusted_qc, '') AS pres_adjusted_qc,
       NULLIF(temp_adjusted_qc, '') AS temp_adjusted_qc{_carry(carry)}
FROM {source}
"""


def cast_sql(source: str = "float_readings", carry=()) -> str:
    """The four measurements parsed as doubles, every line kept."""
    return f"""
SELECT reading_id, time,
       {number_sql('latitude')} AS latitude,
       {number_sql('longitude')} AS longitude,
       {number_sql('pres_adjusted')} AS pres_adjusted,
       {number_sql('temp_adjusted')} AS temp_adjusted,
       pres_adjusted_qc, temp_adjusted_qc{_carry(carry)}
FROM ({scan_sql(source, carry)}) scan
"""


def clean_sql(source: str = "float_readings", carry=()) -> str:
    """Lines with both flags exactly '1' and complete, non-NaN measurements."""
    return f"""
SELECT reading_id{_carry(carry)}, time, latitude, longitude, pres_adjusted, temp_adjusted
FROM ({cast_sql(source, carry)}) cast_lines
WHERE pres_adjusted_qc = '1' AND temp_adjusted_qc = '1'
  AND time IS NOT NULL
  AND latitude IS NOT NULL AND NOT isnan(latitude)
  AND longitude IS NOT NULL AND NOT isnan(longitude)
  AND pres_adjusted IS NOT NULL AND NOT isnan(pres_adjusted)
  AND temp_adjusted IS NOT NULL AND NOT isnan(temp_adjusted)
"""


SCAN_READINGS_SQL = scan_sql()
CAST_MEASUREMENTS_SQL = cast_sql()
CLEAN_READINGS_SQL = clean_sql()

# Depth band label of pres_adjusted.
DEPTH_BAND_SQL = """CASE WHEN pres_adjusted < 100 THEN 'Surface (<100)'
            WHEN pres_adjusted < 500 THEN 'Mid (100-500)'
            WHEN pres_adjusted < 1000 THEN 'Deep (500-1000)'
            ELSE 'Very Deep (>1000)' END"""

# Rank 1 to 4 of a depth band label, shallow to deep.
BAND_RANK_SQL = """CAST(CASE depth_range WHEN 'Surface (<100)' THEN 1
            WHEN 'Mid (100-500)' THEN 2
            WHEN 'Deep (500-1000)' THEN 3
            WHEN 'Very Deep (>1000)' THEN 4 ELSE 5 END AS INTEGER)"""


def band_profile_sql(clean: str) -> str:
    """Depth-band profile of a clean relation."""
    return f"""
SELECT depth_range, avg(temp_adjusted) AS avg_temp, count(*) AS measurement_count,
       {BAND_RANK_SQL} AS band_rank
FROM (SELECT {DEPTH_BAND_SQL} AS depth_range, temp_adjusted FROM ({clean}) c) b
GROUP BY depth_range
ORDER BY band_rank
"""
