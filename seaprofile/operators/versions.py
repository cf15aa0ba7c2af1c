"""Current versions of profiles: the best delivery of each profile wins.

A profile (float, cycle, direction) can be delivered more than once: first in
real time, later in delayed mode with corrected values. Its current version is
the lines of its best delivery: highest data mode (D over A over R), then the
latest receipt. Choosing the best is associative and idempotent, so merging
batches one at a time, in any order, gives the same table as one pass over
everything, which is what lets a stream or a nightly load keep the table
current incrementally.

Lines are dealt out and sorted by profile once. The rows of a profile then pass
one after another and are never held together, however dense it is; steps that
follow by profile need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from seaprofile.functions import trimmed_platform
from seaprofile.operators.plain_sql import band_profile_sql, clean_sql

PROFILE_KEY = ("platform_number", "cycle_number", "direction")


def mode_rank(mode: str = "data_mode") -> Column:
    """Rank of a delivery mode: delayed 3, adjusted 2, real time 1, anything else 0."""
    m = F.col(mode)
    return (F.when(m == "D", 3).when(m == "A", 2).when(m == "R", 1).otherwise(0))


def _on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        eq = left[c].eqNullSafe(right[c])
        cond = eq if cond is None else cond & eq
    return cond


def profile_lines(lines: DataFrame) -> DataFrame:
    """Lines that belong to a profile (a float id is present), the float id trimmed."""
    return (lines.filter(F.col("platform_number").isNotNull())
            .withColumn("platform_number", trimmed_platform("platform_number")))


# Receipt times in microseconds since 1970 stay below this bound until the year 5138,
# so mode rank * bound + receipt orders deliveries by mode, then receipt, in one long.
_RECEIPT_BOUND = 10 ** 17


def delivery_rank(mode: str = "data_mode", received: str = "received_at") -> Column:
    """One long that orders deliveries by mode (D over A over R), then by later receipt."""
    return mode_rank(mode).cast("long") * F.lit(_RECEIPT_BOUND) + F.unix_micros(F.col(received))


def best_delivery_lines(lines: DataFrame, key: Sequence[str] = PROFILE_KEY,
                        tasks: int | None = None) -> DataFrame:
    """Lines of each profile's best delivery, each reading_id once.

    ``lines`` must already hold trimmed float ids (``profile_lines``). The best
    delivery, all lines received together, is the one holding the line of highest
    rank, which comes first in its profile; copies of a line follow each other.
    ``tasks`` deals the profiles out over so many tasks (see ``sources.readings.tasks_for``).
    """
    dealt = lines if tasks is None else lines.repartition(tasks, *key)
    best_first = W.partitionBy(*key).orderBy(F.col("_rank").desc(), "reading_id")
    so_far = best_first.rowsBetween(W.unboundedPreceding, W.currentRow)
    copy = ((F.row_number().over(best_first) > 1)
            & F.lag("reading_id").over(best_first).eqNullSafe(F.col("reading_id")))
    # the whole delivery stays, lines with a lower or no mode included
    return (dealt.withColumn("_rank", delivery_rank())
            .withColumns({"_best": F.first("received_at").over(so_far), "_copy": copy})
            .filter(F.col("received_at").eqNullSafe(F.col("_best")) & ~F.col("_copy"))
            .select(*lines.columns))


def current_versions(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Current version of every profile from landed lines (units lines left out)."""
    return best_delivery_lines(profile_lines(lines), tasks=tasks)


def merge_versions(current: DataFrame, batch: DataFrame, key: Sequence[str] = PROFILE_KEY
                   ) -> DataFrame:
    """Merge a batch of landed lines into a current-version table.

    Profiles that the batch lacks have one delivery, which stays their best.
    """
    return best_delivery_lines(
        current.unionByName(profile_lines(batch).select(*current.columns)), key)


def profile_bucket(n_buckets: int, key: Sequence[str] = PROFILE_KEY) -> Column:
    """The bucket of a profile, from 0; the float id must be trimmed."""
    return F.pmod(F.xxhash64(*key), F.lit(n_buckets)).cast("int")


def file_mode_rank(mode: str = "file_mode") -> Column:
    """Rank of a listed file's mode: delayed-mode 'D' over real-time 'R'."""
    m = F.col(mode)
    return F.when(m == "D", 2).when(m == "R", 1).otherwise(0)


LISTING_CURRENT_COLUMNS = ("platform_number", "cycle_number", "direction", "file", "file_mode",
                           "profile_time", "latitude", "longitude", "date_update")


def current_listing(parsed: DataFrame, key: Sequence[str] = PROFILE_KEY) -> DataFrame:
    """One listing entry per profile: 'D' over 'R', then the latest update.

    One aggregation with ``max_by``: entries never move to a single task per
    profile, and equal entries (repeats) collapse.
    """
    value_cols = [c for c in LISTING_CURRENT_COLUMNS if c not in key]
    keyed = parsed.filter(F.col("platform_number").isNotNull() & F.col("cycle_number").isNotNull())
    order = F.struct(file_mode_rank().alias("m"), F.col("date_update").alias("u"), F.col("file"))
    best = keyed.groupBy(*key).agg(F.max_by(F.struct(*value_cols), order).alias("_e"))
    return best.select(*key, *[F.col(f"_e.{c}").alias(c) for c in value_cols])


def merge_listing(current: DataFrame, batch: DataFrame, key: Sequence[str] = PROFILE_KEY
                  ) -> DataFrame:
    """Merge a batch of parsed listing rows into the current listing."""
    incoming = current_listing(batch, key)
    touched_keys = incoming.select(*key)
    untouched = current.join(touched_keys, _on(current, touched_keys, key), "left_anti")
    touched = current.join(touched_keys, _on(current, touched_keys, key), "left_semi")
    return untouched.unionByName(current_listing(touched.unionByName(incoming), key))


_PROFILE_LINES_SQL = """
SELECT * REPLACE (trim(platform_number) AS platform_number,
                  CASE data_mode WHEN 'D' THEN 3 WHEN 'A' THEN 2 WHEN 'R' THEN 1 ELSE 0 END AS data_mode),
       data_mode AS mode_text
FROM float_readings WHERE platform_number IS NOT NULL
"""

PROFILE_VERSION_UPSERT_SQL = f"""
SELECT DISTINCT reading_id, platform_number, cycle_number, direction, mode_text AS data_mode, time,
       latitude, longitude, position_qc, pres, pres_qc, pres_adjusted, pres_adjusted_qc,
       pres_adjusted_error, temp, temp_qc, temp_adjusted, temp_adjusted_qc, temp_adjusted_error,
       psal, psal_qc, psal_adjusted, psal_adjusted_qc, calib_comment, source_file, received_at
FROM (SELECT *, max(data_mode) OVER (PARTITION BY platform_number, cycle_number, direction,
                                                   received_at) AS delivery_mode
      FROM ({_PROFILE_LINES_SQL}) l) d
QUALIFY rank() OVER (PARTITION BY platform_number, cycle_number, direction
                     ORDER BY delivery_mode DESC, received_at DESC) = 1
"""

_LISTING_PATTERN = r"^([^/]+)/(\d+)/profiles/([RD])(\d+)_(\d+)(D?)\.nc$"


def _compact_time_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{14}}') "
            f"THEN timezone('UTC', try_strptime({c}, '%Y%m%d%H%M%S')) END")


def _group_sql(i: int) -> str:
    return f"regexp_extract(file, '{_LISTING_PATTERN}', {i})"


PROFILE_INDEX_LOAD_SQL = f"""
SELECT file,
       CASE WHEN m THEN upper({_group_sql(1)}) END AS dac,
       CASE WHEN m THEN TRY_CAST({_group_sql(4)} AS BIGINT) END AS platform_number,
       CASE WHEN m THEN TRY_CAST({_group_sql(5)} AS INTEGER) END AS cycle_number,
       CASE WHEN m THEN CASE WHEN {_group_sql(6)} = 'D' THEN 'D' ELSE 'A' END END AS direction,
       CASE WHEN m THEN {_group_sql(3)} END AS file_mode,
       {_compact_time_sql('date')} AS profile_time,
       CASE WHEN latitude = 99999 THEN NULL ELSE latitude END AS latitude,
       CASE WHEN longitude = 99999 THEN NULL ELSE longitude END AS longitude,
       ocean, profiler_type,
       {_compact_time_sql('date_update')} AS date_update
FROM (SELECT *, regexp_full_match(file, '{_LISTING_PATTERN}') AS m FROM profile_index) p
"""

PROFILE_INDEX_UPSERT_SQL = f"""
SELECT platform_number, cycle_number, direction, file, file_mode, profile_time, latitude, longitude,
       date_update
FROM ({PROFILE_INDEX_LOAD_SQL}) p
WHERE platform_number IS NOT NULL AND cycle_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY platform_number, cycle_number, direction
                           ORDER BY CASE file_mode WHEN 'D' THEN 2 WHEN 'R' THEN 1 ELSE 0 END DESC,
                                    date_update DESC NULLS LAST, file DESC) = 1
"""

CURRENT_BAND_PROFILE_SQL = band_profile_sql(clean_sql(f"({PROFILE_VERSION_UPSERT_SQL}) v"))
