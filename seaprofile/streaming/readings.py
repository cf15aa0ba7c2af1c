"""Structured Streaming over landed reading files.

Files dropped into a landing folder (Parquet, the landed-line schema) are
picked up oldest first, a bounded number per micro-batch. Every query keeps its
progress (which files were read, aggregation state) in a checkpoint folder, so
a stopped query resumes where it left off. Sinks are exactly-once: Spark's file
sink commits through its own log, and ``foreachBatch`` writers overwrite a
folder named after the batch id, so replaying a batch after a failure rewrites
the same rows instead of adding them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seaprofile.functions import BAND_LABELS, band_rank, depth_band, parse_reading_time, year_month
from seaprofile.operators import quality
from seaprofile.plans.registry import merge_deliveries
from seaprofile.sources.readings import READINGS_SCHEMA, as_analysis_view
from seaprofile.sources.sinks import write_table

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# State stores for sums per depth band or month: rows reach them already combined by task.
GROUP_STORES = 4


def landed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1,
                  fmt: str = "parquet") -> DataFrame:
    """A stream of landed lines from files arriving in ``landing``, oldest first."""
    return (spark.readStream.schema(READINGS_SCHEMA).format(fmt)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false")
            .load(landing))


def run(writer, available_now: bool) -> StreamingQuery:
    """Start a stream that ends with the files there are, or one that goes on."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def run_with_few_groups(spark: SparkSession, writer, available_now: bool) -> StreamingQuery:
    """``run`` for sums over a few groups, kept in ``GROUP_STORES`` state stores.

    Every micro-batch commits every store, filled or not, and a stream takes their number
    from the session's shuffle partitions when it first starts.
    """
    partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, GROUP_STORES)
    try:
        return run(writer, available_now)
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, partitions)


def clean_to_table(spark: SparkSession, landing: str, out: str, checkpoint: str,
                   max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Clean each micro-batch; its clean and quarantined rows go to ``{out}/outcomes``.

    One write per batch stores both parts (partitioned by outcome) in a folder
    named after the batch id, overwritten on replay, so a restart never
    duplicates or loses rows and each batch is read once. Lines are cleaned before
    they reach the writer, so only the columns that cleaning needs are read.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{out}/outcomes/batch_id={batch_id}", mode="overwrite", partition_by=("outcome",))

    view = as_analysis_view(landed_stream(spark, landing, max_files_per_trigger), carry=("source_file",))
    writer = (quality.with_outcome(view).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return run(writer, available_now)


def streamed_clean_table(spark: SparkSession, out: str) -> DataFrame:
    """The clean table written by ``clean_to_table``."""
    return quality.clean_part(spark.read.parquet(f"{out}/outcomes"))


def streamed_quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    """The quarantined rows written by ``clean_to_table``, with their reasons."""
    return quality.quarantine_part(spark.read.parquet(f"{out}/outcomes"))


def band_profile_to_table(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          max_files_per_trigger: int = 1, available_now: bool = True
                          ) -> StreamingQuery:
    """Keep the depth-band profile of all clean rows seen so far, republished every batch.

    The running sums and counts per band live in the checkpoint's state store;
    after each micro-batch the full profile is written to ``{out}/batch_id=N``.
    """
    stream = landed_stream(spark, landing, max_files_per_trigger)
    clean_rows = quality.clean_readings(as_analysis_view(stream))
    sums = (clean_rows.withColumn("depth_range", depth_band("pres_adjusted"))
            .groupBy("depth_range")
            .agg(F.sum("temp_adjusted").alias("temp_sum"),
                 F.count(F.lit(1)).alias("measurement_count")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        profile = batch.select(
            "depth_range", (F.col("temp_sum") / F.col("measurement_count")).alias("avg_temp"),
            "measurement_count", band_rank("depth_range", BAND_LABELS).alias("band_rank"))
        # not coalesce, which would put the work of all state stores into one task
        write_table(profile.repartition(1), f"{out}/batch_id={batch_id}", mode="overwrite")

    writer = (sums.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return run_with_few_groups(spark, writer, available_now)


def latest_published(spark: SparkSession, out: str) -> DataFrame:
    """The most recently published full table among ``{out}/batch_id=N`` folders."""
    published = spark.read.parquet(out)
    last = published.agg(F.max("batch_id")).first()[0]
    return published.filter(F.col("batch_id") == last).drop("batch_id")


def monthly_series_to_table(spark: SparkSession, landing: str, out: str, checkpoint: str,
                            lateness: str = "35 days", max_files_per_trigger: int = 1,
                            available_now: bool = True) -> StreamingQuery:
    """Monthly count and mean temperature by event time, each month closed after ``lateness``.

    The event time is the start of the reading's month (UTC, from the time
    text, so the session time zone does not matter); rows whose time does not
    parse are left out. The
    watermark trails the latest month seen by ``lateness``; a month is written
    once (append mode) when the watermark passes it, and rows of a month that is
    already closed are dropped as too late. With the default of 35 days a month
    closes when readings two months later arrive. As everywhere in Structured
    Streaming, a micro-batch drops rows by the watermark of the batch before it,
    so rows arriving in the very batch that advances the watermark still count.
    """
    stream = landed_stream(spark, landing, max_files_per_trigger)
    clean_rows = quality.clean_readings(as_analysis_view(stream))
    month_start = F.try_to_timestamp(F.concat(year_month("time"), F.lit("-01 +0000")),
                                     F.lit("yyyy-MM-dd Z"))
    timed = (clean_rows.filter(parse_reading_time("time").isNotNull())
             .withColumn("month_start", month_start)
             .withWatermark("month_start", lateness))
    monthly = (timed.groupBy("month_start", year_month("time").alias("year_month"))
               .agg(F.count(F.lit(1)).alias("measurement_count"),
                    F.avg("temp_adjusted").alias("avg_temp"))
               .select("year_month", "measurement_count", "avg_temp"))
    writer = (monthly.writeStream.outputMode("append").format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint))
    return run_with_few_groups(spark, writer, available_now)


def profile_versions_to_table(spark: SparkSession, landing: str, out: str, checkpoint: str,
                              max_files_per_trigger: int = 1, available_now: bool = True
                              ) -> StreamingQuery:
    """Merge each micro-batch of deliveries into the current-version table at ``out``.

    A batch rewrites only the buckets of its own profiles. Replaying it after a
    failure merges the same lines into the same earlier version again. Read the
    table with ``current_profiles``.
    """
    stream = landed_stream(spark, landing, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda batch, number: merge_deliveries(batch, out, number))
              .option("checkpointLocation", checkpoint))
    return run(writer, available_now)
