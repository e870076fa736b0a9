"""Streaming jobs over landing folders of arriving channel files.

Each landing folder receives Parquet files of one channel's rows. A run date
may be spread over many files, and files may arrive late and in any order.
Validation needs a whole date (a key is a duplicate only among that date's
rows), so every job keeps the rows that arrived, by date and micro-batch, and
works out the dates that a batch touches from all their rows so far.

Results are written by date with a dynamic partition overwrite; a date whose
last result was undone by a later row is emptied. A batch that
is replayed after a failure replaces its own part of the kept rows and then
the same dates, so nothing is lost or counted twice. Kept rows lie beside the
checkpoint and can be expired by date once no more files can come for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from tallyhouse.channels import DATABASE, FILE, Channel
from tallyhouse.operators import conform, quality, rollups
from tallyhouse.schemas import FILE_DROP_SCHEMA, ORDER_SOURCE_SCHEMA

ORDER_ARCHIVE_SCHEMA = StructType([*ORDER_SOURCE_SCHEMA.fields, StructField(DATABASE.date_column, DateType())])
FILE_ARCHIVE_SCHEMA = StructType([*FILE_DROP_SCHEMA.fields, StructField(FILE.date_column, DateType())])


# Exact per-date region rollup of one channel, as kept by the running revenue job.
REGION_PARTIAL_SCHEMA = StructType(
    [
        StructField("region", StringType()),
        StructField("revenue_exact", DecimalType(31, 2)),
        StructField("units", LongType()),
        StructField("transactions", LongType()),
        StructField("run_date", DateType()),
    ]
)
# Per-date validation counts of one channel, as kept by the live gate job.
GATE_PARTIAL_SCHEMA = StructType(
    [
        StructField("total_rows", LongType()),
        StructField("valid_rows", LongType()),
        StructField("rejected_rows", LongType()),
        StructField("dropped_rows", LongType()),
        StructField("source_channel", StringType()),
        StructField("run_date", DateType()),
    ]
)


#: Every batch works out its dates anew from all their rows, so it takes many files at once.
FILES_PER_BATCH = 1000
#: Validation sorts what a task reads, so a task's memory follows the size of a shuffle partition.
#: Many partitions at first, joined up to a modest size, bound it however many rows a batch has to work out.
PARTITIONING = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def _create_folder(spark: SparkSession, path: str, schema: StructType) -> None:
    """Make sure ``path`` exists as an (empty) Parquet dataset so readers never miss it."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)


def archive_schema(channel: Channel) -> StructType:
    return StructType(list((ORDER_ARCHIVE_SCHEMA if channel is DATABASE else FILE_ARCHIVE_SCHEMA).fields))


def channel_stream(spark: SparkSession, channel: Channel, landing_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of the channel's rows (source columns and date) from Parquet files landing in ``landing_dir``."""
    return (
        spark.readStream.schema(archive_schema(channel))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _overwrite_dates(df: DataFrame, path: str, date_column: str, dates: list[dt.date]) -> None:
    """Replaces what ``path`` holds of ``dates`` by the rows of ``df``; a date without rows is emptied."""
    written = Observation()
    _keep(df, path, date_column, observe=(written, F.collect_set(date_column).alias("dates")))
    for day in set(dates) - set(written.get["dates"]):
        df.drop(date_column).limit(0).write.mode("overwrite").parquet(f"{path}/{date_column}={day.isoformat()}")


def _keep(rows: DataFrame, path: str, *columns: str, observe: tuple[Observation, Column] | None = None) -> None:
    """Writes ``rows`` to their partitions of ``path`` in tasks of even size, however large the landed files are.

    A task sorts its rows by partition, so its memory follows its share of them.
    """
    even = rows.hint("rebalance", *columns)
    even = even.observe(*observe) if observe else even
    even.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def _run(
    channel: Channel,
    landing: DataFrame,
    process: Callable[[DataFrame, list[dt.date]], None],
    checkpoint_dir: str,
    available_now: bool,
) -> StreamingQuery:
    """Calls ``process`` with all rows so far of the dates that each micro-batch touches."""
    arrived_dir = f"{checkpoint_dir.rstrip('/')}-arrived"
    part = "_batch"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession  # the stream's own session: settings made here stay inside the stream
        for setting, value in PARTITIONING.items():
            spark.conf.set(setting, value)
        _keep(batch.withColumn(part, F.lit(batch_id)), arrived_dir, channel.date_column, part)
        arrived = spark.read.schema(archive_schema(channel).add(part, LongType())).parquet(arrived_dir)
        dates = [r[0] for r in arrived.where(F.col(part) == batch_id).select(channel.date_column).distinct().collect() if r[0]]
        if dates:
            process(arrived.where(F.col(channel.date_column).isin(dates)).drop(part), dates)

    writer = landing.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ------------------------------------------------------------ validate and conform file drops


def validate_file_drops(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate and conform file drops as they land.

    Per micro-batch: classify the drop dates it touches, write their quarantine,
    and write the conformed, de-duplicated valid rows, each partitioned by
    date. Progress is kept in ``checkpoint_dir``, so a restart resumes after
    the last committed batch.
    """

    def process(batch: DataFrame, dates: list[dt.date]) -> None:
        classified = quality.classify(batch, FILE).persist()
        try:
            _overwrite_dates(quality.quarantine_rows(classified, FILE), quarantine_dir, FILE.date_column, dates)
            valid = quality.valid_rows(classified, FILE)
            conformed = conform.dedupe_by_key(conform.conform_file_channel(valid))
            _overwrite_dates(conformed, output_dir, quality.RUN_DATE, dates)
        finally:
            classified.unpersist()

    return _run(FILE, channel_stream(spark, FILE, landing_dir, files_per_batch), process, checkpoint_dir, available_now)


def read_conformed_drops(spark: SparkSession, output_dir: str) -> DataFrame:
    """The conformed file-channel rows written so far, in the unified column order."""
    return spark.read.parquet(output_dir).select(*conform.FACT_COLUMNS)


# ------------------------------------------------------------ running region revenue


def region_revenue_partials(
    spark: SparkSession,
    channel: Channel,
    landing_dir: str,
    partials_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep one channel's exact region rollup per run date up to date as its files land.

    Each channel runs its own query into its own folder; the running
    revenue over both is ``running_region_revenue``.
    """

    _create_folder(spark, f"{partials_dir}/{channel.name}", REGION_PARTIAL_SCHEMA)

    def process(batch: DataFrame, dates: list[dt.date]) -> None:
        valid = quality.unique_key_rows(batch, channel)
        if channel is DATABASE:
            fact = conform.conform_db_channel(valid)
        else:
            fact = conform.dedupe_by_key(conform.conform_file_channel(valid))
        _overwrite_dates(rollups.rollup_by(fact, ("region",)), f"{partials_dir}/{channel.name}", quality.RUN_DATE, dates)

    return _run(channel, channel_stream(spark, channel, landing_dir, files_per_batch), process, checkpoint_dir, available_now)


def running_region_revenue(spark: SparkSession, partials_dir: str) -> DataFrame:
    """Region revenue per run date over both channels' partial rollups written so far."""
    parts = [spark.read.schema(REGION_PARTIAL_SCHEMA).parquet(f"{partials_dir}/{ch.name}") for ch in (DATABASE, FILE)]
    return rollups.region_rows(rollups.reroll(parts[0].unionByName(parts[1]), ("region",)))


# ------------------------------------------------------------ transaction de-duplication


def dedupe_transactions(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep one row per (drop_date, txn_id) of the file stream; rows with a NULL id are left out.

    A drop is never too late: its date is written anew with all its ids.
    """
    _create_folder(spark, output_dir, FILE_ARCHIVE_SCHEMA)

    def process(batch: DataFrame, dates: list[dt.date]) -> None:
        known = batch.where(F.col("txn_id").isNotNull())
        _overwrite_dates(known.dropDuplicates([FILE.date_column, "txn_id"]), output_dir, FILE.date_column, dates)

    return _run(FILE, channel_stream(spark, FILE, landing_dir, files_per_batch), process, checkpoint_dir, available_now)


def read_deduped_transactions(spark: SparkSession, output_dir: str) -> DataFrame:
    cols = [FILE.date_column, *FILE_DROP_SCHEMA.fieldNames()]
    return spark.read.schema(FILE_ARCHIVE_SCHEMA).parquet(output_dir).select(*cols)


# ------------------------------------------------------------ live quality gate


def gate_partials(
    spark: SparkSession,
    channel: Channel,
    landing_dir: str,
    partials_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep one channel's validation counts per run date up to date as its files land."""

    _create_folder(spark, f"{partials_dir}/{channel.name}", GATE_PARTIAL_SCHEMA)

    def process(batch: DataFrame, dates: list[dt.date]) -> None:
        summary = quality.channel_summary(quality.classify(batch, channel), channel)
        _overwrite_dates(summary, f"{partials_dir}/{channel.name}", quality.RUN_DATE, dates)

    return _run(channel, channel_stream(spark, channel, landing_dir, files_per_batch), process, checkpoint_dir, available_now)


def live_quality_gate(spark: SparkSession, partials_dir: str, max_reject_pct: float = 5.0) -> DataFrame:
    """The pooled gate of every run date seen so far, from both channels' counts."""
    parts = [spark.read.schema(GATE_PARTIAL_SCHEMA).parquet(f"{partials_dir}/{ch.name}") for ch in (DATABASE, FILE)]
    return quality.quality_gate_by_date(quality.validation_summary(parts), max_reject_pct)
