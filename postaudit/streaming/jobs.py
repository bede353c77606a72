"""Continuous jobs: landed-page ingestion, per-run load totals and weekly volume.

Each job reads a folder of Parquet files as a file stream (new files are picked
up as they land; ``pattern`` selects them), checkpoints its progress under
``base/checkpoint`` and writes through exactly-once sinks, so it can be stopped
and restarted at any point without losing or repeating rows. The ``(spark,
data_dir)`` entry points run over the tables in ``data_dir`` until all
available files are processed (``availableNow``) and return the final result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from postaudit.functions.columns import count_if, week_start
from postaudit.session import new_output_dir
from postaudit.sources.landing import accepted_name, run_time_of
from postaudit.sources.raw_table import RawTable
from postaudit.sources.schema import RAW_SCHEMA
from postaudit.sources.tables import page_files
from postaudit.streaming.sinks import BatchFolderSink

PAGE_FILES_SCHEMA = StructType(
    [StructField("file_path", StringType()), StructField("body", StringType()), StructField("landed_at", TimestampType())]
)
POSTINGS_STREAM_SCHEMA = StructType([StructField(f.name, f.dataType) for f in RAW_SCHEMA.fields])


def _run(stream: DataFrame, handler, base: str, available_now: bool = True, name: str | None = None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{base}/checkpoint")
    if name:
        writer = writer.queryName(name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _source(spark: SparkSession, folder: str, pattern: str, schema: StructType, max_files: int | None) -> DataFrame:
    # A pattern such as table.parque[t] reads a table stored as one file or as a folder of parts.
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


# ---------------------------------------------------------------- landed pages


class LandedPagesStream:
    """Ingest page files as they land into the shared raw table, each file exactly once."""

    def __init__(self, spark: SparkSession, base: str, table: str | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.table = RawTable(spark, table or f"{self.base}/landed")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        # A replayed batch brings files that the table holds already.
        self.table.add(batch, "stream")

    def start(self, folder: str, pattern: str = "*.parquet", max_files: int | None = None, available_now: bool = True, only: Column | None = None):
        stream = _source(self.spark, folder, pattern, PAGE_FILES_SCHEMA, max_files)
        return _run(stream if only is None else stream.where(only), self.handle, self.base, available_now)

    def raw(self) -> DataFrame:
        rows = self.table.postings()
        return rows if rows is not None else self.spark.createDataFrame([], POSTINGS_STREAM_SCHEMA)


def stream_landed_pages(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Ingest the landed page files continuously (here: until all have arrived) and return the raw rows."""
    job = LandedPagesStream(spark, base or new_output_dir(spark, "stream_landed_pages"))
    job.start(f"{data_dir}/page_files.parque[t]")
    return job.raw()


def fill_shared_raw_table(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Fill one raw table by batch load, single-run append and stream, and report every file in it.

    The latest run streams in, the one before is appended, earlier ones come as one
    batch. Each route is then offered all files again and adds nothing.
    """
    base = base or new_output_dir(spark, "shared_raw_table")
    files, run = page_files(spark, data_dir), F.unix_micros(run_time_of("file_path"))
    runs = files.where(accepted_name("file_path")).select(run.alias("run")).distinct().orderBy(F.desc("run")).limit(2).collect()
    latest, before = [*(r.run for r in runs), None, None][:2]
    table = RawTable(spark, f"{base}/raw")
    source = f"{data_dir}/page_files.parque[t]"
    table.add(files.where(run < F.lit(before).cast("long")), "batch")
    table.add(files.where(run == F.lit(before).cast("long")), "append")
    LandedPagesStream(spark, f"{base}/latest", f"{base}/raw").start(source, only=run == F.lit(latest).cast("long"))
    for route in ("batch", "append"):
        table.add(files, route)
    LandedPagesStream(spark, f"{base}/again", f"{base}/raw").start(source)
    return table.files()


# ---------------------------------------------------------------- per-run totals


class RunMonitorStream:
    """Load-verification totals per extraction run, maintained as raw rows stream in.

    Each micro-batch writes its partial totals per run, plus its distinct
    (run, id) pairs for the distinct count, in one exactly-once write; the
    current totals combine all committed batches.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.sink = BatchFolderSink(f"{self.base}/partials")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("extracted_at").agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count("salary_min").alias("with_salary"),
            count_if(F.col("company").isNull()).alias("without_company"),
            F.count("latitude").alias("with_coordinates"),
            F.min("created").alias("earliest_posting"),
            F.max("created").alias("latest_posting"),
        ).select(F.lit("totals").alias("kind"), F.lit(None).cast("string").alias("id"), "*")
        ids = batch.select("extracted_at", "id").distinct().select(
            F.lit("ids").alias("kind"), "id", "extracted_at",
            *[F.lit(None).cast(t).alias(c) for c, t in [("total_rows", "long"), ("with_salary", "long"), ("without_company", "long"),
                                                        ("with_coordinates", "long"), ("earliest_posting", "timestamp"),
                                                        ("latest_posting", "timestamp")]],
        )
        self.sink.write(totals.unionByName(ids), batch_id)

    def start(self, folder: str, pattern: str = "*.parquet", max_files: int | None = None, available_now: bool = True):
        stream = _source(self.spark, folder, pattern, POSTINGS_STREAM_SCHEMA, max_files)
        return _run(stream, self.handle, self.base, available_now)

    def totals(self) -> DataFrame:
        parts = self.sink.read(self.spark)
        if parts is None:
            return self.spark.createDataFrame(
                [], "extracted_at timestamp, total_rows bigint, distinct_ids bigint, with_salary bigint, without_company bigint, "
                "with_coordinates bigint, earliest_posting timestamp, latest_posting timestamp"
            )
        sums = parts.where(F.col("kind") == "totals").groupBy("extracted_at").agg(
            F.sum("total_rows").cast("long").alias("total_rows"),
            F.sum("with_salary").cast("long").alias("with_salary"),
            F.sum("without_company").cast("long").alias("without_company"),
            F.sum("with_coordinates").cast("long").alias("with_coordinates"),
            F.min("earliest_posting").alias("earliest_posting"),
            F.max("latest_posting").alias("latest_posting"),
        )
        distinct = parts.where(F.col("kind") == "ids").groupBy("extracted_at").agg(F.count_distinct("id").alias("distinct_ids"))
        return sums.join(distinct, on="extracted_at", how="left").select(
            "extracted_at", "total_rows", F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"),
            "with_salary", "without_company", "with_coordinates", "earliest_posting", "latest_posting",
        )


def stream_run_monitor(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Per-run load totals over the postings stream, once all rows have arrived."""
    job = RunMonitorStream(spark, base or new_output_dir(spark, "stream_run_monitor"))
    job.start(f"{data_dir}/postings.parque[t]")
    return job.totals()


# ---------------------------------------------------------------- weekly volume


class WeeklyVolumeStream:
    """Running postings per creation week (Monday, UTC); late rows land in their own week.

    A streaming aggregation keyed by week keeps the counts in the checkpointed
    state store (one entry per week, so state stays small) with no watermark,
    so no row is dropped for being late. Each micro-batch emits the weeks it
    changed (update mode); the current table is the latest emitted count per week.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.sink = BatchFolderSink(f"{self.base}/updates")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.sink.write(batch.select("week_start", F.col("postings").cast("long").alias("postings")), batch_id)

    def start(self, folder: str, pattern: str = "*.parquet", max_files: int | None = None, available_now: bool = True):
        rows = _source(self.spark, folder, pattern, POSTINGS_STREAM_SCHEMA, max_files)
        counts = rows.where(F.col("created").isNotNull()).groupBy(week_start("created").alias("week_start")).agg(
            F.count(F.lit(1)).alias("postings")
        )
        writer = counts.writeStream.outputMode("update").foreachBatch(self.handle).option("checkpointLocation", f"{self.base}/checkpoint")
        if available_now:
            query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
            return query
        return writer.start()

    def weeks(self) -> DataFrame:
        updates = self.sink.read(self.spark)
        if updates is None:
            return self.spark.createDataFrame([], "week_start date, postings bigint")
        return updates.groupBy("week_start").agg(F.max_by("postings", "batch").alias("postings")).orderBy("week_start")


def stream_weekly_volume(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Postings per creation week maintained over the postings stream, once all rows have arrived."""
    job = WeeklyVolumeStream(spark, base or new_output_dir(spark, "stream_weekly_volume"))
    job.start(f"{data_dir}/postings.parque[t]")
    return job.weeks()
