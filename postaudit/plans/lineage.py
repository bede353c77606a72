"""What became of every landed record: the raw and staging tables built from the page files, and a row per record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postaudit.functions.columns import is_test_record, page_number
from postaudit.operators.staging import to_staging
from postaudit.session import new_output_dir
from postaudit.sources.raw_table import RawTable
from postaudit.sources.tables import page_files


def record_fates(rows: DataFrame) -> DataFrame:
    """``rows`` of a raw table's records with ``fate``, ``kept_path`` and ``kept_position``.

    The first record of an id by run, category, page, file and position is kept, unless it
    is a test record; the id's others are its duplicates. It is found by a grouped minimum,
    so an id that recurs on many pages costs one candidate per partition.
    """
    good = F.col("reason").isNull()
    place = F.struct("extracted_at", "search_category", page_number().alias("page"), "file_path", "position")
    kept = rows.where(good).groupBy("id").agg(F.min(place).alias("kept"))
    first = (F.col("file_path") == F.col("kept.file_path")) & (F.col("position") == F.col("kept.position"))
    fate = F.when(~good, "quarantined").when(~first, "duplicate").when(is_test_record(), "test_record").otherwise("staged")
    fates = rows.join(kept, "id", "left").withColumn("fate", fate)
    other = F.col("fate") == "duplicate"
    return fates.select(
        "*", F.when(other, F.col("kept.file_path")).alias("kept_path"), F.when(other, F.col("kept.position")).alias("kept_position")
    ).drop("kept")


def record_lineage(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Build the raw, staging and lineage tables from the landed files, and return what became of every record.

    The tables lie under ``base`` as ``raw``, ``staging`` and ``lineage``. The raw table also
    holds unreadable files and bad records, with their reasons.
    """
    base = base or new_output_dir(spark, "record_lineage")
    table = RawTable(spark, f"{base}/raw")
    table.add(page_files(spark, data_dir))
    fates = record_fates(table.rows().where("is_record"))
    lineage = fates.select("file_path", "position", "id", "fate", "kept_path", "kept_position")
    lineage.write.mode("errorifexists").parquet(f"{base}/lineage")
    to_staging(fates.where("fate = 'staged'")).write.mode("errorifexists").parquet(f"{base}/staging")
    return spark.read.parquet(f"{base}/lineage")
