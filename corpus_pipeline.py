"""Turn a raw document table into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it leaves,
with their columns as they were, whatever these are called; the last one returns where
each piece of text goes. Stages work on whatever the stage before kept. Null texts count
as empty. Rows without an id and repeated rows are judged like any other, and without
documents every stage returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postaudit.llm import bpe, decision_lists, near_duplicates, packing, private_data, toxicity
from postaudit.llm.frames import saved
from postaudit.llm.jobs import TOXIC_FROM, vocabulary_file
from postaudit.sources.tables import read_table


def _held(docs: DataFrame, *inputs: str) -> DataFrame:
    """Each document whole in ``document``, beside the columns that a stage reads, so that the stage's own columns replace none."""
    return docs.select(F.struct("*").alias("document"), *inputs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the fixed limits and the learned quality rules keep."""
    measured = saved(decision_lists.text_statistics(_held(docs, "doc_id", "text")).drop("text"), "text-statistics")
    rules = decision_lists.learn_rules(decision_lists.labelled_rows(measured, read_table(spark, data_dir, "labels")))
    return decision_lists.judge_quality(measured, rules).where("kept").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not flag."""
    model = toxicity.train_toxicity(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(_held(docs, "text"), model).where(F.col("score") < TOXIC_FROM).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every class of near-duplicates."""
    return near_duplicates.keep_one(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data and credentials replaced by their kind; ``n_chars`` follows the new text."""
    scanned = private_data.scan(_held(docs, "text"))
    classifier = private_data.train(saved(scanned.select("candidates"), "private-data"))
    masked = private_data.mask(private_data.add_spans(scanned, classifier))
    new = {"text": F.col("text"), "n_chars": F.coalesce(F.length("text"), F.lit(0)).cast("long")}
    return masked.select(*[new[c].alias(c) if c in new else F.col(f"document.`{c}`") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every document's pieces in sequences of at most 1024 tokens."""
    return packing.pack(packing.cut_documents(docs, bpe.read_vocabulary(vocabulary_file())))


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each one's result written and read back for the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
