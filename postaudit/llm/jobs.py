"""Named corpus jobs: each reads whole tables of a data folder and returns digest rows per document, page, vector or hit."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postaudit.llm import (
    bpe, clustering, decision_lists, mixing, near_duplicates, packing, page_templates, private_data, sharding, toxicity, url_rules, vector_search, whitening,
)
from postaudit.llm.frames import saved
from postaudit.sources.tables import read_table

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: A text this likely to be toxic is treated as such.
TOXIC_FROM = 0.3


def vocabulary_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    placed = sharding.shard_by_size(docs, "doc_id", "text", shards=24)
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def find_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data and credentials in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = saved(private_data.scan(docs).drop("text"), "private-data")
    found = private_data.add_spans(scanned, private_data.train(scanned))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == private_data.KINDS.index(k))).cast("long").alias(f"n_{k}")
    return found.select(
        "doc_id", *map(count, private_data.PATTERNS), F.sha2(private_data.spans_text(F.col("base")), 256).alias("base_sha256"),
        private_data.spans_text(F.col("spans")).alias("spans"), count("secret"), F.size("spans").cast("long").alias("n_private"),
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url's rules and redirect aliases."""
    pages = read_table(spark, data_dir, "pages")
    judged = url_rules.judge_urls(pages.select("page_id", "url"), url_rules.page_links(pages), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    measured = saved(decision_lists.text_statistics(docs).drop("text"), "text-statistics")
    rules = decision_lists.learn_rules(decision_lists.labelled_rows(measured, read_table(spark, data_dir, "labels")))
    return decision_lists.judge_quality(measured, rules).select("doc_id", *decision_lists.COUNTS, "base_failed", "kept", "reason")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = bpe.read_vocabulary(vocabulary_file(tokenizer_dir))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, vocabulary).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = page_templates.extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_duplicates.duplicate_classes(read_table(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document's pieces in training sequences of at most 1024 tokens."""
    vocabulary = bpe.read_vocabulary(vocabulary_file(tokenizer_dir))
    return packing.pack(packing.cut_documents(read_table(spark, data_dir, "documents"), vocabulary))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from labels outside a held-out quarter of the ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vector_search.search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes, and for which shards."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("copies")).alias("taken"), "copies")


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of every vector, one row each."""
    out = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    parts = out.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c"))
    return parts.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")


def cluster_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, squared distance and inertia of every vector of 64 components, around 16 centroids."""
    points = clustering.whole_steps(read_table(spark, data_dir, "embeddings"), width=64, scale=64)
    placed, centroids = clustering.cluster_points(points, clustering.hashed_starts(points, 16))
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    rows = [(i, inertia.get(i, 0), sum(inertia.values()), d) for i, d in enumerate(digest)]
    # One row per centroid.
    clusters = F.broadcast(spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"))
    return placed.join(clusters, "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
