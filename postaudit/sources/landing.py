"""Landed page files: naming rule, JSON parsing and flattening of posting records.

A page file is one JSON document ``{"count": ..., "results": [posting, ...]}``
saved by the extractor. The ``page_files`` table holds one row per landed file
(``file_path, body, landed_at``). Bodies are parsed once into Spark's VARIANT
type, which keeps the four states of a field apart (absent, JSON null, empty,
present) and lets every path be read without a fixed schema.

Only files directly under ``landing/`` named
``jobs_{category}_p{N}_{YYYYMMDD}_{HHMMSS}.json`` are accepted; catalogue files,
smoke-test files and files in sub-folders are ignored.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postaudit.functions.columns import PAGE_FILE_PATTERN, iso_instant, utc_timestamp_from_parts
from postaudit.sources.schema import RAW_COLUMNS, RAW_SCHEMA

# Flattened columns taken from a record by path; search_category, source_page
# and extracted_at come from the file name instead.
RECORD_PATHS = {
    "id": ("$.id", "string"),
    "title": ("$.title", "string"),
    "description": ("$.description", "string"),
    "company": ("$.company.display_name", "string"),
    "redirect_url": ("$.redirect_url", "string"),
    "category_tag": ("$.category.tag", "string"),
    "category_label": ("$.category.label", "string"),
    "location_name": ("$.location.display_name", "string"),
    "latitude": ("$.latitude", "double"),
    "longitude": ("$.longitude", "double"),
    "salary_min": ("$.salary_min", "double"),
    "salary_max": ("$.salary_max", "double"),
    "salary_is_predicted": ("$.salary_is_predicted", "string"),
    "contract_type": ("$.contract_type", "string"),
    "contract_time": ("$.contract_time", "string"),
}

# Posting fields profiled for their JSON state, as dotted paths.
PROFILED_PATHS = [
    "id", "title", "description", "redirect_url", "created", "company.display_name", "category.tag",
    "category.label", "location.display_name", "location.area", "latitude", "longitude", "salary_min",
    "salary_max", "salary_is_predicted", "contract_type", "contract_time",
]

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def json_type(v: Column) -> Column:
    """JSON type name of a variant: string, number, boolean, null, object, array; 'absent' for SQL NULL."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit("absent"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t.rlike(_NUMBER_TYPES), F.lit("number"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lower(t))
    )


def read_landing_folder(spark, landing_root: str) -> DataFrame:
    """Landed files of a folder (and its sub-folders) as ``file_path, body, landed_at`` rows.

    Each file becomes one row holding its whole text, so a truncated document
    stays visible as an unreadable body instead of vanishing. ``file_path`` is
    relative to the folder's parent (``landing/jobs_...json``), the form the
    naming rule expects, and ``landed_at`` is the file's modification time.
    An empty or missing folder fails the read.
    """
    root = landing_root.rstrip("/")
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("_full"),
            F.col("value").alias("body"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )
    )
    # _metadata.file_path is a URI (file:/..., s3a://host/...): compare paths without scheme and host.
    scheme = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    root_path = re.sub(scheme, "", root) if re.match(scheme, root) else os.path.abspath(root)
    name = root_path.rsplit("/", 1)[-1]
    full = F.regexp_replace(F.col("_full"), scheme, "")
    rel = F.concat(F.lit(name + "/"), F.substring(full, len(root_path) + 2, 1 << 30))
    return files.select(rel.alias("file_path"), "body", "landed_at")


def run_time_of(path: str) -> Column:
    """Run time in a page file's name, null if the name holds none."""
    p = F.col(path)
    return utc_timestamp_from_parts(F.regexp_extract(p, PAGE_FILE_PATTERN, 3), F.regexp_extract(p, PAGE_FILE_PATTERN, 4))


def accepted_name(path: str) -> Column:
    return F.coalesce(F.col(path).rlike(PAGE_FILE_PATTERN) & run_time_of(path).isNotNull(), F.lit(False))


def with_name_parts(files: DataFrame, path: str = "file_path") -> DataFrame:
    """Add accepted, search_category, page_number and run_at from the file name."""
    p = F.col(path)
    run_at = run_time_of(path)
    return files.withColumn("accepted", accepted_name(path)).select(
        "*",
        F.when(F.col("accepted"), F.regexp_extract(p, PAGE_FILE_PATTERN, 1)).alias("search_category"),
        F.when(F.col("accepted"), F.regexp_extract(p, PAGE_FILE_PATTERN, 2).try_cast("int")).alias("page_number"),
        F.when(F.col("accepted"), run_at).alias("run_at"),
    )


#: Stands behind a body while it is parsed.
_BODY_END = "end of landed body"


def parse_documents(files: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc`` (the parsed VARIANT document, null when the body is not valid JSON) and ``readable``.

    The parser ignores text after a document, so the body is read as the first element of an
    array, and the second one must be what was put behind it. Repeated keys are valid JSON;
    the session setting that allows them is switched on.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    boxed = files.withColumn("_boxed", F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(f', "{_BODY_END}"]'))))
    whole = F.try_variant_get("_boxed", "$[1]", "string") == _BODY_END
    doc = F.when(whole, F.try_variant_get("_boxed", "$[0]", "variant"))
    return boxed.withColumn("doc", doc).withColumn("readable", F.col("doc").isNotNull()).drop("_boxed")


def results_array(doc: str | Column = "doc") -> Column:
    d = F.col(doc) if isinstance(doc, str) else doc
    return F.try_variant_get(d, "$.results", "array<variant>")


def available_count(doc: str | Column = "doc") -> Column:
    """Top-level count when it is a JSON number, else null."""
    d = F.col(doc) if isinstance(doc, str) else doc
    v = F.try_variant_get(d, "$.count", "variant")
    return F.when(F.schema_of_variant(v).rlike(_NUMBER_TYPES), F.try_variant_get(d, "$.count", "bigint"))


def inventory(page_files: DataFrame) -> DataFrame:
    """One row per landed file with name-derived provenance and what the loader can read."""
    parsed = parse_documents(with_name_parts(page_files))
    results = results_array()
    return parsed.select(
        "file_path",
        "accepted",
        "search_category",
        "page_number",
        "run_at",
        "readable",
        (F.col("readable") & results.isNotNull()).alias("has_results"),
        F.when(F.col("readable"), F.coalesce(F.array_size(results).cast("long"), F.lit(0).cast("long"))).alias("record_count"),
        available_count().alias("available_count"),
    )


def accepted_documents(page_files: DataFrame) -> DataFrame:
    """Accepted files with their parsed document; unreadable ones keep ``doc`` null."""
    return parse_documents(with_name_parts(page_files).where("accepted"))


def records(docs: DataFrame) -> DataFrame:
    """One row per element of results of readable documents: file_path, name parts, pos, rec."""
    return docs.where("readable").select(
        "file_path", "search_category", "page_number", "run_at", F.posexplode(results_array()).alias("pos", "rec")
    )


def created_text(rec: str | Column = "rec") -> Column:
    r = F.col(rec) if isinstance(rec, str) else rec
    return F.try_variant_get(r, "$.created", "string")


def flatten(recs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw-table columns of each record, plus ``bad_created`` and ``missing_id`` flags.

    Absent or null fields become NULL, empty strings stay, salaries become
    double and the predicted flag text (number 1 gives "1"). An empty created
    text becomes NULL; a non-empty one that is no valid ISO 8601 instant is
    flagged and also NULL.
    """
    rec = F.col("rec")
    cols = {name: F.try_variant_get(rec, path, dtype) for name, (path, dtype) in RECORD_PATHS.items()}
    text = created_text()
    parsed = iso_instant(text)
    cols["search_category"] = F.col("search_category")
    cols["created"] = parsed
    # The digits as they stand in the name, leading zeros included.
    cols["source_page"] = F.concat(F.lit("p"), F.regexp_extract("file_path", PAGE_FILE_PATTERN, 2))
    cols["extracted_at"] = F.col("run_at")
    out = recs.select(
        *keep,
        *[cols[c].cast(RAW_SCHEMA[c].dataType).alias(c) for c in RAW_COLUMNS],
        (text.isNotNull() & (text != "") & parsed.isNull()).alias("bad_created"),
        cols["id"].isNull().alias("missing_id"),
    )
    return out


def field_state(rec: Column, dotted: str) -> Column:
    """absent / null / empty / present state of a dotted path in a record."""
    v = F.try_variant_get(rec, "$." + dotted, "variant")
    js = F.to_json(v)
    return (
        F.when(v.isNull(), F.lit("absent"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(js.isin('""', "[]"), F.lit("empty"))
        .otherwise(F.lit("present"))
    )


def top_level_keys(rec: str | Column = "rec") -> Column:
    """Array of the record's top-level key names (null for a non-object record)."""
    r = F.col(rec) if isinstance(rec, str) else rec
    return F.json_object_keys(F.to_json(r))
