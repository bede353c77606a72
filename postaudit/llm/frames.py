"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postaudit.session import new_output_dir

#: Applications whose workers have this package.
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the workers, once per application.

    They import it like an installed one, so what a module keeps in memory lasts from
    task to task. A package that the driver itself runs from an archive is on the workers already.
    """
    root = Path(__file__).parents[1]
    if spark.sparkContext.applicationId not in _shipped and root.is_dir():
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='package-')}/{root.name}", "zip", root.parent, root.name)
        spark.sparkContext.addPyFile(archive)
        _shipped.add(spark.sparkContext.applicationId)


def saved(df: DataFrame, job: str) -> DataFrame:
    """The same rows read back from a new table in the shared work folder.

    Cuts the lineage: losing an executor later re-reads files instead of redoing
    the work, and the planner knows the table's real size.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucket_of(value: Column, bounds: Sequence[float]) -> Column:
    """How many of the ascending ``bounds`` are at or below ``value``.

    Written as a balanced tree of comparisons, so a row costs log2(n) of them.
    """

    def among(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value < F.lit(bounds[mid]), among(lo, mid)).otherwise(among(mid + 1, hi))

    return among(0, len(bounds))


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns of these names, in any letter case: the operator is about to add its own."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def is_finite(vector: Column) -> Column:
    """True for vectors that are not null and have no null, NaN or infinite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))
