import os

from postaudit.operators.analysis import weekly_volume
from postaudit.sources.tables import postings
from postaudit.streaming import jobs as J
from tests.oracle import assert_same, duck


def _land(spark, frame, folder, parts, order_col):
    """Write frame as several Parquet files, one per slice of order_col, in landing order."""
    os.makedirs(folder, exist_ok=True)
    pdf = frame.toPandas().sort_values(order_col, kind="stable").reset_index(drop=True)
    chunks = [pdf.iloc[i::parts] for i in range(parts)]
    names = []
    for i, chunk in enumerate(chunks):
        name = f"{folder}/part-{i:03d}.parquet"
        spark.createDataFrame(chunk, frame.schema).coalesce(1).write.parquet(name + ".dir")
        names.append(name + ".dir")
    return names


def _copy_files(names, target):
    """Move written part files into the watched folder one slice at a time."""
    os.makedirs(target, exist_ok=True)
    moved = []
    for n in names:
        for f in os.listdir(n):
            if f.endswith(".parquet"):
                dst = f"{target}/{os.path.basename(n)}-{f}"
                with open(f"{n}/{f}", "rb") as src, open(dst, "wb") as out:
                    out.write(src.read())
                moved.append(dst)
    return moved


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_run_monitor_totals_match_load_verification(spark, sf001, scratch):
    slices = _land(spark, postings(spark, sf001), f"{scratch}/slices", 5, "id")
    watched = f"{scratch}/watched"
    _copy_files(slices[:3], watched)
    J.RunMonitorStream(spark, f"{scratch}/job").start(watched, max_files=1)
    _copy_files(slices[3:], watched)
    job = J.RunMonitorStream(spark, f"{scratch}/job")
    job.start(watched, max_files=2)
    want = duck(sf001, "SELECT extracted_at, count(*) AS total_rows, count(DISTINCT id) AS distinct_ids, count(salary_min) AS with_salary, "
                       "count(*) FILTER (WHERE company IS NULL) AS without_company, count(latitude) AS with_coordinates, "
                       "min(created) AS earliest_posting, max(created) AS latest_posting FROM postings GROUP BY 1")
    assert_same(job.totals(), want)


def test_weekly_volume_stream_counts_late_rows(spark, sf001, scratch):
    # Rows arrive newest first, so older weeks keep receiving rows long after newer ones.
    slices = _land(spark, postings(spark, sf001), f"{scratch}/slices", 4, "created")
    watched = f"{scratch}/watched"
    _copy_files(list(reversed(slices))[:2], watched)
    J.WeeklyVolumeStream(spark, f"{scratch}/job").start(watched, max_files=1)
    _copy_files(list(reversed(slices))[2:], watched)
    job = J.WeeklyVolumeStream(spark, f"{scratch}/job")
    job.start(watched, max_files=1)
    assert _same(job.weeks(), weekly_volume(postings(spark, sf001)))
