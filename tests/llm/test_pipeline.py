"""Every pipeline stage on nulls, empty texts, repeated rows, clashing column names and no rows; documents are made up here."""

import random

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string, n_words string, kept string, base string, "
    "candidates string, spans string, document string, `node` string"
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(i % 5 > 0), int(i % 7 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("aeioulmnrst", k=5))

    def text(i):
        return "word " * 60 if i % 5 == 0 else " ".join([*(word() for _ in range(70)), *(["blockhead"] * (i % 7 == 0))])

    # Addresses and a password made up for this test.
    rows = [(i, text(i)) for i in range(300)] + [(300, None), (301, ""), (None, f"{text(1)} please write to someone@example.org"), (302, f"{text(1)} password=hunter2 {text(1)}")]
    rows += [rows[1], rows[1]]
    mine = lambda i, t: (i, t, "en", None, len(t or ""), "my score", *["kept"] * 7)
    return spark.createDataFrame([mine(*r) for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("name", [n for n in STAGES if n != "packing"])
def test_stages_keep_columns_and_handle_odd_rows(spark, docs, folder, name):
    out = STAGES[name](spark, docs, folder)
    assert out.dtypes == docs.dtypes
    rows = out.collect()
    assert {tuple(r)[5:] for r in rows} == {("my score", *["kept"] * 7)}
    texts = {r.doc_id: r.text for r in rows}
    given = {r.doc_id: r.text for r in docs.collect()}
    assert None in texts and texts.keys() <= given.keys()
    if name == "personal data":
        assert len(rows) == docs.count() and texts[None].endswith("[EMAIL]") and "[SECRET]" in texts[302] and texts[300] in (None, "")
        assert all(r.n_chars == len(r.text or "") for r in rows)
    else:
        assert all(texts[i] == given[i] for i in texts)
    if name == "quality rules":
        assert texts.keys() == {None, 302, *(i for i in range(300) if i % 5)}
    if name == "toxicity":
        assert len({i for i in range(300) if (i in texts) != (i % 7 == 0)}) > 280
    if name == "near duplicates":
        assert 0 in texts and 5 not in texts and {1, 2, 3, 4} <= texts.keys()
    assert STAGES[name](spark, docs.limit(0), folder).isEmpty()


def test_packing_takes_every_document(spark, docs, folder):
    out = STAGES["packing"](spark, docs, folder)
    assert out.groupBy("sequence_id").agg({"length": "sum"}).agg({"sum(length)": "max"}).first()[0] <= 1024
    assert out.where("piece = 0").count() == docs.count()
    assert STAGES["packing"](spark, docs.limit(0), folder).isEmpty()
