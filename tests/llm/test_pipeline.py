"""Each stage of the corpus pipeline on small made-up documents with odd rows and clashing columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.llm.corpus import prose

CLASHING = ["row", "copies", "graded", "overlap", "secrets", "component", "print", "size", "target"]


def _docs(spark, texts, ids=None):
    rows = [(i, x, "en", "ab"[k % 2], len(x or ""), *(f"own {name}" for name in CLASHING)) for k, (i, x) in enumerate(zip(ids or range(len(texts)), texts))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{x} string" for x in CLASHING)).repartition(3)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Labels and a benchmark whose only item is a passage of its own."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, 1, int(i % 4 == 3)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", prose(77, 15))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _kept(frame):
    rows = frame.collect()
    assert all(r[name] == f"own {name}" for r in rows for name in CLASHING if name != "copies")
    return sorted((r.doc_id for r in rows), key=lambda x: (x is None, x))


def test_toxic_documents_go(spark, tables):
    # Made-up insults stand for toxic words.
    texts = [prose(i, 30) + (" grumblefoot nastywort" if i % 4 == 3 else "") for i in range(200)] + [None, "", prose(900, 20) + " grumblefoot nastywort"]
    docs = _docs(spark, texts)
    out = pipeline.drop_toxic(spark, docs, tables)
    assert out.columns == docs.columns
    assert _kept(out) == [i for i in range(202) if i % 4 != 3 or i >= 200]


def test_one_of_each_group_of_copies_stays(spark, tables):
    texts = [prose(1, 200), prose(1, 200), prose(2, 50), None, "", prose(1, 200) + "!"]
    out = pipeline.drop_near_duplicates(spark, _docs(spark, texts), tables)
    assert _kept(out) == [0, 2, 3]
    repeated = pipeline.drop_near_duplicates(spark, _docs(spark, [prose(1, 9), prose(1, 9), prose(2, 9)], [5, 5, None]), tables)
    assert _kept(repeated) == [5, None]


def test_benchmark_passages_go(spark, tables):
    texts = [prose(3, 40), f"{prose(4, 9)} {prose(77, 12)} {prose(5, 9)}", " ".join(prose(77, 15).split()[:9]), None, ""]
    assert _kept(pipeline.drop_benchmark_leaks(spark, _docs(spark, texts), tables)) == [0, 2, 3, 4]


def test_secrets_are_marked(spark, tables):
    # An invented password.
    out = pipeline.redact_secrets(spark, _docs(spark, ["a password: hunter2hunter2 b", "plain", None, ""]), tables)
    assert _kept(out) == [0, 1, 2, 3]
    assert {r.doc_id: (r.text, r.n_chars) for r in out.collect()} == {0: ("a [secret] b", 12), 1: ("plain", 5), 2: (None, 0), 3: ("", 0)}


def test_mix_replaces_an_earlier_one(spark, tables):
    docs = _docs(spark, [prose(i, 10) for i in range(30)] + [None, ""])
    out = pipeline.mix_to_weights(spark, docs, tables)
    assert set(out.columns) == set(docs.columns) and {30, 31} <= set(_kept(out)) <= set(range(32))
    assert out.where("n_chars > 0").agg(F.sum(F.col("copies") * 10)).first()[0] == pytest.approx(450, abs=20)
    again = pipeline.mix_to_weights(spark, out, tables)
    assert again.columns.count("copies") == 1 and again.count() > 0


def test_no_stage_fails_without_documents(spark, tables):
    for name, stage in pipeline.STAGES:
        assert stage(spark, _docs(spark, ["x"]).limit(0), tables).count() == 0, name
