"""Every stage of the corpus pipeline on odd rows made up for the tests; the credentials are invented."""

from __future__ import annotations

import pytest

import corpus_pipeline

PASSAGE = " ".join(f"question{i}" for i in range(20))
GOOD = " ".join(f"good{i % 90} words{i % 70}" for i in range(300))
# Columns beyond those of documents, named like what the stages compute.
EXTRA = ("score", "predicted", "quality", "n_words", "hit_runs", "spans", "component_id", "kept", "a", "labelled_id", "item_id")
ROWS = [
    (1, GOOD),
    (2, GOOD),
    (2, GOOD),
    (3, f"{PASSAGE} more"),
    (4, f"{GOOD} password = Zk8vQp2xW91"),
    (5, None),
    (6, ""),
    (None, "no id at all"),
    (7, "x" * 200_000),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    labels = [(1, 1, 0), (4, 1, None), (3, 0, 0), (7, 0, 0), (None, 1, 0), (5, None, None), (1, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [("q", PASSAGE), ("q", PASSAGE), (None, "lost"), ("empty", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)
    rows = [(i, t, None, "web", len(t or ""), *[f"own {c}" for c in EXTRA]) for i, t in ROWS]
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_leaves_other_columns_alone(spark, docs, folder, name, stage):
    left = stage(spark, docs, folder)
    assert left.columns == docs.columns
    rows = left.collect()
    assert rows and all(r[c] == f"own {c}" for r in rows for c in EXTRA)
    ids = [r.doc_id for r in rows]
    if name == "quality":
        assert {1, 2} <= set(ids) and 7 not in ids
    if name == "near_duplicates":
        assert 1 in ids and not {2, 4} & set(ids) and {3, 5, 6, 7, None} <= set(ids)
    if name == "benchmark":
        assert 3 not in ids and len(ids) == len(ROWS) - 1
    if name == "secrets":
        assert len(ids) == len(ROWS)
        assert next(r.text for r in rows if r.doc_id == 4) == f"{GOOD} [SECRET]"


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_an_empty_table(spark, docs, folder, name, stage):
    assert stage(spark, docs.where("false"), folder).count() == 0


def test_packing_places_every_row(spark, docs, folder):
    pieces = corpus_pipeline.pack(spark, docs, folder).collect()
    assert sum(r.start == 0 for r in pieces) == len(ROWS)
