"""The corpus pipeline on a small made-up table whose columns have the names that its stages use."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "kept string, fit_score int, removed_lines string, _gone int, _id int, doc string, gone string")
EXTRA = ("mine", 7, "none", 1, 2, "d", "g")


def test_stages_keep_every_column_and_clean_documents(spark, tmp_path):
    rng = random.Random(6)
    words = [f"word{i}" for i in range(500)]
    text = lambda: "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(6))
    clean = {i: text() for i in range(60)}
    copied = {100: clean[3], 101: clean[4].replace(clean[4].split()[-1], "other")}
    odd = {200: None, 201: "", 202: "too short"}
    docs = [(i, t, "en", f"s{i % 3}", len(t or ""), *EXTRA) for i, t in (clean | copied | odd).items()]
    table = spark.createDataFrame(docs, SCHEMA)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")

    left = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == table.columns
    rows = left.collect()
    assert {r.doc_id: r.text for r in rows} == clean
    assert all(tuple(r)[5:] == EXTRA for r in rows)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == sorted(clean)

    nothing = table.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, str(tmp_path)).count() == 0
