"""Stages of the corpus pipeline on small made-up tables."""

import corpus_pipeline


def test_one_row_stays_of_each_group_also_without_ids(spark, tmp_path):
    rows = [(None, "a text that only one row without an id has"), (None, "one two three four five six"),
            (None, "one two three four five six"), (3, "this row is stored three times over"),
            (3, "this row is stored three times over"), (3, "this row is stored three times over"),
            (5, "seven eight nine ten eleven twelve"), (None, "seven eight nine ten eleven twelve"),
            (3, "another text under an id that is taken"), (None, None), (None, None), (7, " ")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    kept = [tuple(r) for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()]
    expected = [rows[i] for i in (0, 1, 3, 6, 8, 9, 10, 11)]
    assert sorted(kept, key=str) == sorted(expected, key=str)


def test_extra_columns_may_have_any_name(spark, tmp_path):
    rows = [(1, "one two three four five six", "a", 0), (2, "one two three four five six", "b", 1), (3, "other words", "c", 2)]
    spark.createDataFrame(rows, "doc_id long, text string, place string, kept int").write.parquet(str(tmp_path / "docs"))
    kept = corpus_pipeline.near_duplicates(spark, spark.read.parquet(str(tmp_path / "docs")), str(tmp_path))
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]
