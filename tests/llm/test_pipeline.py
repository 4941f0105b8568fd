"""The stages that compare documents, on rows whose ids are missing or repeated."""

import os

import corpus_pipeline


def passage(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


def test_one_row_of_equal_texts_stays_whatever_their_ids(spark):
    rows = [(3, "a"), (3, "a"), (None, "a"), (2, "a"), (None, "b"), (None, "b"), (7, "c"), (7, "c"), (3, "d"), (None, None), (None, "")]
    docs = spark.createDataFrame([(i, t and passage(t), "x") for i, t in rows], "doc_id long, text string, lang string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.text and r.text[0]) for r in kept.collect()), key=str)
    assert found == sorted([(2, "a"), (None, "b"), (7, "c"), (3, "d"), (None, None), (None, "")], key=str)


def test_benchmark_texts_go_without_those_that_share_their_id(spark, scratch_dir):
    spark.createDataFrame([(1, passage("q"))], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    rows = [(1, passage("q"), "w"), (1, passage("a"), "x"), (None, passage("q"), "y"), (None, passage("b"), "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string")  # a column named like the stages' own
    kept = corpus_pipeline.drop_benchmark_texts(spark, docs, scratch_dir)
    assert kept.columns == docs.columns and sorted((r.text[0], r["_row"]) for r in kept.collect()) == [("a", "x"), ("b", "z")]
