"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, source_dir), works on all that the stage before it kept, and
returns the remaining documents with all their columns; the last one returns their token pieces.
``source_dir`` holds the tables ``labels`` and ``benchmark`` besides the documents.

Every row is judged by itself: the stages that compare documents give each row a key of its own,
so rows without an id, or with one that others have too, are kept or dropped like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import decontamination, languages, near_duplicates, packing, quality
from starling.llm.jobs import GOOD_FROM, bound_batches, table
from starling.operators.rows import materialize

#: A language must be at least this likely. Texts without a letter have no language at all.
CLEAR_FROM = 0.5


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key of its own for each row, written once so that no later read changes it, and the key's name."""
    row, taken = "_row", {c.lower() for c in docs.columns}
    while row in taken:
        row = f"_{row}"
    return materialize(docs.withColumn(row, F.monotonically_increasing_id()), "keyed"), row


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled as bad."""
    labels = table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(docs.select("doc_id", "text"), labels)
    return docs.where(quality.quality_score(model, F.col("text")) >= GOOD_FROM)


def keep_clear_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    bound_batches(spark)
    trees = languages.learn_languages(docs.select("lang", "text"))
    return docs.where(languages.predict_language(trees, spark)("text")["score"] >= CLEAR_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of documents that nearly equal one another, keep one row: the smallest id's, if any has an id."""
    bound_batches(spark)
    keyed, row = with_row_keys(docs)
    groups = near_duplicates.near_duplicate_groups(keyed, doc_id=row).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row))
    kept = groups.join(keyed.select(row, "doc_id"), row).groupBy("component_id").agg(first.alias("first"))
    return keyed.join(kept.select(f"first.{row}"), row, "left_semi").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a notable part."""
    keyed, row = with_row_keys(docs)
    found = decontamination.contamination(keyed, table(spark, source_dir, "benchmark"), doc_id=row)
    return keyed.join(found.where("contaminated").select(F.col("doc_id").alias(row)), row, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    bound_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("language identification", keep_clear_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each one's result written before the next begins."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
