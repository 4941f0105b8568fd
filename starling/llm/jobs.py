"""Corpus jobs over a folder of Parquet tables: each takes (spark, source_dir).

Folds: a model learns only from documents whose id, hashed by CRC-32 as text, does not leave
the held-out remainder; the others show how it does on texts it has not seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import alignment, decontamination, languages, licenses, near_duplicates, neighbours, packing, quality, suffix_tree, toxicity, variants, warc, wrappers

#: From this probability on, a text counts as good.
GOOD_FROM = 0.3
#: From this probability on, a text counts as toxic.
TOXIC_FROM = 0.7


#: Bytes of a batch that goes to Python. By rows alone, a batch of long texts could fill a worker's memory.
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Have the session cut batches for Python by size, not only by rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table of texts, pages or vectors, to be read in batches of a bounded size."""
    bound_batches(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def held_out(folds: int, remainder: int, key: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == remainder, F.lit(False))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that stand in benchmark passages, and which items they come from."""
    found = decontamination.contamination(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token pieces with their places in training sequences."""
    return packing.pack_documents(table(spark, source_dir, "documents"))


def text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability of each document being a good text, learned from the labelled ones."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", held_out(5, 0).alias("held_out"))
    labels = table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(docs.where("not held_out"), labels)
    scored = docs.select("doc_id", "held_out", quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence names and notices in each document."""
    return licenses.scan_licenses(table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, learned from the texts of known language."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "lang", held_out(3, 1).alias("held_out"))
    trees = languages.learn_languages(docs.where("not held_out"))
    predicted = docs.select("doc_id", "held_out", languages.predict_language(trees, spark)("text").alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the archives hold after all pages were written to them: one record for each page."""
    archives = warc.write_archives(table(spark, source_dir, "pages"), warc.archive_folder(spark))
    records = warc.read_archives(archives, payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = wrappers.extract_text(table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def vector_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one."""
    return neighbours.nearest_neighbours(table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's probability under a model of the corpus, beside that of its words alone."""
    docs = table(spark, source_dir, "documents").withColumn("held_out", held_out(7, 2))
    scored = suffix_tree.score_texts(docs, ~F.col("held_out"))
    return scored.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their runs of four words."""
    return near_duplicates.near_duplicate_groups(table(spark, source_dir, "documents"), words=4)


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in each document, and how usual these matches are in the corpus."""
    encoded = alignment.encode_texts(table(spark, source_dir, "documents"))
    pairs = alignment.count_pairs(encoded)
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = alignment.align_texts(encoded, pairs).withColumn("groups_sha256", groups).drop("groups")
    found = alignment.add_rare_pairs(aligned, pairs)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability of each document being toxic, learned from the labelled ones."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", held_out(3, 1).alias("held_out"))
    labels = table(spark, source_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity(docs.where("not held_out"), labels)
    found = docs.select("doc_id", "held_out", toxicity.find_passages(model, F.col("text")).alias("found"))
    scored = found.select("doc_id", "held_out", toxicity.toxicity_score(model, F.col("found")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus's longer words with the more usual spelling each may be a variant of.

    One in 31 of a document's words loses a character first, as if mistyped.
    """
    docs = table(spark, source_dir, "documents")
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(variants.LETTERS), 0)).alias("word"))
    runs = runs.select("doc_id", variants.small_letters(F.col("word")).alias("word"))
    runs = runs.withColumn("hash", F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), "word")))
    lost = (F.col("hash") % F.length("word")).cast("int")
    mistyped = F.concat(F.col("word").substr(F.lit(1), lost), F.col("word").substr(lost + 2, F.length("word")))
    runs = runs.select(F.when(F.col("hash") % 31 == 0, mistyped).otherwise(F.col("word")).alias("word"))
    return variants.group_variants(variants.count_words(runs))
