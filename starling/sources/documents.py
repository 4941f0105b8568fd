"""Document collections flattened into tables.

A document store exports one JSON object per document. Flattening keeps the
union of keys over all documents (a key absent from a document and a JSON null
both give null), drops the store's own id, and casts declared fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fields of a department document, in output order, with their types.
DEPARTMENT_FIELDS = [
    ("department_id", "bigint"),
    ("department_name", "string"),
    ("manager_id", "bigint"),
    ("budget", "decimal(15,2)"),
    ("location", "string"),
    ("cost_center", "string"),
]


def document_keys(docs: DataFrame, doc_col: str = "doc") -> list[str]:
    """The distinct top-level keys over all documents, sorted.

    Only the key names reach the Spark driver, never the documents.
    """
    keys = docs.select(F.explode(F.json_object_keys(F.col(doc_col))).alias("k")).distinct()
    return sorted(r.k for r in keys.collect())


def flatten_documents(
    docs: DataFrame,
    fields: list[tuple[str, str]] | None = None,
    doc_col: str = "doc",
    strict: bool = False,
) -> DataFrame:
    """One row per document with one column per key.

    ``fields`` gives (name, type) pairs in output order; keys found in the
    documents but not declared are appended as strings, sorted by name, so
    the result holds the union of keys. With ``strict`` a key outside
    ``fields`` is an error. An empty collection is an error.
    """
    if docs.isEmpty():
        raise ValueError("the document collection is empty")
    declared = list(fields or [])
    names = {n for n, _ in declared}
    extra = [k for k in document_keys(docs, doc_col) if k not in names and k != "_id"]
    if strict and extra:
        raise ValueError(f"documents carry undeclared keys: {extra}")
    columns = declared + [(k, "string") for k in extra]
    return select_fields(docs, columns, doc_col)


def select_fields(docs: DataFrame, fields: list[tuple[str, str]], doc_col: str = "doc") -> DataFrame:
    """One row per document with these (name, type) fields, found without looking at the documents first."""
    # Values as raw JSON text: numbers keep their exact digits until cast.
    values = F.from_json(F.col(doc_col), "map<string,string>")
    whole = {"bigint", "int"}  # stores may write a whole number as 36.0

    def field(name: str, dtype: str):
        text = F.try_element_at(values, F.lit(name))
        return (text.cast("decimal(38,6)") if dtype in whole else text).cast(dtype).alias(name)

    return docs.select(*[field(name, dtype) for name, dtype in fields])


def flatten_department_docs(docs: DataFrame) -> DataFrame:
    """The department collection as the department staging table."""
    return flatten_documents(docs, DEPARTMENT_FIELDS)


def scan_documents(source, fields: list[tuple[str, str]] | None = None, spark=None, strict: bool = False) -> DataFrame:
    """A document collection as a flat table, the store's ``_id`` dropped.

    ``source`` is either a DataFrame with one JSON document per row in a
    ``doc`` column (as a connector or a staged export provides), or a path to
    JSON-lines files, read as text so that every document keeps its own keys.
    """
    if isinstance(source, DataFrame):
        docs = source
    else:
        if spark is None:
            raise ValueError("a SparkSession is needed to read a path")
        docs = spark.read.text(source).withColumnRenamed("value", "doc")
    return flatten_documents(docs, fields, strict=strict)
