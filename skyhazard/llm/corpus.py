"""Helpers for reading corpus tables, building document keys, and marking and filtering documents.

Operators read only a document's ``doc_id`` and ``text``, so its other columns can have any names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.llm.key_filter import join_keys
from skyhazard.llm.staging import summary
from skyhazard.sources.tables import repartition_if_small, table_path
from skyhazard.sources.workspace import materialize

DOC_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"

# Grades derived from a label's quality and toxic flags.
JUNK, FLUENT, CLEAN = 0, 1, 2


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of a table in a corpus directory."""
    return repartition_if_small(spark.read.parquet(table_path(data_dir, table_name)))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels as ``(doc_id, grade)``. Fluent text is graded clean unless it is marked toxic."""
    is_fluent = F.col("quality") > 0
    grade = (
        F.when(~is_fluent, JUNK)
        .when(is_fluent & (F.col("toxic") == 1), FLUENT)
        .when(is_fluent, CLEAN)
    )
    return read_corpus(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))


def doc_key(docs: DataFrame) -> Column:
    """Build a compact composite key that distinguishes texts even if ids are null or duplicated.

    Keys sort by id, nulls last.
    """
    doc_id = docs["doc_id"].cast("long")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )


def mark_duplicates(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to rows that have a ``doc`` key and a unique ``row`` id.

    Exactly one row per group is marked as kept: the one with the smallest key, with ties broken by ``row``.
    """
    row_key = F.struct("doc", "row")
    groups = summary(
        df, group_cols, F.min(row_key).alias("keeper"), F.count("*").alias("group_size")
    )
    canonical_key = F.coalesce("keeper", row_key)
    group_size = F.coalesce("group_size", F.lit(1))
    new_cols = {
        "keep_id": canonical_key["doc"]["doc_id"],
        "group_size": group_size,
        "kept": canonical_key == row_key,
    }
    return (
        df.join(groups.filter(F.col("group_size") > 1), list(group_cols), "left")
        .withColumns(new_cols)
        .drop("keeper")
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop documents whose key is in the ``doc`` column of the materialized table ``excluded_keys``."""
    return _join_on_doc_key(docs, excluded_keys, "left_anti")


def drop_marked_duplicates(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """Return the documents that ``mark_duplicates`` marked as kept.

    Among rows with the same id and text, an arbitrary one is retained.
    """
    flags = marked.groupBy("doc").agg(
        F.bool_and("kept").alias("all_kept"), F.bool_or("kept").alias("one_kept")
    )
    duplicate_keys = materialize(flags.filter(~F.col("all_kept")))
    same_key_duplicates = _join_on_doc_key(
        docs, duplicate_keys.filter("one_kept"), "left_semi"
    )
    return exclude_documents(docs, duplicate_keys).union(
        same_key_duplicates.dropDuplicates(["doc_id", "text"])
    )


def _join_on_doc_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return join_keys(docs, doc_key(docs), keys.select("doc"), "doc", how)
