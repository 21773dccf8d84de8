"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  All but the last return the columns of the documents
table, with texts as far as they are left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_analytics.llm import decontaminate, language_id, line_dedup, packing, queries, simhash
from workforce_analytics.sources.workspace import work_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language, or with one that is hardly ahead of another."""
    dictionaries = language_id.fit_dictionaries(queries.training_rows(docs))
    return docs.where(language_id.accepted(language_id.language(F.col("text"), dictionaries)))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that recur across documents, and documents of which nothing is left.

    Copied documents keep their long lines; the next stage removes them whole.
    """
    cleaned = line_dedup.drop_recurring_lines(docs, spare_copies=True).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents with a ``row`` number of their own, as a doc_id may be missing or repeated; written, so that it stays the same."""
    path = work_path(spark, "numbered")
    docs.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest doc_id, one without an id last.

    Rows count each for themselves, so of rows that repeat a document one stays.
    """
    rows = numbered(spark, docs)
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc_id"), "row")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    kept = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = numbered(spark, docs)
    leaks = decontaminate.benchmark_passages(rows.select(F.col("row").alias("doc_id"), "text"), benchmark)
    return rows.join(leaks.select(F.col("doc_id").alias("row")), "row", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut documents into training sequences of power-of-two length."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("lines", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written to the shared work folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
