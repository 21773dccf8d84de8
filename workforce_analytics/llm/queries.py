"""The corpus operators applied to whole tables of a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_analytics.llm import (
    best_fit,
    byte_dedup,
    chat,
    decontaminate,
    exact_dedup,
    hard_negatives,
    language_id,
    lexical_search,
    line_dedup,
    packing,
    simhash,
    url_filter,
    word_dedup,
)

# Host, path prefix and verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The BPE vocabulary with word ends, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of all documents, each a training sequence of power-of-two length, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )


def repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that each document loses because an earlier one has the same 50 in a row, and a digest of the rest."""
    kept = word_dedup.drop_repeated_words(_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def training_rows(docs: DataFrame) -> DataFrame:
    """Labelled documents that the language dictionaries may learn from; a quarter is held out."""
    return docs.where((F.crc32(F.col("doc_id").cast("string")) % 4 != 2) & F.col("lang").isNotNull())


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out from learning."""
    docs = _table(spark, sf_dir, "documents")
    judged = language_id.identify_language(docs, language_id.fit_dictionaries(training_rows(docs)))
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    return judged.select("doc_id", held_out, "lang_pred", "score", "accepted")


def recurring_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without lines whose template recurs across documents."""
    cleaned = line_dedup.drop_recurring_lines(_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict of the crawl rules on every page's URL."""
    return url_filter.judge_urls(_table(spark, sf_dir, "pages"), URL_RULES)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes that each document loses because the same 400 in a row occur elsewhere, and a digest of the rest."""
    kept = byte_dedup.drop_repeated_bytes(_table(spark, sf_dir, "documents"))
    return kept.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("content")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("content", 256).alias("kept_sha256"),
    )


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Digests of all turns, and of the text under the loss mask, read back from the formatted conversations."""
    back = chat.read_back(chat.format_conversations(conversations))
    return back.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.char_length("graded").cast("long").alias("loss_chars"),
        F.sha2("graded", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    groups = simhash.near_duplicates(_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, copied or edited."""
    return decontaminate.benchmark_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of equal texts that each document belongs to, and the one that stays."""
    return exact_dedup.exact_duplicates(_table(spark, sf_dir, "documents"))


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth row."""
    return hard_negatives.hard_negatives(embeddings, F.col("vec_id") % 50 == 0)


def tightly_packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of all documents and their places in as few sequences as can be found, with a checksum of their ids."""
    pieces = best_fit.cut_documents(_table(spark, sf_dir, "documents"), tokenizer_file())
    digests = pieces.select("key", "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return digests.join(best_fit.place_pieces(pieces), "key").drop("key")


def documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return lexical_search.search_items(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
