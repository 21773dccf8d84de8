"""Repeated lines across documents, found as log templates.

Lines are sorted into a tree of fixed depth: the first level is a line's number of tokens, the next
ones its leading tokens, with tokens that hold a digit as a wildcard.  A line's template is its leaf with the
line's most common tokens and their places, common meaning how many lines of the leaf have the token there;
the others are variable fields.  As tokens are only compared with those of their own line, a template
is the same in a small corpus and in a large one.  Lines whose template recurs
over many documents, such as licences, menus and bylines, stay only in the first of them.

A frequent template can make field values look common in a rarer one of the same leaf.  So lines with
a recurring template are set aside, and the rest of their leaf is counted anew until nothing more recurs.

Long lines hardly ever agree by chance, so two documents with the same one are enough.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce_analytics.sources.workspace import ensure_checkpoint_dir, work_path

WILDCARD = "<*>"

# A line is long from so many words on, or so many characters where a script has no spaces.
LONG_WORDS, LONG_CHARS = 8, 64


def _masked(text: Column) -> Column:
    return F.when(F.regexp_like(text, F.lit(r"\d")), F.regexp_replace(text, r"(?<![^ ])[^ \d]*+\d[^ ]*+", WILDCARD)).otherwise(text)


def _words() -> Column:
    """Words of a line in their places; a line that holds nothing but digits is a single word."""
    masked = _masked(F.col("content"))
    no_words = F.trim(F.replace(masked, F.lit(WILDCARD), F.lit(""))) == ""
    return F.when(no_words, F.array("content")).otherwise(F.split(masked, " "))


def _text_hash() -> Column:
    """Tells rows apart that share a doc_id."""
    return F.xxhash64("text").alias("row")


def _lines() -> Column:
    return F.split(F.coalesce(F.col("text"), F.lit("")), "\n")


def _tidied_lines() -> Column:
    """Lines with single spaces between their words; most texts have them already and need no search."""
    text = F.col("text")
    uneven = reduce(Column.__or__, (F.contains(text, F.lit(space)) for space in ("  ", "\t", "\r", "\f")))
    even = F.when(uneven, F.regexp_replace(text, r"[ \t\r\f]{2,}|[\t\r\f]", " ")).otherwise(text)
    return F.transform(F.split(even, "\n"), lambda line: F.trim(line))


def _recurring(tokens: DataFrame, min_documents: int, min_constant: float) -> DataFrame:
    """Lines whose template at least ``min_documents`` documents have, with the first of these as ``first_id``."""
    common = tokens.groupBy("leaf", "place", "token").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
    needed = F.ceil(F.col("fixed") * min_constant).cast("int")
    least = F.get(F.sort_array("common.n", asc=False), needed - 1)
    constant = F.array_sort(F.transform(F.filter("common", lambda c: c["n"] >= F.col("least")), lambda c: c["part"]))
    templates = (
        tokens.join(common, ["leaf", "place", "token"])
        .groupBy("leaf", "doc_id", "row", "line", "fixed")
        .agg(F.collect_list(F.struct("n", F.xxhash64("place", "token").alias("part"))).alias("common"))
        .withColumn("common", F.when(F.size("common") > F.col("fixed"), F.array_distinct("common")).otherwise(F.col("common")))  # repeated rows
        .where(F.size("common") >= needed)
        .withColumn("least", least)
        .withColumn("constant", constant)
        .select("leaf", F.xxhash64(F.lit(1), "constant").alias("t1"), F.xxhash64(F.lit(2), "constant").alias("t2"), "doc_id", "row", "line")
        .checkpoint()
    )
    holders = templates.groupBy("leaf", "t1", "t2", "doc_id").agg(F.lit(1).alias("one"))
    recurring = holders.groupBy("leaf", "t1", "t2").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_id"))
    recurring = recurring.where(F.col("documents") >= min_documents)
    return templates.join(recurring, ["leaf", "t1", "t2"]).select("leaf", "doc_id", "row", "line", "first_id")


def _tidy_lines(docs: DataFrame) -> DataFrame:
    """Lines with text: ``doc_id``, ``row``, ``line``, ``content`` and its number of ``tokens``."""
    return (
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", _text_hash(), F.posexplode(_tidied_lines()).alias("line", "content"))
        .where("content <> ''")
        .withColumn("tokens", F.length("content") - F.length(F.replace("content", F.lit(" "), F.lit(""))) + 1)
    )


def _with_leaf(lines: DataFrame, depth: int) -> DataFrame:
    return lines.withColumn("leaf", F.xxhash64("tokens", _masked(F.substring_index("content", " ", depth))))


def _written(frame: DataFrame) -> DataFrame:
    """``frame`` as a table in the shared work folder; Spark knows its size and broadcasts it in joins only while it is small."""
    path = work_path(frame.sparkSession, "lines")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def line_keys(docs: DataFrame, depth: int = 3) -> DataFrame:
    """What the counts over all lines need: place, leaf, size, and of long lines two hashes; written to the shared work folder."""
    long = (F.length("content") >= LONG_CHARS) | (F.col("tokens") >= LONG_WORDS)
    keys = _with_leaf(_tidy_lines(docs), depth).select(
        "doc_id",
        "row",
        "line",
        "leaf",
        F.length("content").alias("chars"),
        F.when(long, F.xxhash64("content")).alias("h1"),
        F.when(long, F.xxhash64(F.lit(2), "content")).alias("h2"),
    )
    return _written(keys)


def repeated_long_lines(docs: DataFrame, keys: DataFrame, spare_copies: bool = False) -> DataFrame:
    """Long lines that a document with a smaller ``doc_id`` also has: ``doc_id``, ``row``, ``line``.  ``keys`` are the :func:`line_keys`.

    With ``spare_copies``, without those of documents that have half of their text or more from a single other one.
    """
    long = keys.where("h1 IS NOT NULL").select("doc_id", "row", "line", "chars", "h1", "h2")
    shared = long.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    repeated = long.join(shared, ["h1", "h2"]).where("doc_id <> first_id").select("doc_id", "row", "line", "first_id", "chars")
    if spare_copies:
        repeated = repeated.checkpoint()
        sizes = docs.groupBy("doc_id").agg(F.sum(F.length("text")).alias("size"))
        common = repeated.groupBy("doc_id", "first_id").agg(F.sum("chars").alias("common"))
        copies = common.join(sizes, "doc_id").where("common * 2 >= size").select("doc_id")
        repeated = repeated.join(copies, "doc_id", "left_anti")
    return repeated.select("doc_id", "row", "line")


def recurring_lines(docs: DataFrame, keys: DataFrame, min_documents: int = 5, depth: int = 3, min_constant: float = 0.7) -> DataFrame:
    """Lines to drop for their template: ``doc_id``, ``row``, ``line`` (position from 0).  ``keys`` are the :func:`line_keys`.

    See :func:`drop_recurring_lines`.  Work on tokens is left to lines whose leaf holds at least
    ``min_documents`` lines; every count is taken over all documents.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = _with_leaf(_tidy_lines(docs), depth)
    full = keys.groupBy("leaf").agg(F.count("*").alias("lines")).where(F.col("lines") >= min_documents).select("leaf")
    full = _written(full)
    words = lines.join(full, "leaf").withColumn("words", _words())
    fixed = F.size(F.array_remove("words", WILDCARD)).alias("fixed")
    tokens = words.select("leaf", "doc_id", "row", "line", fixed, F.posexplode("words").alias("place", "token"))
    tokens = tokens.where(F.col("token") != WILDCARD).withColumn("token", F.xxhash64("token")).checkpoint()
    dropped = []
    while True:
        recurring = _recurring(tokens, min_documents, min_constant).checkpoint()
        dropped.append(recurring.where("doc_id <> first_id").select("doc_id", "row", "line"))
        if recurring.isEmpty():
            return reduce(DataFrame.union, dropped)
        changed = recurring.select("leaf").distinct()
        tokens = tokens.join(changed, "leaf", "left_semi").join(recurring, ["leaf", "doc_id", "row", "line"], "left_anti").checkpoint()


def drop_recurring_lines(
    docs: DataFrame, min_documents: int = 5, depth: int = 3, min_constant: float = 0.7, spare_copies: bool = False
) -> DataFrame:
    """Remove from each ``text`` of ``docs`` the lines that recur across documents.

    A long line recurs if two documents have it, a template if at least ``min_documents`` do; the one with the smallest
    ``doc_id`` keeps its lines, so nothing vanishes from the corpus.  ``depth`` is the number of
    leading tokens in the tree; of a line's tokens without a digit the most common ones, at least the share
    ``min_constant``, must agree.  A line in which every token holds a digit recurs only unchanged.

    ``spare_copies`` is for callers that remove copied documents afterwards: it leaves long lines
    in documents that are largely a copy of one other, so that the copy can still be recognised.

    Returns all columns of ``docs`` with the new text, and with ``n_lines`` and ``n_removed``.

    Blank lines always stay; a null text stays null; rows without a doc_id stay as they are; rows that
    share a doc_id are one document: each loses lines of its own text, none for the others' sake; an empty table gives no rows.
    """
    keys = line_keys(docs, depth)
    dropped = recurring_lines(docs, keys, min_documents, depth, min_constant).union(repeated_long_lines(docs, keys, spare_copies))
    dropped = _written(dropped.groupBy("doc_id", F.col("row").alias("_row")).agg(F.array_sort(F.collect_set("line")).alias("_dropped")))
    lines, at = F.col("_lines"), F.col("_dropped")
    # The runs of lines between dropped ones.
    stops = F.concat(at, F.array(F.size(lines)))
    runs = F.transform(
        stops, lambda stop, i: F.slice(lines, F.when(i == 0, 1).otherwise(F.get(stops, i - 1) + 2), stop - F.when(i == 0, 0).otherwise(F.get(stops, i - 1) + 1))
    )
    text = F.when(at.isNull(), F.col("text")).otherwise(F.array_join(F.flatten(runs), "\n"))
    columns = [text.alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_removed")]
    counts = [F.size(lines).cast("long").alias("n_lines"), F.coalesce(F.size(at), F.lit(0)).cast("long").alias("n_removed")]
    return docs.withColumn("_row", _text_hash()).join(dropped, ["doc_id", "_row"], "left").withColumn("_lines", _lines()).select(*columns, *counts)
