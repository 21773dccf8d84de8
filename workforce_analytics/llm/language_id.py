"""Language identification by compression.

Each language has a dictionary: raw text of that language.  A text is compressed once with every
dictionary, and the language whose dictionary gives the fewest bytes wins.  The score is the share
of bytes it saves over the runner-up; a text with a narrow margin can be rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NO_LETTERS = re.compile(r"[\W\d_]+")
UNDETERMINED = "und"


def letters(text: str) -> bytes:
    """Words of a text in lower case, or nothing if it has no letter; digits and symbols say nothing about its language."""
    words = NO_LETTERS.sub(" ", text.lower()).strip()
    return words.encode() if any(map(str.isalpha, words)) else b""  # fractions and the like count as word characters, too


def fit_dictionaries(labelled: DataFrame, excerpts: int = 200, excerpt_chars: int = 300) -> dict[str, bytes]:
    """Dictionary of each language from ``labelled`` (``text``, ``lang``), the most frequent language first.

    Fits on a bounded sample: of every language ``excerpts`` different texts, chosen by hash, with
    ``excerpt_chars`` characters from a place that the hash also sets.  Rows with a null in either
    column are left out.
    """
    chance = F.xxhash64("text")
    start = F.pmod(chance, F.greatest(F.length("text") - excerpt_chars, F.lit(1))) + 1
    sample = (
        labelled.where("text IS NOT NULL AND lang IS NOT NULL")
        .select("lang", chance.alias("chance"), F.substring("text", start, F.lit(excerpt_chars)).alias("excerpt"))
        .groupBy("lang", "chance")
        .agg(F.min("excerpt").alias("excerpt"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("chance")))
        .where(F.col("place") <= excerpts)
    )
    frequent = labelled.where("text IS NOT NULL AND lang IS NOT NULL").groupBy("lang").count().collect()
    texts: dict[str, list[bytes]] = {r["lang"]: [] for r in sorted(frequent, key=lambda r: (-r["count"], r["lang"]))}
    for row in sample.orderBy("lang", "place").select("lang", "excerpt").collect():
        texts[row["lang"]].append(letters(row["excerpt"]))
    return {lang: b" ".join(parts) for lang, parts in texts.items()}


class Compressors:
    """Compressed size of a text under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], block: int):
        self.block = block
        self.by_lang = {}
        for lang, content in dictionaries.items():
            # Short matches tell languages apart.
            settings = zstandard.ZstdCompressionParameters.from_level(
                3, source_size=block, dict_size=len(content), min_match=4, strategy=zstandard.STRATEGY_GREEDY, write_content_size=False
            )
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            self.by_lang[lang] = zstandard.ZstdCompressor(compression_params=settings, dict_data=known)

    def classify(self, text: str | None) -> tuple[str, float]:
        raw = letters(text or "")
        if not raw or not self.by_lang:
            return UNDETERMINED, 0.0
        # In blocks, so that a long text is measured against the dictionary and not against itself.
        blocks = [raw[i : i + self.block] for i in range(0, len(raw), self.block)]
        sizes = sorted(((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in self.by_lang.items()), key=lambda s: s[0])
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def language(text: Column, dictionaries: dict[str, bytes], block: int = 2048) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column; see :func:`identify_language`."""

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = Compressors(dictionaries, block)
        for texts in batches:
            found = [model.classify(t.as_py()) for t in texts]
            columns = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predict(text.cast("string"))


def accepted(found: Column, min_score: float = 0.005) -> Column:
    """Whether a result of :func:`language` is clear enough."""
    return (found["lang_pred"] != UNDETERMINED) & (found["score"] >= min_score)


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Predict the language of every whole ``text``.

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1: bytes saved over the second-best language)
    and ``accepted`` (the score is not too narrow).

    A text that is null or has no letter is ``und`` with score 0 and is not accepted; equal sizes
    go to the language with more labelled texts, with score 0; other columns, such as a given
    language, are ignored; repeated rows are judged each; an empty table gives no rows.
    """
    found = docs.select("doc_id", language(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "found.*", accepted(F.col("found")).alias("accepted"))
