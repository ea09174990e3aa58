"""Lightweight heuristic quality filters, implemented as Spark SQL expressions over the full document text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.llm.batches import whole_text
from snaplens.operators.lookup import LookupTable
from snaplens.sources.scratch import as_table

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class TextLimits:
    """Minimum word count and distinct-word percentage, maximum uppercase percentage, and disallowed symbols."""

    words: int = 50
    distinct_percent: int = 65
    capital_percent: int = 5
    symbols: str = "[#$%&*|]"


def compute_quality_flags(
    docs: DataFrame, limits: TextLimits = TextLimits()
) -> DataFrame:
    """Replace `text` with the non-null flags is_short, is_repetitive, is_shouting, has_symbols and is_copy.

    `is_copy` marks rows whose text has the same SHA-256 hash as a row with a smaller doc_id. Rows sharing a doc_id are
    therefore not duplicates of each other, and rows with a null doc_id never match. Null text is treated as empty and
    flagged as short. Words are case-sensitive. All rows and other columns are preserved. The text is read once and is
    not shuffled.
    """
    passthrough_cols = [f"`{column}`" for column in docs.columns if column != "text"]
    texts = docs.select(
        "doc_id",
        F.struct(*passthrough_cols).alias("row"),
        whole_text("text").alias("text"),
    )
    word_count = F.expr("bigint(size(words))")
    distinct_word_count = F.expr("bigint(size(array_distinct(words)))")
    uppercase_count = F.expr("bigint(regexp_count(text, '[A-Z]'))")
    char_count = F.expr("bigint(length(text))")
    flags = {
        "is_short": word_count < limits.words,
        "is_repetitive": 100 * distinct_word_count
        < limits.distinct_percent * word_count,
        "is_shouting": 100 * uppercase_count > limits.capital_percent * char_count,
        "has_symbols": F.col("text").rlike(limits.symbols),
    }
    flagged = as_table(
        texts.withColumn("words", F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0))
        .withColumns({**flags, "digest": F.unhex(F.sha2("text", 256))})
        .drop("text", "words")
    )
    digest_groups = flagged.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("size")
    )
    joined = LookupTable.of(digest_groups.where("size > 1")).attach(
        flagged, ["digest"], "left", load=F.col("size")
    )
    row = F.col("row")
    for name in flags:
        row = row.withField(name, F.col(name))
    return joined.select(
        row.withField("is_copy", F.expr("(doc_id > original) IS TRUE")).alias("row")
    ).select("row.*")
