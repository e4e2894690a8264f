"""Resolve channel spellings that differ only in case, whitespace or Unicode form."""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, struct, zeroifnull

from touchtrail.operators.skew import with_totals

# Matches Unicode White_Space. Python's \s also matches four separators outside that property.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]")


def resolve_channel_aliases(hits: DataFrame, spend: DataFrame) -> DataFrame:
    """Map every channel spelling in a project's hits and spend to its canonical ``usual_channel``.

    The canonical spelling is the alias with the most hits; ties go to the smallest by code point.
    """
    hit_channels = hits.select("projectid", "channel", lit(1).alias("hits"))
    spend_channels = spend.select(
        "projectid", "channel", col("amount_cents").alias("cost_cents")
    )
    spellings = (
        hit_channels.unionByName(
            spend_channels.dropna(subset="channel"), allowMissingColumns=True
        )
        .groupBy("projectid", "channel")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in ("hits", "cost_cents")))
    )
    return with_totals(
        spellings.withColumn("folded", _normalize_spelling("channel")),
        ["projectid", "folded"],
        usual_channel=F.min(struct(-col("hits"), "channel"))["channel"],
        spellings=count("*"),
    ).select("projectid", "channel", "usual_channel", "spellings", "hits", "cost_cents")


def _normalize_spelling(column: str) -> Column:
    """Apply NFKC normalization, convert to lowercase and remove whitespace.

    Spark has no Unicode normalization, so a Python UDF does this once per distinct spelling.
    """

    @arrow_udf("string")
    def normalize(spellings: pa.Array) -> pa.Array:
        normalized = (
            unicodedata.normalize("NFKC", text).lower()
            for text in spellings.to_pylist()
        )
        return pa.array(
            [_WHITE_SPACE.sub("", text) for text in normalized], pa.string()
        )

    return normalize(column)
