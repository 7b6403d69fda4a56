"""Word counting as the cluster smoke job does it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def word_count(texts: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences of every token cut at single spaces, within lines cut at CR, LF or CRLF.

    Tokens are kept exactly as cut: case, punctuation and the empty token made
    by consecutive, leading or trailing spaces or an empty line all count.
    The split and explode run inside each task and the counts are combined
    map-side before the shuffle.
    """
    lines = texts.select(F.explode(F.split(F.col(column), "\r\n|\r|\n", -1)).alias("line"))
    words = lines.select(F.explode(F.split(F.col("line"), " ", -1)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))
