"""Text corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from posada.operators.words import word_count

CLUSTER_WORD_COUNT_SQL = (
    "SELECT word, count(*) AS n FROM (SELECT unnest(string_split(line, ' ')) AS word FROM ("
    "SELECT unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) AS line FROM documents "
    "WHERE text IS NOT NULL)) GROUP BY 1")


def cluster_word_count(documents: DataFrame) -> DataFrame:
    """Occurrences of every space-separated token of the documents' text."""
    return word_count(documents, "text")
