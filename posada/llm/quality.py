"""Quality rules for documents, applied as a cascade that stops at the first failure.

``measure_texts`` counts words, symbols, repeated lines and repeated passages.
``order_rules`` times every rule on a sample, counts what it rejects there, and
puts the rules that reject most per second first; ``first_failure`` is the
resulting ``CASE WHEN``, which leaves later rules unevaluated for a rejected
text. The order changes the running time, never which documents pass.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada.llm.frames import let, packed_row, saved

#: Words are separated by space, tab, line feed, vertical tab, form feed and carriage return.
SEPARATORS = " \t\n\x0b\x0c\r"
WINDOW = 5
#: Rows of the sample on which rules are timed.
SAMPLE_ROWS = 2_000


def words_of(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SEPARATORS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))


def window_hashes(words: Column) -> Column:
    """A hash for each run of five words, in order; empty for shorter texts."""
    return let(words, lambda w: F.when(
        F.size(w) >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                    lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])))
        .otherwise(F.array().cast("array<bigint>")))


def repeated_words(hashes: Column) -> Column:
    """How many words lie in a window that occurs twice or more.

    Hash and position share one number, so that sorting it brings equal windows
    together; neighbours are then compared by their whole hashes.
    """
    def covered(h: Column) -> Column:
        span = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(h).cast("double")))).cast("bigint")

        def repeats(keys: Column, span: Column) -> Column:
            at = lambda i: F.get(h, F.get(keys, i).bitwiseAND(span - 1).cast("int"))
            same = lambda i, j: F.coalesce(at(i) == at(j), F.lit(False))
            found = F.filter(F.sequence(F.lit(0), F.size(h) - 1), lambda i: same(i, i - 1) | same(i, i + 1))
            return F.array_sort(F.transform(found, lambda i: F.get(keys, i).bitwiseAND(span - 1).cast("int")))

        keys = let(span, lambda m: F.array_sort(F.transform(
            h, lambda x, i: x.bitwiseAND(-m).bitwiseOR(i.cast("bigint")))))
        starts = let(F.struct(keys.alias("keys"), span.alias("span")), lambda s: repeats(s["keys"], s["span"]))
        return let(starts, lambda p: F.aggregate(
            F.sequence(F.lit(0), F.size(p) - 1), F.lit(0).cast("bigint"),
            lambda total, i: total + F.coalesce(F.least(F.get(p, i + 1) - F.get(p, i), F.lit(WINDOW)),
                                                F.lit(WINDOW)).cast("bigint")))

    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")) \
        .otherwise(let(hashes, covered))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the same text."""
    return let(F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SEPARATORS)) != ""),
               lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint")


def count_characters(text: Column, kind: str) -> Column:
    """How many characters match ``kind``, as the length that the text loses without them."""
    return (F.char_length(text) - F.char_length(F.regexp_replace(text, f"{kind}+", ""))).cast("bigint")


def count_symbols(text: Column) -> Column:
    return count_characters(text, "[#*$%&|<>]")


def measure_texts(df: DataFrame, text: str) -> DataFrame:
    """``row`` (all columns of ``df`` in a struct), ``body`` (the text, null as empty) and the five counts."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = df.select(packed_row(df).alias("row"), body.alias("body"), words_of(body).alias("words"))
    hashed = words.select("row", "body", F.size("words").cast("bigint").alias("n_words"),
                          F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
                          window_hashes(F.col("words")).alias("windows"))
    return hashed.select("row", "body", "n_words", "word_chars", count_symbols(F.col("body")).alias("n_symbols"),
                         duplicate_lines(F.col("body")).alias("n_dup_lines"),
                         repeated_words(F.col("windows")).alias("n_repeat_words"))


def fails_base(n_words: Column, n_repeat_words: Column) -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated passages."""
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def default_rules(text: Column, n_words: Column, n_symbols: Column, n_dup_lines: Column) -> dict[str, Column]:
    """Rules that are true for a text to reject; each stands alone, so they can run in any order.

    The counts are columns that are measured already, or expressions that a rule evaluates when its turn comes.
    """
    length = F.char_length(text)
    without = lambda char: F.char_length(F.replace(text, F.lit(char), F.lit("")))
    return {
        "symbols": n_symbols > 0.1 * n_words,
        "shouting": count_characters(text, "\\p{Lu}") > 0.5 * count_characters(text, "\\p{L}"),
        "exclamations": length - without("!") > 0.2 * n_words,
        "few_letters": count_characters(text, "\\p{L}") < 0.5 * F.greatest(length, F.lit(1)),
        "long_words": length > 40 * F.greatest(n_words, F.lit(1)),
        "repeated_lines": n_dup_lines > 0.3 * (length - without("\n") + 1),
    }


def base_rules(text: Column) -> dict[str, Column]:
    """The two base limits as rules of a cascade."""
    return {
        "too_short": F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")) < 10,
        "repeated_passages": let(words_of(text), lambda words: 100 * let(window_hashes(words), repeated_words) > 20 * F.size(words)),
    }


def sample_texts(df: DataFrame, text: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """About ``rows`` random rows of ``df``, in one partition so that timings on them compare."""
    share = min(1.0, rows / max(df.count(), 1))
    return saved(df.select(F.col(text)).sample(share, seed=5)).coalesce(1)


def order_rules(sample: DataFrame, rules: Mapping[str, Column]) -> list[str]:
    """Rule names, the most rejections per second first, as measured on ``sample``, which has the columns they read.

    Rules that reject nothing come last, the cheapest first.
    """
    def timed(rule: Column) -> tuple[int, float]:
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        return rejected, time.perf_counter() - start

    timed(F.char_length("body") < 0)
    fixed = timed(F.char_length("body") < 0)[1]
    measured = {name: timed(rule) for name, rule in rules.items()}
    cost = {name: max(seconds - fixed, 1e-3) for name, (_, seconds) in measured.items()}
    return sorted(rules, key=lambda name: (-measured[name][0] / cost[name], cost[name], name))


def first_failure(rules: Mapping[str, Column], order: list[str]) -> Column:
    """The name of the first rule in ``order`` that rejects the text; null if none does."""
    cascade = F.when(F.coalesce(rules[order[0]], F.lit(False)), F.lit(order[0]))
    for name in order[1:]:
        cascade = cascade.when(F.coalesce(rules[name], F.lit(False)), F.lit(name))
    return cascade


def judge_documents(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its counts, whether it fails the base limits, and whether it is kept.

    A null text counts as empty and is rejected for having no words. Other columns
    are ignored, repeated rows are judged one by one.
    """
    rules = default_rules(*map(F.col, ("body", "n_words", "n_symbols", "n_dup_lines")))
    sample = saved(measure_texts(sample_texts(df, text), text).drop("row"))
    verdict = first_failure(rules, order_rules(sample, rules))
    failed = fails_base(F.col("n_words"), F.col("n_repeat_words"))
    return (measure_texts(df, text)
            .select(F.col("row")[key].alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", failed.alias("base_failed"), (~failed & verdict.isNull()).alias("kept")))


def keep_good_documents(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` that pass every rule, with all their columns."""
    body = F.col("body")
    counts = F.regexp_count(body, F.lit("[^\\x20\\x09-\\x0D]+")), count_symbols(body), duplicate_lines(body)
    rules = {**default_rules(body, *counts), **base_rules(body)}
    sample = sample_texts(df, text).select(F.coalesce(F.col(text), F.lit("")).alias("body"))
    verdict = first_failure(rules, order_rules(sample, rules))
    return (df.select(packed_row(df).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("body"))
            .where(verdict.isNull()).select("row.*"))
