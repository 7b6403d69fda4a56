"""Tell the language of web pages by combining what their text, markup and address say.

By Bayes' rule, log-probabilities add up: that of the text's letter triples in each
language, that of the language the markup declares, that of the address's suffix, and
a prior for the page's host. The prior comes from the host's other pages; a host with few
pages leans on its domain, and that on the whole web.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada.llm.frames import saved

LANGUAGES = ("de", "en", "es", "fr")
#: The language most pages under an address suffix use.
SUFFIXES = {"de": "de", "at": "de", "uk": "en", "us": "en", "au": "en", "ie": "en", "es": "es", "mx": "es", "ar": "es",
            "co": "es", "fr": "fr"}
#: How often the declared language and the suffix's language are right.
DECLARED_RIGHT, SUFFIX_RIGHT = 0.9, 0.8
#: Pages' worth of weight that a domain has in its hosts' priors, and all pages in a domain's.
SMOOTHING = 5.0
#: Triples beyond this number no longer add evidence, as those of one text depend on each other.
MOST_EVIDENCE = 60
BUCKETS = 1 << 14
#: Most labelled texts that letter triples are counted in.
TRAINING_ROWS = 8_000

_HIDDEN = re.compile(r"<(script|style|nav|head)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.DOTALL | re.IGNORECASE)


def triples(text: str) -> np.ndarray:
    """The bucket of every run of three bytes of the lower-case text."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, dtype=np.int64)
    code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    return (code >> np.uint32(18)).astype(np.int64)


def learn_triples(documents: DataFrame, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Log-probability of each bucket in each language, from at most ``training_rows`` texts of known language."""
    sample = (documents.where(F.col("lang").isin(*LANGUAGES) & F.col("text").isNotNull())
              .select("doc_id", "lang").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(LANGUAGES), BUCKETS), dtype=np.int64)
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                totals[LANGUAGES.index(lang.as_py())] += np.bincount(triples(text.as_py()), minlength=BUCKETS)
        lang, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(bucket), pa.array(totals[lang, bucket])],
                                         names=["lang", "bucket", "n"])

    counted = texts.mapInArrow(count, "lang bigint, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    totals = np.full((len(LANGUAGES), BUCKETS), 0.5)
    for row in counted.collect():  # at most one row per language and bucket
        totals[row["lang"], row["bucket"]] += row["n"]
    return np.log(totals / totals.sum(axis=1, keepdims=True))


def text_evidence(pages: DataFrame, model: np.ndarray) -> DataFrame:
    """Replace ``html`` by ``evidence``: the log-likelihood of the visible text in each language."""
    model = model.astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for html in batch["html"]:
                found = triples(_HIDDEN.sub(" ", html.as_py()))
                rows.append((model[:, found].mean(axis=1) * min(len(found), MOST_EVIDENCE)).astype(float)
                            if len(found) else np.zeros(len(LANGUAGES)))
            names = [n for n in batch.schema.names if n != "html"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(rows, pa.list_(pa.float64()))],
                                             names=[*names, "evidence"])

    return pages.mapInArrow(score, "page_id bigint, host string, domain string, suffix string, declared string, "
                                   "evidence array<double>")


def vote(said: Column, right: float) -> list[Column]:
    """Log-likelihood of a source naming ``said``, for each language; 0 if it names none of them."""
    wrong = (1 - right) / (len(LANGUAGES) - 1)
    known = F.coalesce(said.isin(*LANGUAGES), F.lit(False))
    return [F.when(known, F.when(said == lang, float(np.log(right))).otherwise(float(np.log(wrong)))).otherwise(0.0)
            for lang in LANGUAGES]


def normalised(logs: list[Column]) -> Column:
    """An array of probabilities from log-weights."""
    top = F.greatest(*logs)
    weights = F.array(*[F.exp(x - top) for x in logs])
    total = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
    return F.transform(weights, lambda w: w / total)


def identify_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """Per page its language, the probability of that, what the markup declares and the page's host.

    Null addresses form one host, null pages have no text; other columns are ignored; repeated rows
    count as pages of their own. A page's own evidence does not count towards its host's prior. Equal
    probabilities go to the language that comes first in the alphabet.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1), F.lit("")))
    suffix = F.create_map(*[F.lit(x) for pair in SUFFIXES.items() for x in pair])
    seen = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.get(F.array(suffix[F.regexp_extract(host, r"([^.]+)$", 1)]), F.lit(0)).alias("suffix"),
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]{2})", 1)).alias("declared"),
        F.coalesce("html", F.lit("")).alias("html"))
    scored = saved(text_evidence(seen, learn_triples(documents)))
    declared, by_suffix = vote(F.col("declared"), DECLARED_RIGHT), vote(F.col("suffix"), SUFFIX_RIGHT)
    own = scored.withColumn("own", F.array(*[F.col("evidence")[i] + declared[i] + by_suffix[i] for i in range(len(LANGUAGES))]))
    own = own.withColumn("share", normalised([F.col("own")[i] for i in range(len(LANGUAGES))]))

    sums = [F.sum(F.col("share")[i]).alias(f"n{i}") for i in range(len(LANGUAGES))]
    hosts = own.groupBy("domain", "host").agg(*sums)
    domains = hosts.groupBy("domain").agg(*[F.sum(f"n{i}").alias(f"d{i}") for i in range(len(LANGUAGES))])
    overall = domains.agg(*[F.sum(f"d{i}").alias(f"a{i}") for i in range(len(LANGUAGES))])
    counts = hosts.join(domains, "domain").join(F.broadcast(overall))

    def others(letter: str) -> list[Column]:
        # Sums of shares without the page's own; rounding may leave them just below zero.
        return [F.greatest(F.col(f"{letter}{i}") - F.col("share")[i], F.lit(0.0)) for i in range(len(LANGUAGES))]

    def smoothed(counts: list[Column], priors: list[Column], weight: float) -> list[Column]:
        return [(c + weight * p) / (sum(counts) + weight) for c, p in zip(counts, priors)]

    priors = [F.lit(1 / len(LANGUAGES))] * len(LANGUAGES)
    fused = own.join(counts, ["domain", "host"])
    for letter, weight in (("a", float(len(LANGUAGES))), ("d", SMOOTHING), ("n", SMOOTHING)):
        fused = fused.withColumn("prior", F.array(*smoothed(others(letter), priors, weight)))
        priors = [F.col("prior")[i] for i in range(len(LANGUAGES))]
    fused = fused.withColumn("posterior", normalised([F.col("own")[i] + F.log(priors[i]) for i in range(len(LANGUAGES))]))
    best = F.array_max("posterior")
    return fused.select("page_id", F.get(F.array(*map(F.lit, LANGUAGES)), (F.array_position("posterior", best) - 1).cast("int")).alias("lang"),
                        best.alias("probability"), F.nullif("declared", F.lit("")).alias("declared"), "host")
