"""Score texts for toxicity with gradient-boosted trees over a few dense features.

The features are how dense insults are, how often one stands close to a second-person
word, how many words are written to hide an insult (``st*pid``, ``1d10t``), and the shares of
capitals and punctuation. The insults are a short list and the word beginnings that labelled
toxic texts use far more than others, so that inflected and compound forms count too. Isotonic regression on labelled texts that the
trees have not seen turns their output into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada.llm.frames import saved

#: Insults that are known without labels.
INSULTS = frozenset(("idiot", "moron", "stupid", "scum", "loser", "trash", "worthless", "disgusting", "clown", "pathetic",
           "dumb", "imbecile", "fool", "garbage", "vermin", "filth", "creep", "jerk", "bastard"))
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine tu te toi vous votre ti usted tus".split())
FEATURES = ("insults", "learned", "any_insult", "near_you", "hidden", "odd_words", "capitals", "punctuation", "exclamations")
#: Words between an insult and a second-person word that still count as close.
REACH = 4
#: Most labelled texts that the model is fitted on.
TRAINING_ROWS = 20_000
#: Lengths of the word beginnings that are learned from labelled texts, and the most that are.
STEM_LETTERS = (4, 5, 6)
LEARNED_STEMS = 500

_WORD = re.compile(r"[^\W\d_]+")
_ODD = re.compile(r"[^\W\d_][0-9@$*!|]+[^\W\d_]")
_HIDDEN = str.maketrans("013457@$!|", "oieastasil")
_EDGES = ".,;:!?\"'()[]{}<>#%&*$|-"


def measure(text: str, stems: frozenset[str]) -> tuple[float, ...]:
    """The features of one text; all are 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return (0.0,) * len(FEATURES)
    bare = [w.strip(_EDGES) for w in words]
    known = [i for i, w in enumerate(bare) if w in INSULTS]
    learned = [i for i, w in enumerate(bare) if w[:4] in stems or w[:5] in stems or w[:6] in stems]
    hits = {*known, *learned}
    near = sum(any(w in SECOND_PERSON for w in bare[max(0, i - REACH):i + REACH + 1]) for i in hits)
    odd = [w for w in words if _ODD.search(w)] if _ODD.search(text) else []
    stars = [re.compile(re.escape(w).replace(r"\*", "[^\\W\\d_]")) for w in (x.strip(".,;:?!") for x in odd) if "*" in w]
    hidden = sum(w.strip(".,;:?").translate(_HIDDEN) in INSULTS for w in odd if "*" not in w)
    hidden += sum(any(len(i) > 3 and star.fullmatch(i) for i in INSULTS) for star in stars)
    n, letters = len(words), max(1, len(text))
    return (len(known) / n, len(learned) / n, float(bool(hits or hidden)), near / n, hidden / n, len(odd) / n,
            sum(map(str.isupper, text)) / letters, sum(map(text.count, ".,;:?#%&*$|")) / letters, text.count("!") / n)


def add_features(texts: DataFrame, stems: frozenset[str]) -> DataFrame:
    """Replace ``body`` by one double column per feature."""
    kept = [c for c in texts.columns if c != "body"]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(body.as_py(), stems) for body in batch["body"]]
            values = [pa.array([row[i] for row in rows], pa.float64()) for i in range(len(FEATURES))]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *values], names=[*kept, *FEATURES])

    schema = ", ".join([*(f"{c} {texts.schema[c].dataType.simpleString()}" for c in kept), *(f"{f} double" for f in FEATURES)])
    return texts.mapInArrow(features, schema)


def learn_stems(labelled: DataFrame) -> frozenset[str]:
    """Beginnings of words that at least a fiftieth of the toxic texts use, and 8 times as often as other texts."""
    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    words = F.filter(F.split(F.lower("body"), "[^\\p{L}]+"), lambda w: F.char_length(w) > 3)
    stems = F.flatten(F.transform(words, lambda w: F.array(*[F.substring(w, 1, n) for n in STEM_LETTERS])))
    found = (labelled.select("toxic", F.explode(F.array_distinct(stems)).alias("stem")).groupBy("stem")
             .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
             .where(F.col("t") >= max(3.0, 0.02 * totals["toxic"]))
             .withColumn("ratio", (F.col("t") / totals["toxic"]) / ((F.col("c") + 1) / (totals["clean"] + 1)))
             .where("ratio >= 8").orderBy(F.desc("ratio"), "stem").limit(LEARNED_STEMS))
    return frozenset(row["stem"] for row in found.collect())


def is_held_out(key: Column) -> Column:
    """A third of all documents, by their ids; nothing is learned from them."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def score_documents(df: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, seed: int = 3) -> DataFrame:
    """Per document whether it is held out, its score from 0 to 1, and 1 in ``predicted`` from a score of 0.7 on.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null); at most ``training_rows`` of them are used, chosen by a hash.
    Null texts count as empty; other columns of ``df`` are ignored; repeated rows are scored alike.
    With too few labels to fit and to calibrate the trees on texts of both classes, texts are
    scored by their insults alone.
    """
    texts = df.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
    chosen = (labels.where(F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id")))
              .select("doc_id", F.col("toxic").cast("double").alias("toxic"))
              .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(training_rows))
    labelled = saved(texts.join(F.broadcast(chosen), "doc_id")
                     .withColumn("fits_trees", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(4)) > 0))
    parts = labelled.select("toxic", "fits_trees").distinct().count()
    result = [F.col("doc_id"), is_held_out(F.col("doc_id")).alias("held_out"), F.col("score"),
              (F.col("score") >= 0.7).cast("int").alias("predicted")]
    if parts < 4:
        known = add_features(texts, frozenset())
        return known.withColumn("score", 1 - F.exp(-100 * (F.col("insults") + F.col("hidden")))).select(*result)

    stems = learn_stems(labelled)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    training = saved(add_features(labelled, stems))
    vectors = assembler.transform(training)
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2, seed=seed).fit(vectors.where("fits_trees"))

    def margin(scored: DataFrame) -> DataFrame:
        return scored.withColumn("margin", vector_to_array("probability")[1])

    calibrated = IsotonicRegression(labelCol="toxic", featuresCol="margin", predictionCol="score").fit(
        margin(trees.transform(vectors.where("NOT fits_trees"))).select("toxic", "margin"))
    scored = margin(trees.transform(assembler.transform(add_features(texts, stems))))
    # A share of the raw margin keeps texts apart that calibration puts on one step.
    return (calibrated.transform(scored.drop("prediction"))
            .withColumn("score", F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.99 * F.col("score") + 0.01 * F.col("margin"))))
            .select(*result))
