"""Sample documents so that sources, languages and topics reach target shares.

The corpus is summed to one token count per (source, language, topic) cell.
Iterative proportional fitting then rakes the cells: each step scales them so
that one margin meets its target, in turn, until all margins do. No cell may
grow beyond the tokens it has, so a cell's fitted count over its real count is
the probability with which its documents are sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posada.functions.hashing import key_fraction
from posada.llm.frames import let, packed_row, saved, small_side
from posada.session import run_dir

MARGINS = ("source", "lang", "topic")
#: How far the corpus' own shares are kept where no targets are given.
FLATTEN = 0.9
#: Smaller categories do not limit the size of the sample.
RARE = 0.01

#: Words that mark a topic, in the languages of the corpus; the first topic that matches counts.
TOPIC_WORDS = {
    "software": "license licence software copyright código logiciel lizenz",
    "contact": "phone email e-mail address teléfono adresse telefon",
    "listing": "table list price precio prix preis",
    "people": "people family gente familia gens famille leute familie",
}


def topic_of(text: Column) -> Column:
    """The topic whose marker words a text contains, or ``general``."""
    marks = {name: F.array(*map(F.lit, words.split())) for name, words in TOPIC_WORDS.items()}
    found = F.array_intersect(F.split(F.lower(text), "[^\\p{L}-]+"), F.array_distinct(F.concat(*marks.values())))

    def first_match(words: Column) -> Column:
        topic = F.when(F.size(words) == 0, "general")
        for name, own in marks.items():
            topic = topic.when(F.arrays_overlap(words, own), name)
        return topic

    return let(found, first_match)


def target_shares(cells: DataFrame, targets: dict[str, dict[str | None, float]], flatten: float) -> DataFrame:
    """Add ``target_<margin>``: the share of the sample's tokens that each category should have.

    ``targets`` gives weights for the categories of a margin; those it does not name get
    nothing. Without weights a category has its own share of the tokens to the power
    ``flatten``: 1 keeps the corpus as it is, 0 gives every category the same share.
    """
    everything = Window.partitionBy(F.lit(0))
    for margin in MARGINS:
        group = Window.partitionBy(margin)
        weight = F.pow(F.sum("tokens").over(group) / F.sum("tokens").over(everything), F.lit(flatten))
        if margin in targets:
            weight = F.lit(0.0)
            for category, value in targets[margin].items():
                weight = F.when(F.col(margin).eqNullSafe(F.lit(category)), float(value)).otherwise(weight)
        cells = (cells.withColumn("_weight", weight).withColumn("_cells", F.count("*").over(group))
                 .withColumn(f"target_{margin}", F.col("_weight") / F.sum(F.col("_weight") / F.col("_cells")).over(everything))
                 .drop("_weight", "_cells"))
    return cells


def reachable_share(cells: DataFrame) -> float:
    """The largest share of all tokens with which every category can have its target.

    Categories with less than ``RARE`` of the tokens do not count: they give what they have.
    """
    total = F.sum("tokens").over(Window.partitionBy(F.lit(0)))
    limits = []
    for margin in MARGINS:
        own = F.sum("tokens").over(Window.partitionBy(margin)) / total
        limits.append(F.when((own >= RARE) & (F.col(f"target_{margin}") > 0), own / F.col(f"target_{margin}")))
    return min(1.0, cells.select(F.least(*limits).alias("limit")).agg(F.min("limit")).first()[0] or 1.0)


def rake(cells: DataFrame, tokens_wanted: float, tolerance: float = 0.005, max_sweeps: int = 40) -> DataFrame:
    """Add ``fitted``: the tokens to take from each cell so that every margin meets its target share.

    ``tokens_wanted`` is the share of all tokens to keep. Sweeps stop once the largest
    change of a cell in a sweep is below ``tolerance`` of its tokens.
    """
    everything = Window.partitionBy(F.lit(0))
    cells = (cells.withColumn("wanted", tokens_wanted * F.sum("tokens").over(everything))
             .withColumn("fitted", F.col("tokens") * tokens_wanted))
    for _ in range(0, max_sweeps, 4):
        for sweep in range(4):
            if sweep == 3:
                cells = cells.withColumn("last", F.col("fitted"))
            for margin in MARGINS:
                # Null only where a category has nothing left to scale.
                scale = F.try_divide(F.col("wanted") * F.col(f"target_{margin}"), F.sum("fitted").over(Window.partitionBy(margin)))
                cells = cells.withColumn("fitted", F.least(F.col("fitted") * F.coalesce(scale, F.lit(0.0)), F.col("tokens")))
        cells = saved(cells).coalesce(1)
        change = cells.agg(F.max(F.abs(F.col("fitted") - F.col("last")) / F.col("tokens"))).first()[0]
        if change is None or change < tolerance:
            break
    return cells


def mix_documents(df: DataFrame, key: str = "doc_id", text: str = "text", tokens_wanted: float | None = None,
                  flatten: float = FLATTEN, seed: int = 17, targets: dict[str, dict[str | None, float]] | None = None,
                  with_rows: bool = True) -> DataFrame:
    """``row`` (all columns of ``df`` in a struct) with its cell, tokens, probability and whether it is sampled.

    ``with_rows=False`` leaves ``row`` out. Texts are searched for words once; what was found is saved
    with the rows in the shared folder.

    A text's tokens are its words plus an end mark, so empty and null texts count 1.
    Null sources and languages form categories of their own. The same key and seed
    always give the same draw, and repeated keys share it.

    ``target_<margin>`` is the share of the sample's tokens that the document's category
    should have, ``expected_<margin>`` the share that the probabilities give it. That is
    less where a category has too few tokens for a sample of ``tokens_wanted``. Without
    that share the sample is as large as the targets allow, and a corpus that is at its
    targets loses nothing. See :func:`target_shares` for ``targets`` and ``flatten``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    row = [packed_row(df).alias("row")] if with_rows else []
    docs = df.select(*row, F.col(key).alias("doc_id"),
                     F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"),
                     topic_of(body).alias("topic"), (F.regexp_count(body, F.lit("\\S+")) + 1).alias("n_tokens"))
    path = run_dir(df.sparkSession, "mixing")
    docs.write.parquet(path)
    docs = df.sparkSession.read.schema(docs.schema).parquet(path)
    cells = docs.groupBy(*MARGINS).agg(F.sum("n_tokens").cast("double").alias("tokens"))
    cells = saved(target_shares(saved(cells).coalesce(1), targets or {}, flatten)).coalesce(1)
    fitted = rake(cells, reachable_share(cells) if tokens_wanted is None else tokens_wanted)
    share = lambda margin: F.sum("fitted").over(Window.partitionBy(margin)) / F.sum("fitted").over(Window.partitionBy(F.lit(0)))
    shares = [column for m in MARGINS for column in (F.col(f"target_{m}"), share(m).alias(f"expected_{m}"))]
    odds = saved(fitted.select(*[F.col(m).alias(f"cell_{m}") for m in MARGINS],
                               (F.col("fitted") / F.col("tokens")).alias("probability"), *shares))
    same_cell = None
    for margin in MARGINS:
        match = F.col(margin).eqNullSafe(F.col(f"cell_{margin}"))
        same_cell = match if same_cell is None else same_cell & match
    return (docs.join(small_side(odds, 150), same_cell)
            .select(*(["row"] if with_rows else []), "doc_id", *MARGINS, "n_tokens", "probability",
                    (key_fraction(F.col("doc_id"), seed) < F.col("probability")).alias("kept"),
                    *[f"{kind}_{m}" for m in MARGINS for kind in ("target", "expected")]))


def mixing_report(df: DataFrame) -> DataFrame:
    """One row per document: its cell, tokens, probability, whether it is sampled, and its categories' shares."""
    return mix_documents(df, with_rows=False)


def sample_to_targets(df: DataFrame) -> DataFrame:
    """The sampled rows of ``df`` with all their columns."""
    return mix_documents(df).where("kept").select("row.*")
