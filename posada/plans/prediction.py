"""Dietary preference prediction for clients without a stored preference.

The model is learned from clients who do have a preference. Each such
client counts once: its requests are weighted by one over its number of
requests, so a corporate account with thousands of reservations weighs as
much as any other client. For every requested food (trimmed, lower-cased,
NFC) the model estimates the share of each stored preference among those
weighted requests, shrunk toward the overall share of that preference:

    P(g | food) = (n(g, food) + alpha * prior(g)) / (n(food) + alpha)

A client's score for a preference is the sum of ``P(g | food)`` over all of
the client's requests (a food the model never saw contributes ``prior(g)``);
the prediction is the highest score, ties to the first name, and the
confidence is that score divided by the client's number of requests (the
scores of all preferences add up to it).

Only (food, preference) pairs seen in training are stored. The prior part of
every score is ``prior(g) * W`` with one weight ``W`` per client, so the best
preference is either one that matched some food or the most common one; both
kinds of candidate come from joins and grouped sums, without pairing every
client with every preference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions.hashing import key_fraction
from posada.functions.text import normalise_token


def requested_food(reservas: DataFrame) -> DataFrame:
    """``(id_cliente, comida, n)``: normalised food requests per client.

    Requests are counted per raw text first, so normalisation runs once per
    distinct (client, text) rather than once per reservation.
    """
    raw = (reservas.where(F.col("id_cliente").isNotNull() & F.col("preferencias_comida").isNotNull())
           .groupBy("id_cliente", "preferencias_comida").agg(F.count("*").alias("n")))
    return (raw.select("id_cliente", normalise_token("preferencias_comida").alias("comida"), "n")
            .where(F.col("comida").isNotNull())
            .groupBy("id_cliente", "comida").agg(F.sum("n").alias("n")))


def stored_preferences(clientes: DataFrame) -> DataFrame:
    """``(id_cliente, preferencia)``: normalised non-empty stored preferences."""
    return (clientes.select("id_cliente", normalise_token("preferencias_dieteticas").alias("preferencia"))
            .where(F.col("preferencia").isNotNull()))


class PreferenceModel:
    """Smoothed ``P(preference | food)`` estimates and the preference priors."""

    def __init__(self, pairs: DataFrame, foods: DataFrame, priors: DataFrame, majority: str | None,
                 majority_prior: float):
        self.pairs = pairs          # (comida, preferencia, q = n(g, food) / (n(food) + alpha))
        self.foods = foods          # (comida, w = alpha / (n(food) + alpha))
        self.priors = priors        # (preferencia, prior)
        self.majority = majority
        self.majority_prior = majority_prior

    @classmethod
    def fit(cls, requests: DataFrame, labels: DataFrame, alpha: float = 1.0) -> "PreferenceModel":
        counts = labels.groupBy("preferencia").agg(F.count("*").alias("c"))
        total = counts.agg(F.sum("c")).first()[0] or 0
        top = counts.orderBy(F.desc("c"), "preferencia").limit(1).first()
        priors = counts.select("preferencia", (F.col("c") / F.lit(max(total, 1))).alias("prior"))
        per_client = requests.groupBy("id_cliente").agg(F.sum("n").alias("n_client"))
        weighted = (requests.join(per_client, "id_cliente")
                    .select("id_cliente", "comida", (F.col("n") / F.col("n_client")).alias("n")))
        pairs = (weighted.join(labels, "id_cliente")
                 .groupBy("comida", "preferencia").agg(F.sum("n").alias("n")))
        food_totals = pairs.groupBy("comida").agg(F.sum("n").alias("total"))
        shares = (pairs.join(food_totals, "comida")
                  .select("comida", "preferencia", (F.col("n") / (F.col("total") + alpha)).alias("q")))
        foods = food_totals.select("comida", (F.lit(alpha) / (F.col("total") + alpha)).alias("w"))
        majority = top["preferencia"] if top else None
        return cls(shares, foods, priors, majority, (top["c"] / total) if top else 0.0)

    def predict(self, requests: DataFrame) -> DataFrame:
        """``(id_cliente, preferencia_predicha, confianza, n_reservas)`` per client with requests."""
        weights = (requests.join(self.foods, "comida", "left")
                   .groupBy("id_cliente")
                   .agg(F.sum("n").alias("n_reservas"),
                        F.sum(F.col("n") * F.coalesce(F.col("w"), F.lit(1.0))).alias("W")))
        matched = (requests.join(self.pairs, "comida")
                   .groupBy("id_cliente", "preferencia").agg(F.sum(F.col("n") * F.col("q")).alias("S")))
        scored = (matched.join(self.priors, "preferencia").join(weights.select("id_cliente", "W"), "id_cliente")
                  .select("id_cliente", "preferencia", (F.col("S") + F.col("prior") * F.col("W")).alias("score")))
        best_matched = (scored.groupBy("id_cliente")
                        .agg(F.min(F.struct((-F.col("score")).alias("neg"), F.col("preferencia"))).alias("b")))
        majority_matched = (matched.where(F.col("preferencia") == F.lit(self.majority))
                            .select("id_cliente", F.col("S").alias("S_major")))
        both = (weights.join(best_matched, "id_cliente", "left")
                .join(majority_matched, "id_cliente", "left")
                .withColumn("major_score", F.coalesce(F.col("S_major"), F.lit(0.0))
                            + F.lit(self.majority_prior) * F.col("W")))
        matched_score = -F.col("b.neg")
        take_matched = F.col("b").isNotNull() & (
            (matched_score > F.col("major_score"))
            | ((matched_score == F.col("major_score")) & (F.col("b.preferencia") < F.lit(self.majority))))
        score = F.when(take_matched, matched_score).otherwise(F.col("major_score"))
        label = F.when(take_matched, F.col("b.preferencia")).otherwise(F.lit(self.majority))
        return both.select("id_cliente", label.alias("preferencia_predicha"),
                           (score / F.col("n_reservas")).alias("confianza"), "n_reservas")


def preference_prediction(reservas: DataFrame, clientes: DataFrame) -> DataFrame:
    """Predictions for loaded clients whose stored preference is null or blank."""
    requests = requested_food(reservas)
    model = PreferenceModel.fit(requests, stored_preferences(clientes))
    missing = clientes.where(F.col("preferencias_dieteticas").isNull()
                             | (F.trim("preferencias_dieteticas") == "")).select("id_cliente")
    return model.predict(requests.join(missing, "id_cliente", "left_semi"))


def prediction_accuracy(reservas: DataFrame, clientes: DataFrame, holdout: float = 0.2,
                        seed: int = 7) -> DataFrame:
    """Held-out check: train on clients outside a key-hash sample, predict the sample.

    One row: held-out clients, the model's accuracy and the accuracy of always
    answering the training set's most common preference.
    """
    requests = requested_food(reservas)
    labels = stored_preferences(clientes)
    in_test = key_fraction(F.col("id_cliente"), seed) < F.lit(holdout)
    model = PreferenceModel.fit(requests, labels.where(~in_test))
    test = labels.where(in_test)
    predicted = model.predict(requests.join(test, "id_cliente", "left_semi")).join(test, "id_cliente")
    return predicted.agg(
        F.count("*").alias("clientes"),
        F.avg((F.col("preferencia_predicha") == F.col("preferencia")).cast("double")).alias("acierto"),
        F.avg((F.lit(model.majority) == F.col("preferencia")).cast("double")).alias("acierto_mayoritaria"))
