"""Predict a pet's species from its activity with a Gaussian naive Bayes classifier.

The model is just a count, a sum and a sum of squares per species and feature. Subtracting a device's
own contribution gives an exact leave-one-out model without refitting. A labelled device therefore
gets an out-of-sample prediction, and a mismatch suggests that its label is wrong.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightmiles.functions.clock import hour_of_day, hour_start
from nightmiles.operators.joins import lookup_join
from nightmiles.operators.local_time import aggregate_with_local_time
from nightmiles.session import materialize

# Labels are joined to devices in groups of about this many, which bounds the row size.
_LABELS_PER_GROUP = 64

# Each variance is shrunk towards a prior variance, which has the weight of this many devices.
_TYPICAL_VARIANCE = 0.05
_PRIOR_DEVICES = 5

_FEATURE_COLUMNS = (
    "pace",
    "pace_spread",
    "stamina",
    "cosine_1",
    "sine_1",
    "cosine_2",
    "sine_2",
)


def extract_features(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute per-device features: pace mean and spread, readings per active hour, and time of day.

    Local time of day is encoded as the first two daily harmonics, which distinguish one activity
    peak from two.
    """
    pace = F.log("rotations")
    aggregates = {
        "n": F.count("*"),
        "paces": F.sum(pace),
        "squares": F.sum(pace * pace),
    }
    hourly_stats = (
        aggregate_with_local_time(
            readings, devices, *(expr.alias(name) for name, expr in aggregates.items())
        )
        .groupBy("device_id", hour_start("local_ts").alias("hour"))
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )
    n_readings = F.sum("n")
    mean_pace = F.sum("paces") / n_readings
    angle = (hour_of_day("hour") + 0.5) * (2 * math.pi / 24)
    harmonics = [
        (F.sum(F.col("n") * trig_fn(order * angle)) / n_readings).alias(
            f"{name}_{order}"
        )
        for order in (1, 2)
        for name, trig_fn in (("cosine", F.cos), ("sine", F.sin))
    ]
    return hourly_stats.groupBy("device_id").agg(
        n_readings.alias("n_readings"),
        mean_pace.alias("pace"),
        F.sqrt(F.abs(F.sum("squares") / n_readings - mean_pace**2)).alias(
            "pace_spread"
        ),
        F.log(n_readings / F.count("*")).alias("stamina"),
        *harmonics,
    )


def classify(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the most likely species and its confidence for each registered device with activity.

    If no other device has a label, the predicted species is null and the confidence is 0.
    """
    labels = devices.select("device_id", "species")
    examples = materialize(
        extract_features(readings, devices).join(labels, "device_id")
    )
    feature_sums = [
        F.expr(f"struct(sum({c}) AS total, sum({c} * {c}) AS squares) AS {c}")
        for c in _FEATURE_COLUMNS
    ]
    labelled = examples.dropna(subset="species")
    class_stats = materialize(
        labelled.groupBy("species").agg(F.count("*").alias("n"), *feature_sums)
    )
    n_groups = class_stats.count() // _LABELS_PER_GROUP + 1
    groups = class_stats.groupBy(
        F.pmod(F.hash("species"), F.lit(n_groups)).alias("group")
    )
    groups = groups.agg(F.collect_list(F.struct(*class_stats.columns)).alias("kinds"))
    replicated = examples.withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
    )
    is_own_class = "int(kind.species <=> species)"
    score = F.expr(
        f"IF(kind.n > {is_own_class}, {_log_probability_sql(is_own_class)}, NULL)"
    )
    return (
        lookup_join(replicated, groups, ["group"])
        .withColumn("kind", F.explode_outer("kinds"))
        .withColumn("score", score)
        .withColumn("best", F.max("score").over(Window.partitionBy("device_id")))
        .groupBy("device_id", "species", "n_readings")
        .agg(
            F.expr(
                "max(kind.species) FILTER (WHERE score = best) AS predicted_species"
            ),
            F.expr("zeroifnull(1 / sum(exp(score - best))) AS confidence"),
        )
    )


def _log_probability_sql(is_own_class: str) -> str:
    """Build SQL for a row's log-probability under ``kind``, leaving it out if ``is_own_class`` is 1."""
    n = f"(kind.n - {is_own_class})"
    prior_sum_squares = _PRIOR_DEVICES * _TYPICAL_VARIANCE
    terms = [f"ln({n})"]
    for feature in _FEATURE_COLUMNS:
        mean = f"((kind.{feature}.total - {is_own_class} * {feature}) / {n})"
        sum_squares = f"kind.{feature}.squares - {is_own_class} * pow({feature}, 2) - {n} * pow({mean}, 2)"
        variance = f"(({sum_squares} + {prior_sum_squares}) / ({n} + {_PRIOR_DEVICES}))"
        terms.append(f"(pow({feature} - {mean}, 2) / {variance} + ln({variance})) / 2")
    return " - ".join(terms)
