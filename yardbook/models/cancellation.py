"""Predict the probability that a customer cancels a program in the following month."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.functions.dates import trunc_to_month
from yardbook.functions.events import is_recall
from yardbook.operators.joins import lookup_join
from yardbook.reports.programs import PROGRAM_KEY, normalize_programs
from yardbook.session import materialize
from yardbook.sources.feeds import PERIOD_COLUMN

# Pseudo-count for smoothing each category's cancellation rate toward the overall rate.
_PRIOR_EXAMPLES = 200


def predict_cancellation_risk(
    growth: DataFrame, orders: DataFrame, score_from: date
) -> DataFrame:
    """Score programs active from ``score_from`` onward with a model trained on earlier months.

    The model is a logistic regression on a program's value, age and category and on the account's
    recalls in the month. ``cancelled`` is the actual outcome in the following month, if known.
    """
    examples = materialize(_build_examples(growth, orders))
    examples = examples.withColumn("label", F.col("cancelled").cast("double"))
    training_set = examples.filter(F.col("month") < score_from).dropna(subset="label")
    scoring_set = examples.filter(F.col("month") >= score_from)

    base_rate = training_set.agg(F.avg("label")).first()[0] or 0.0
    if 0 < base_rate < 1:
        predictions = _fit_and_score(training_set, scoring_set, base_rate)
    else:
        predictions = scoring_set.withColumn("risk", F.lit(base_rate))
    return predictions.select(*PROGRAM_KEY, "month", "cancelled", "risk")


def _fit_and_score(
    training_set: DataFrame, scoring_set: DataFrame, base_rate: float
) -> DataFrame:
    smoothed_rate = (F.sum("label") + base_rate * _PRIOR_EXAMPLES) / (
        F.count("*") + _PRIOR_EXAMPLES
    )
    category_rates = materialize(
        training_set.groupBy("category").agg(smoothed_rate.alias("category_rate"))
    )

    def with_features(examples: DataFrame) -> DataFrame:
        target_encoded = examples.join(category_rates, "category", "left").fillna(
            {"category_rate": base_rate}
        )
        return target_encoded.withColumn("features", _build_feature_vector())

    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(with_features(training_set))
    predictions = model.transform(with_features(scoring_set))
    return predictions.withColumn("risk", vector_to_array("probability")[1])


def _build_examples(growth: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one row per program and active month, with point-in-time features to avoid leakage."""
    program_window = Window.partitionBy(*PROGRAM_KEY).orderBy("month")
    has_next_month = F.lead("month").over(program_window) == F.add_months("month", 1)
    last_added_month = F.max(F.when(F.col("added"), F.col("month"))).over(
        program_window
    )
    programs = (
        normalize_programs(growth)
        .filter(F.col("accountid") != 0)
        .groupBy(*PROGRAM_KEY, "month")
        .agg(
            F.max("prgcountend").alias("held"),
            F.max("annualend").alias("annual_value"),
            (F.max("prgcountbetween") > 0).alias("added"),
            (F.max("prgcountcancelbetween") > 0).alias("cancelling"),
        )
        .withColumn(
            "cancelled",
            F.when(has_next_month, F.lead("cancelling").over(program_window)),
        )
        .withColumn("age", F.months_between("month", last_added_month))
        .filter(F.col("held") > 0)
    )
    available_month = trunc_to_month(F.greatest("completeddate", PERIOD_COLUMN)).alias(
        "month"
    )
    visits = (
        orders.dropna(subset=["accountid", "completeddate"])
        .groupBy("accountid", available_month)
        .agg(F.count("*").alias("visits"), F.count_if(is_recall()).alias("recalls"))
    )
    examples = lookup_join(programs, visits, ["accountid", "month"], "left")
    return examples.fillna({"visits": 0, "recalls": 0})


def _build_feature_vector() -> Column:
    program_count = F.col("held")
    recalls = F.col("recalls")
    return array_to_vector(
        F.array(
            F.log1p(F.greatest(F.col("annual_value") / program_count, F.lit(0))),
            F.log1p(program_count),
            F.log1p("visits"),
            F.col("added").cast("double"),
            F.zeroifnull(1 / (1 + F.col("age"))),
            (recalls > 0).cast("double"),
            recalls / (1 + F.col("visits")),
            F.log("category_rate"),
        )
    )
