"""Suggest a service for an event based on the products it uses.

The model is multinomial naive Bayes over labelled material lines. Its parameters are counts, so
subtracting an event's own lines gives leave-one-out scores without label leakage. The labelled
events therefore also serve as a held-out test set for the suggestions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions.events import OTHER_SERVICE
from yardbook.functions.text import fold
from yardbook.operators.joins import lookup_join
from yardbook.session import materialize

_EVENT_KEY = ["event", "line_count", "known_service"]


def suggest_services(materials: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Return each event's known service, the one predicted from its items, and the confidence."""
    usage = materialize(
        materials.dropna(subset=["wonumber", "eventname", "itemdescription", "useunit"])
        .groupBy(
            fold("eventname").alias("event"),
            F.nullif(fold("service"), F.lit(OTHER_SERVICE)).alias("known_service"),
            fold("itemdescription").alias("item"),
        )
        .agg(F.count("*").alias("lines"))
    )
    return _select_most_likely_service(_compute_log_likelihoods(usage, smoothing))


def _compute_log_likelihoods(usage: DataFrame, smoothing: float) -> DataFrame:
    """Compute each event's log likelihood per service, or null if no other event has that service.

    The baseline scores every item as unseen for the service, which needs no join on item. A sparse
    correction is then added for the (item, service) pairs that do occur.
    """
    labelled = usage.dropna(subset="known_service").withColumnRenamed(
        "known_service", "service"
    )
    item_totals = labelled.groupBy("item", "service").agg(
        F.sum("lines").alias("item_lines")
    )
    item_lines = _leave_one_out_count("item_lines", "lines")
    corrections = (
        lookup_join(usage, item_totals, "item")
        .groupBy("event", "service")
        .agg(
            F.sum(F.col("lines") * F.log1p(item_lines / smoothing)).alias("correction")
        )
    )

    # Services come only from the keywords and the mapping, so the collected list is small.
    service_totals = labelled.groupBy("service").agg(
        F.sum("lines").alias("service_lines")
    )
    services = service_totals.agg(
        F.collect_list(F.struct("service", "service_lines"))
    ).scalar()
    vocab_size = usage.agg(F.count_distinct("item")).scalar()
    service_lines = _leave_one_out_count("service_lines", "line_count")
    baseline = F.log(service_lines) - F.col("line_count") * F.log(
        service_lines / smoothing + vocab_size
    )
    return (
        usage.groupBy("event", "known_service")
        .agg(F.sum("lines").alias("line_count"))
        .withColumn("services", services)
        .select(*_EVENT_KEY, F.inline_outer("services"))
        .join(corrections, ["event", "service"], "left")
        .withColumn(
            "score",
            F.when(
                service_lines > 0, F.round(baseline + F.zeroifnull("correction"), 6)
            ),
        )
    )


def _leave_one_out_count(total_col: str, event_count_col: str) -> Column:
    """Return a service's count excluding the contribution of the event being scored."""
    is_known_service = F.col("service") == F.col("known_service")
    return F.col(total_col) - F.when(
        is_known_service, F.col(event_count_col)
    ).otherwise(0)


def _select_most_likely_service(scores: DataFrame) -> DataFrame:
    candidate = F.when(F.col("score").isNotNull(), F.struct("score", "service"))
    best = F.array_max("options")
    exp_sum = F.aggregate(
        "options", F.lit(0.0), lambda acc, x: acc + F.exp(x.score - best.score)
    )
    return (
        scores.groupBy(*_EVENT_KEY)
        .agg(F.sort_array(F.collect_list(candidate)).alias("options"))
        .withColumn("suggested_service", best.service)
        .withColumn("confidence", F.try_divide(F.lit(1), exp_sum))
        .drop("options")
    )
