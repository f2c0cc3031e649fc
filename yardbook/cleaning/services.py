"""Label visits with a service from the manually maintained mapping, falling back to keywords."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions.events import SERVICE_KEYWORDS, match_service_keyword
from yardbook.functions.text import fold
from yardbook.operators.joins import fits_broadcast, lookup_join

# Takes a DataFrame and the mapping, and returns the DataFrame with a service column.
Labeller = Callable[[DataFrame, DataFrame], DataFrame]

# A row with a null in any of these columns stays unlabelled regardless of the mapping.
ORDER_REQUIRED_COLUMNS = ["woheaderid"]
MATERIAL_REQUIRED_COLUMNS = ["wonumber", "eventname", "itemdescription", "useunit"]


def resolve_mapping(mapping: DataFrame) -> DataFrame:
    """Deduplicate the mapping to one row per normalized ``event``, so that joins cannot fan out.

    ``mapped_service`` is the lexicographically smallest spelling of the event's service. It is null
    if the event's ``mapping_rows`` are ``conflicting`` or specify no service.
    """
    normalized_service = F.struct(fold("service_type"))
    return (
        mapping.filter(F.col("event").isNotNull())
        .groupBy(fold("event").alias("event"))
        .agg(
            F.count("*").alias("mapping_rows"),
            (F.min(normalized_service) != F.max(normalized_service)).alias(
                "conflicting"
            ),
            F.min("service_type").alias("mapped_service"),
        )
        .withColumn(
            "mapped_service", F.when(~F.col("conflicting"), F.col("mapped_service"))
        )
    )


def label_work_orders(
    orders: DataFrame, mapping: DataFrame, keywords: Sequence[str] = SERVICE_KEYWORDS
) -> DataFrame:
    """Add ``service`` to work orders. A row without an order number stays unlabelled."""
    return _assign_service(
        orders, mapping, keywords, F.col("mapped_service"), ORDER_REQUIRED_COLUMNS
    )


def label_materials(
    lines: DataFrame, mapping: DataFrame, keywords: Sequence[str] = SERVICE_KEYWORDS
) -> DataFrame:
    """Add ``service`` to material lines, lower-cased where it comes from the mapping.

    A line with a null order, event, item or unit stays unlabelled, which excludes it from reports.
    """
    return _assign_service(
        lines, mapping, keywords, F.lower("mapped_service"), MATERIAL_REQUIRED_COLUMNS
    )


def is_pending_label(needs: Sequence[str]) -> Column:
    """Return whether a row has no service but could get one from an updated mapping."""
    return F.col("service").isNull() & _all_not_null(needs)


def filter_events_with_service(events_df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the rows whose ``eventname`` resolves to a service through the mapping or keywords."""
    labelled_df = _assign_service(
        events_df, mapping, SERVICE_KEYWORDS, F.col("mapped_service"), needs=[]
    )
    return labelled_df.filter(F.col("service").isNotNull())


def find_active_conflicts(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the conflicting mapping events that leave rows of ``df`` unlabelled."""
    conflicts_df = (
        resolve_mapping(mapping).filter("conflicting").select("event", "mapping_rows")
    )
    affected_df = df.join(conflicts_df, fold("eventname") == F.col("event"))
    return affected_df.groupBy(*conflicts_df.columns).agg(
        F.count("*").alias("affected_rows")
    )


def _assign_service(
    df: DataFrame,
    mapping: DataFrame,
    keywords: Sequence[str],
    mapped_service: Column,
    needs: list[str],
) -> DataFrame:
    """Add ``service``. A mapped event never falls back to keywords, even if its service is null.

    The join key is skewed, so rows are shuffled only if the mapping is too large to broadcast.
    """
    keyed_df = df.withColumn("event", fold("eventname"))
    lookup_df = resolve_mapping(mapping)
    if fits_broadcast(mapping):
        joined_df = keyed_df.join(F.broadcast(lookup_df), "event", "left")
    else:
        joined_df = lookup_join(keyed_df, lookup_df, "event", "left")
    is_mapped = F.col("mapping_rows").isNotNull()
    service = F.when(is_mapped, mapped_service).otherwise(
        match_service_keyword("event", keywords)
    )
    return joined_df.select(
        *df.columns, F.when(_all_not_null(needs), service).alias("service")
    )


def _all_not_null(columns: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns) or "true")
