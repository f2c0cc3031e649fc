"""Read and parse responses from the call desks' phone systems, polled every five minutes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.sources.arrivals import read_file_stream
from yardbook.sources.feeds import to_ddl

POLL_COLUMNS = {
    "poll_id": "bigint",
    "site": "string",
    "captured_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}
POLL_KEY = ["poll_id", "site", "captured_at"]

# The fields that the phone system reports for an agent and for a queue.
AGENT_FIELDS = {
    "agt_id": "string",
    "agt_name": "string",
    "agt_presence_usr": "string",
    "agt_presence_agt": "string",
    "agt_calls_answered": "bigint",
    "agt_calls_inbound": "bigint",
    "agt_calls_outgoing": "bigint",
    "agt_calls_total": "bigint",
}
COUNTER_FIELDS = {
    "grp_calls_abandoned": "bigint",
    "grp_queue_calls": "bigint",
    "grp_queue_calls_total": "bigint",
}
QUEUE_COLUMNS = {
    "group_name": "string",
    "group_id": "string",
    "total_agents": "bigint",
    **COUNTER_FIELDS,
}
QUEUE_NAME = "incoming"
STATUS_OK = "ok"

# Spark coerces any JSON value to a string, so string fields are read as variants and type-checked.
_AGENT_STRING_FIELDS = [
    name for name, data_type in AGENT_FIELDS.items() if data_type == "string"
]
_RESPONSE_SCHEMA = f"""struct<__seal bigint, content array<struct<
    grp_id variant, grp_name variant, grp_agents_total bigint,
    grp_stats array<struct<{to_ddl(COUNTER_FIELDS)}>>,
    agents array<struct<{to_ddl(AGENT_FIELDS | dict.fromkeys(_AGENT_STRING_FIELDS, "variant"))}>>>>>"""
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_FILE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def write_poll_files(polls: DataFrame, folder: str) -> None:
    """Append polls to a folder as JSON Lines, the format the poller writes."""
    polls.write.options(**_FILE_OPTIONS).json(folder, mode="append")


def read_poll_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read poll files, failing on malformed lines. The response ``body`` is not validated."""
    return spark.read.options(**_FILE_OPTIONS).json(
        folder, to_ddl(POLL_COLUMNS), mode="FAILFAST"
    )


def read_poll_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming version of :func:`read_poll_files`."""
    return read_file_stream(
        spark, folder, POLL_COLUMNS, "json", mode="FAILFAST", **_FILE_OPTIONS
    )


def parse_polls(
    polls: DataFrame, queue_name: str = QUEUE_NAME, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse each response once and extract the first group named ``queue_name``.

    Accepts batch or streaming input and preserves ``passthrough_cols``. Every row gets the queue's
    columns, its ``agents`` array and a ``status``, which is the first match of: http_error,
    malformed (invalid JSON or no ``content`` array), no_group, incomplete (the queue has no
    counters or no agent list) and ok.
    """
    groups, queue = F.col("groups"), F.col("queue")
    counters = F.get(queue["grp_stats"], 0)
    status = (
        F.when(~F.col("http_status").eqNullSafe(200), "http_error")
        .when(groups.isNull(), "malformed")
        .when(queue.isNull(), "no_group")
        .when(counters.isNull() | queue["agents"].isNull(), "incomplete")
        .otherwise(STATUS_OK)
    )
    matches = F.filter(
        groups, lambda group: F.lower(group["grp_name"].cast("string")) == queue_name
    )
    content = F.get("parts", 0)["content"]
    body_hash = F.xxhash64("body").alias("seal")
    has_sentinel = (F.size("parts") == 2) & (
        F.get("parts", 1)["__seal"] == F.col("seal")
    )
    well_formed = (
        has_sentinel
        & F.col("corrupt").isNull()
        & F.forall(content, _has_valid_string_fields)
    )
    response = F.inline(F.array(_parse_body(F.col("body"))))
    # Generators stop the optimizer from duplicating the parse in every filter and field access.
    return (
        polls.select(*POLL_KEY, *passthrough_cols, "http_status", body_hash, response)
        .withColumn("groups", F.when(well_formed, content))
        .withColumn("queue", F.explode_outer(F.slice(matches, 1, 1)))
        .select(
            *POLL_KEY,
            *passthrough_cols,
            status.alias("status"),
            queue["agents"]
            .cast(f"array<struct<{to_ddl(AGENT_FIELDS)}>>")
            .alias("agents"),
            queue["grp_name"].cast("string").alias("group_name"),
            queue["grp_id"].cast("string").alias("group_id"),
            queue["grp_agents_total"].alias("total_agents"),
            *(counters[name].alias(name) for name in COUNTER_FIELDS),
        )
    )


def filter_valid_polls(parsed_polls: DataFrame) -> DataFrame:
    """Return the parsed polls that have complete queue data."""
    return parsed_polls.filter(F.col("status") == STATUS_OK).drop("status")


def explode_agents(polls: DataFrame) -> DataFrame:
    """Explode valid polls to one row per agent entry, numbered from 1, with the queue's columns."""
    exploded = polls.select("*", F.posexplode("agents").alias("index", "agent"))
    agent_no = (F.col("index") + 1).alias("agent_no")
    return exploded.select(
        "poll_id", agent_no, "site", "captured_at", "agent.*", *QUEUE_COLUMNS
    )


def _parse_body(body: Column) -> Column:
    """Parse the body inside a JSON array, followed by its own hash as a sentinel.

    Spark ignores trailing content after the first JSON value. The sentinel detects this: it is the
    second of two elements only if the body is exactly one value.
    """
    body_hash = F.xxhash64(body).cast("string")
    envelope = F.concat(
        F.lit('{"parts":['), body, F.lit(',{"__seal":'), body_hash, F.lit("}]}")
    )
    return F.from_json(
        envelope,
        f"parts array<{_RESPONSE_SCHEMA}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def _has_valid_string_fields(group: Column) -> Column:
    def all_string_or_null(struct: Column, *field_names: str) -> Column:
        dtypes = F.array(*(F.schema_of_variant(struct[name]) for name in field_names))
        return F.forall(
            dtypes, lambda dtype: dtype.isNull() | dtype.isin("STRING", "VOID")
        )

    agents_valid = F.forall(
        group["agents"], lambda agent: all_string_or_null(agent, *_AGENT_STRING_FIELDS)
    )
    return all_string_or_null(group, "grp_id", "grp_name") & F.coalesce(
        agents_valid, F.lit(True)
    )
