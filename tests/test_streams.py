"""Test that each stream matches its batch result regardless of arrival order and restarts."""

import random
import time
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.builders import make_queue_group, make_poll
from tests.support.compare import rows, values
from tests.support.frames import EXPORT_SCHEMAS, make_arrow_table, make_mapping_df
from tests.support.odd_exports import MAPPING
from yardbook.sinks.table import TableSpec
from yardbook.sources.arrivals import replay_as_stream, read_file_stream
from yardbook.sources.exports import POLL_TABLE, Exports
from yardbook.sources.feeds import MATERIALS, ROUTE_WORK, WORK_ORDERS
from yardbook.sources.polls import POLL_COLUMNS
from yardbook.streaming import calls
from yardbook.streaming.runner import start_summary_stream

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)
STREAMED_TABLES = [WORK_ORDERS.source, MATERIALS.source, POLL_TABLE]


class StreamingSource:
    """A streaming test source that appends files to export tables one at a time."""

    def __init__(self, spark, folder):
        self.exports = Exports(spark, str(folder))
        self.mapping = make_mapping_df(spark, *MAPPING)

    def deliver(self, table, new_rows):
        folder = Path(self.exports.path(table))
        folder.mkdir(exist_ok=True)
        file_name = f"{len(list(folder.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(EXPORT_SCHEMAS[table], new_rows), folder / f".{file_name}"
        )
        (folder / f".{file_name}").rename(folder / file_name)

    def orders(self):
        return self.exports.watch(WORK_ORDERS)

    def lines(self):
        return self.exports.watch(MATERIALS)

    def polls(self):
        return read_file_stream(
            self.exports.spark, self.exports.path(POLL_TABLE), POLL_COLUMNS
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingSource(spark, tmp_path)


def test_late_poll_merges_two_episodes_across_midnight(warehouse, inbox):
    def process_polls(*timestamps):
        inbox.deliver(
            POLL_TABLE,
            [
                make_poll(int(t[-2:]), t, make_queue_group(waiting=9))
                for t in timestamps
            ],
        )
        calls.keep_backlog_episodes(warehouse, inbox.polls(), None).awaitTermination()
        return values(warehouse.read(calls.BACKLOG_EPISODES), "polls")

    assert process_polls(
        "2024-06-27 23:45", "2024-06-27 23:50", "2024-06-28 00:13"
    ) == [1, 2]
    assert process_polls("2024-06-28 00:01") == [4]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_exactly_once_across_batches(spark, tmp_path, files):
    spark.range(30, numPartitions=files).write.parquet(f"{tmp_path}/table")
    batches = []
    stream_df = replay_as_stream(
        spark, f"{tmp_path}/table", {"id": "bigint"}, batches=3
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(values(batch_df, "id"))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/at"
    ).awaitTermination()
    assert len(batches) == 3 and sorted(sum(batches, [])) == list(range(30))


def test_late_row_recomputes_only_affected_group(warehouse, inbox):
    details_spec = TableSpec(
        "details", "file_date date, employeenumber bigint", "file_date"
    )
    counts_spec = TableSpec(
        "counts", f"{details_spec.columns}, count bigint", "file_date"
    )
    summarize_inputs = []

    def summarize(orders_df):
        summarize_inputs.append(values(orders_df, "employeenumber"))
        return orders_df.groupBy("file_date", "employeenumber").count()

    for employee_numbers in ([1, 1, 2, None], [None]):
        inbox.deliver(
            WORK_ORDERS.source,
            [{"file_date": MAY, "employeenumber": n} for n in employee_numbers],
        )
        stream_df = inbox.orders().select("file_date", "employeenumber")
        keys = ["employeenumber"]
        start_summary_stream(
            warehouse, stream_df, details_spec, counts_spec, keys, summarize, None
        ).awaitTermination()
    assert summarize_inputs[1] == [None, None]
    assert rows(warehouse.read(counts_spec), "employeenumber", "count") == [
        (None, 2),
        (1, 2),
        (2, 1),
    ]
