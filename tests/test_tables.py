from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.compare import rows, values
from tests.support.faults import INJECTED_FAILURE_MESSAGE, inject_failure
from tests.support.frames import frame
from yardbook.errors import (
    ConcurrentWriteError,
    NotFoundError,
    SchemaError,
    StreamProgressError,
)
from yardbook.periods import Span
from yardbook.sinks.table import TableSpec
from yardbook.sinks.updates import append_distinct, compact

APRIL, MAY, JUNE = (date(2024, month, 1) for month in (4, 5, 6))
NOTES_TABLE = TableSpec("notes", "month date, note string", "month")


@pytest.fixture
def notes(spark):
    return lambda *records: frame(spark, NOTES_TABLE.columns, records)


def test_unwritten_table_reads_as_empty(warehouse):
    assert warehouse.read(NOTES_TABLE).dtypes == [("month", "date"), ("note", "string")]
    assert warehouse.read(NOTES_TABLE).isEmpty()
    with pytest.raises(NotFoundError):
        warehouse.open(NOTES_TABLE.name)


def test_reopened_table_reads_latest_version(warehouse, notes):
    for version in range(10):
        warehouse.table(NOTES_TABLE).overwrite(notes((MAY, str(version))))
        assert rows(warehouse.open(NOTES_TABLE.name).read()) == [(MAY, str(version))]


def test_replace_periods_does_not_rewrite_other_partitions(warehouse, notes):
    table = warehouse.table(NOTES_TABLE)
    table.append(notes((APRIL, "old"), (MAY, "old"), (JUNE, "old")))
    april_files = table.read([APRIL]).inputFiles()
    table.replace_periods(Span(first=MAY), notes((MAY, "new")))
    assert rows(table.read()) == [(APRIL, "old"), (MAY, "new")]
    assert table.read([APRIL]).inputFiles() == april_files
    assert [path[-10:] for path in table.superseded_folders()] == [str(MAY), str(JUNE)]


def test_failed_write_leaves_table_unchanged(warehouse, notes):
    warehouse.table(NOTES_TABLE).append(notes((MAY, "old")))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        warehouse.table(NOTES_TABLE).overwrite(
            inject_failure(warehouse.read(NOTES_TABLE), "note = 'old'")
        )
    assert rows(warehouse.read(NOTES_TABLE)) == [(MAY, "old")]


def test_reads_are_snapshot_isolated(warehouse, notes):
    warehouse.table(NOTES_TABLE).append(notes((MAY, "old")))
    snapshot_df = warehouse.read(NOTES_TABLE)
    warehouse.table(NOTES_TABLE).overwrite(notes((MAY, "new")))
    assert rows(snapshot_df) == [(MAY, "old")]


def test_stale_writer_raises_concurrent_write_error(warehouse, notes):
    stale_writer = warehouse.table(NOTES_TABLE)
    first_writer = warehouse.table(NOTES_TABLE)
    first_writer.append(notes((MAY, "quick")))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(notes((MAY, "slow")))
    assert values(warehouse.read(NOTES_TABLE), "note") == ["quick"]


def test_schema_evolution_adds_columns_as_null_in_existing_rows(warehouse, notes):
    warehouse.table(NOTES_TABLE).append(notes((APRIL, "a")))
    warehouse.table(NOTES_TABLE).append(
        notes((MAY, "b")).withColumn("sales zone", F.lit(7))
    )
    assert rows(warehouse.read(NOTES_TABLE)) == [(APRIL, "a", None), (MAY, "b", 7)]


@pytest.mark.parametrize("columns", [["month"], ["month", "1 AS note"]])
def test_append_rejects_missing_columns_and_type_mismatches(warehouse, notes, columns):
    with pytest.raises(SchemaError, match="note"):
        warehouse.table(NOTES_TABLE).append(notes((MAY, "a")).selectExpr(*columns))


def test_append_batch_is_idempotent_and_returns_same_periods(warehouse, notes):
    warehouse.table(NOTES_TABLE).append_batch(notes((APRIL, "a")), 0)
    for _ in range(2):
        assert warehouse.table(NOTES_TABLE).append_batch(
            notes((JUNE, "b"), (MAY, "c")), 1
        ) == [MAY, JUNE]
    assert values(warehouse.read(NOTES_TABLE), "note") == ["a", "b", "c"]
    with pytest.raises(StreamProgressError):
        warehouse.table(NOTES_TABLE).append_batch(notes((APRIL, "d")), 0)


def test_append_distinct_is_null_safe_and_case_sensitive(warehouse, notes):
    append_distinct(
        warehouse.table(NOTES_TABLE), notes((MAY, None), (MAY, "a"), (MAY, "a"))
    )
    append_distinct(
        warehouse.table(NOTES_TABLE), notes((MAY, None), (MAY, "A"), (JUNE, "a"))
    )
    assert rows(warehouse.read(NOTES_TABLE)) == [
        (MAY, None),
        (MAY, "A"),
        (MAY, "a"),
        (JUNE, "a"),
    ]


def test_compaction_merges_only_fragmented_partitions(warehouse, notes):
    table = warehouse.table(NOTES_TABLE)
    for month in (APRIL, APRIL, MAY, MAY, MAY):
        table.append(notes((month, "a")))
    compact(table, max_folders=2)
    assert table.folders_per_period() == {APRIL: 2, MAY: 1}
    assert table.read().count() == 5


def test_compaction_skips_large_folders(warehouse, notes):
    table = warehouse.table(NOTES_TABLE)
    table.append(notes(*((MAY, f"note {n}") for n in range(5000))))
    (large_folder,) = table.folders
    for _ in range(2):
        table.append(notes((MAY, "a")))
    compact(table, max_folders=2)
    assert (table.folders[0], len(table.folders), table.read().count()) == (
        large_folder,
        2,
        5002,
    )
