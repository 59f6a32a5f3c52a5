"""Tests for deduplication, insert-only merges and upserts."""

import pytest

from farebook.functions.rows import row_hash
from farebook.operators import merge
from farebook.operators.dedup import keep_latest
from farebook.operators.joins import BROADCAST_KEY_LIMIT
from farebook.operators.layout import compact_fragmented_days
from farebook.operators.merge import insert_new, find_new_rows_null_safe, upsert
from farebook.sources import key_index
from tests.support import assert_same_rows, list_data_files, day

MONDAY = day("2024-01-01")
TUESDAY = day("2024-01-02")
FRIDAY = day("2024-01-05")
ROW_SCHEMA = "id string, fare int, day date"


def test_row_hash_tiebreaker_is_independent_of_input_order(frame):
    rows = [("a", fare, MONDAY) for fare in range(20)]
    latest_rows = {
        keep_latest(
            frame(ROW_SCHEMA, *permutation), ["id"], ["day", row_hash(["fare"])]
        ).first()
        for permutation in (rows, rows[::-1], rows[7:] + rows[:7])
    }
    assert len(latest_rows) == 1


def test_find_new_rows_keeps_batch_duplicates_and_matches_null_keys(new_table, frame):
    table = new_table()
    first_batch = [("a", 1, MONDAY), (None, 2, MONDAY)]
    second_batch = [
        ("a", 3, MONDAY),
        (None, 4, MONDAY),
        ("b", 5, MONDAY),
        ("b", 6, MONDAY),
    ]
    for batch in (first_batch, second_batch, second_batch):
        table.append(find_new_rows_null_safe(frame(ROW_SCHEMA, *batch), table, ["id"]))
    assert_same_rows(table.read(), first_batch + second_batch[2:])


@pytest.mark.parametrize("batch_rows", [None, 2, BROADCAST_KEY_LIMIT + 1])
def test_insert_only_merge_never_updates_existing_rows(new_table, frame, batch_rows):
    table = new_table(partition_by="day")
    first_batch = [("a", 1, MONDAY)]
    second_batch = [("a", 2, TUESDAY), ("b", 3, None)]
    for batch in (first_batch, second_batch, second_batch):
        insert_new(frame(ROW_SCHEMA, *batch), table, ["id"], batch_rows)
    assert_same_rows(table.read(), first_batch + second_batch[1:])


def test_key_index_stays_complete_after_compaction(new_table, frame, monkeypatch):
    monkeypatch.setattr(merge, "BROADCAST_KEY_LIMIT", 0)
    monkeypatch.setattr(merge, "INDEX_FROM_BATCHES", 0)
    table = new_table(partition_by="day")
    rows = [(key, 1, MONDAY) for key in "abc"]
    for count in (1, 2, 3):
        insert_new(frame(ROW_SCHEMA, *rows[:count]), table, ["id"], count)
        compact_fragmented_days(table, ["id"])
    assert_same_rows(table.read(), rows)


@pytest.mark.parametrize("limit", [("MOST_APPENDS", 2), ("STORED_KEYS_PER_BUCKET", 1)])
def test_key_index_is_rebuilt_when_fragmented_or_over_capacity(
    new_table, frame, configure, monkeypatch, limit
):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(merge, "BROADCAST_KEY_LIMIT", 0)
    monkeypatch.setattr(merge, "INDEX_FROM_BATCHES", 0)
    monkeypatch.setattr(key_index, *limit)
    table = new_table()
    rows = [(key, 1, MONDAY) for key in "abcde"]
    superseded_counts = []
    for count in range(1, 6):
        insert_new(frame(ROW_SCHEMA, *rows[:count]), table, ["id"], count)
        superseded_counts.append(len(table.superseded()))
    assert superseded_counts == [0, 0, 0, 1, 1]
    assert_same_rows(table.read(), rows)


def test_upsert_moves_rows_between_partitions_and_is_idempotent(new_table, frame):
    table = new_table(partition_by="day")
    unchanged_rows = [("same", 1, FRIDAY), ("stays", 1, MONDAY)]
    table.replace(
        frame(ROW_SCHEMA, *unchanged_rows, ("moves", 1, MONDAY), ("undated", 1, None))
    )
    files_before = list_data_files(table.path)
    changed_rows = [
        ("moves", None, TUESDAY),
        ("undated", 1, TUESDAY),
        ("new", 2, TUESDAY),
    ]
    batch_df = frame(ROW_SCHEMA, unchanged_rows[0], *changed_rows)

    assert_same_rows(
        upsert(batch_df, table, ["id"], ["fare", "day"]),
        [
            ("moves", "updated", MONDAY),
            ("undated", "updated", None),
            ("new", "inserted", None),
        ],
    )
    assert_same_rows(table.read(), unchanged_rows + changed_rows)
    files_after = list_data_files(table.path)
    written_partitions = {file.parent.name for file in files_after - files_before}
    assert written_partitions == {f"day={MONDAY}", f"day={TUESDAY}"}

    assert upsert(batch_df, table, ["id"], ["fare", "day"]).isEmpty()
    assert list_data_files(table.path) == files_after


def test_key_index_allows_reinserting_deleted_key(new_table, frame, monkeypatch):
    monkeypatch.setattr(merge, "BROADCAST_KEY_LIMIT", 0)
    monkeypatch.setattr(merge, "INDEX_FROM_BATCHES", 0)
    table = new_table(partition_by="day")
    rows = [("a", 1, MONDAY), ("b", 1, TUESDAY)]
    for _ in range(2):
        insert_new(frame(ROW_SCHEMA, *rows), table, ["id"], 2)
    table.replace_partitions(frame(ROW_SCHEMA), [TUESDAY])
    insert_new(frame(ROW_SCHEMA, *rows), table, ["id"], 2)
    assert_same_rows(table.read(), rows)
