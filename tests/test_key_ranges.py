"""Tests that patches rewrite only affected key ranges and fetches read only data near the requested keys."""

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from lockstep.errors import (
    DestinationNotEmpty,
    KeyViolation,
    SchemaMismatch,
    StaleWriter,
)
from lockstep.model import MAX_KEY, MIN_KEY
from lockstep.operators import lookup
from lockstep.operators.compare import align_keys
from lockstep.operators.lookup import KeySet
from lockstep.plans.replicate import apply_changes, catch_up, compact_stream
from lockstep.sources import ranged
from lockstep.sources.ranged import RANGE_BYTES_KEY, KeyedTable, range_number
from lockstep.workspace import Folder, settings
from tests.builders import (
    make_accounts,
    archive,
    row_multiset,
    commits,
    delete,
    collect_owners,
    records,
    replica,
    table,
    write,
)
from tests.metrics import collect_scan_metrics

STORED_ROWS = dict.fromkeys([MIN_KEY, -4, 10, 20, 30, 40, 2**53, 2**53 + 2], "stored")
LARGE = 1_000_000


def keys(spark, *values, name="key"):
    return table(spark, [(value,) for value in values], f"{name} bigint")


def get_file_mtimes_by_range(keyed_table):
    """Return the (path, modification time) pairs of the files in each range."""
    folders = {
        range_no: Path(urlparse(path).path)
        for range_no, path in keyed_table.range_folders.items()
    }
    return {
        range_no: {(file, file.stat().st_mtime_ns) for file in path.iterdir()}
        for range_no, path in folders.items()
    }


def find_rewritten_ranges(before, after):
    return {
        range_no
        for range_no in before.keys() | after.keys()
        if before.get(range_no) != after.get(range_no)
    }


def keys_by_range(keyed_table):
    return dict(
        keyed_table.numbered_rows.groupBy("range_no")
        .agg(F.sort_array(F.collect_list("row.id")))
        .collect()
    )


@pytest.mark.parametrize("count", [0, 1, 2, 1000])
def test_range_number_matches_searchsorted(spark, count):
    rng = random.Random(count)
    bounds = np.array(
        sorted(2**53 + offset for offset in rng.sample(range(3000), count)), np.int64
    )
    values = [MIN_KEY, MAX_KEY, *range(2**53, 2**53 + 3000)]
    result_df = keys(spark, *values).select("key", range_number(F.col("key"), bounds))
    assert dict(result_df.collect()) == dict(
        zip(values, bounds.searchsorted(values).tolist())
    )


def test_patch_rewrites_only_affected_ranges_and_matches_full_rewrite(
    spark, folder, either_scale
):
    stored = KeyedTable.store(make_accounts(spark, STORED_ROWS), "id", folder, ranges=4)
    mtimes_before = get_file_mtimes_by_range(stored)
    upserts = {2**53 + 2: None, MAX_KEY: "new"}
    edits = make_accounts(spark, upserts), keys(spark, 10, 20, 20, 15, name="id")
    patched = stored.patch(*edits)
    expected = {
        key: owner
        for key, owner in (STORED_ROWS | upserts).items()
        if key not in (10, 20)
    }
    assert (
        find_rewritten_ranges(mtimes_before, get_file_mtimes_by_range(patched))
        == {1, 3}
        and 1 not in patched.range_folders
    )
    assert (collect_owners(patched.rows), collect_owners(stored.rows)) == (
        expected,
        STORED_ROWS,
    )
    assert collect_owners(KeyedTable.open(spark, folder).patch(*edits).rows) == expected

    repopulated = patched.patch(
        make_accounts(spark, {-3: "back"}), keys(spark, name="id")
    )
    assert dict(repopulated.numbered_rows.select("row.id", "range_no").collect()) == {
        **{MIN_KEY: 0, -4: 0, -3: 1, 30: 2, 40: 2},
        **dict.fromkeys([2**53, 2**53 + 2, MAX_KEY], 3),
    }


def test_failed_patch_leaves_table_unchanged_and_can_be_retried(
    spark, folder, monkeypatch
):
    stored = KeyedTable.store(make_accounts(spark, {}), "id", folder, ranges=4)
    edits = make_accounts(spark, {1: "new", MAX_KEY: "new"}), keys(spark, 7, name="id")
    assert stored.numbered_rows.isEmpty()

    def raise_os_error(*args):
        raise OSError

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "create", raise_os_error)
        stored.patch(*edits)
    assert collect_owners(KeyedTable.open(spark, folder).rows) == {}
    assert sorted(
        row_multiset(stored.patch(*edits).numbered_rows.select("row.id", "range_no"))
    ) == [(1, 0), (MAX_KEY, 0)]

    with pytest.raises(KeyViolation):
        stored.patch(edits[0], keys(spark, 1, name="id"))
    with pytest.raises(SchemaMismatch):
        stored.patch(edits[0].drop("owner"), edits[1])
    with pytest.raises(DestinationNotEmpty):
        KeyedTable.store(edits[0], "id", folder)


def test_split_rewrites_only_oversized_ranges_and_later_edits_use_new_ranges(
    spark, folder, either_scale
):
    inserts = dict.fromkeys(
        [11, 12, 13, 31, 32, 2**53 + 1, MAX_KEY - 1, MAX_KEY], "new"
    )
    stored = KeyedTable.store(make_accounts(spark, STORED_ROWS), "id", folder, ranges=4)
    oversized = stored.patch(make_accounts(spark, inserts), keys(spark, name="id"))
    mtimes_before = get_file_mtimes_by_range(oversized)
    split = oversized.split_ranges(2)
    assert collect_owners(split.rows) == STORED_ROWS | inserts
    assert find_rewritten_ranges(mtimes_before, get_file_mtimes_by_range(split)) == {
        1,
        3,
        4,
        5,
        6,
        7,
    }
    assert keys_by_range(split) == {
        0: [MIN_KEY, -4],
        4: [10, 11],
        5: [12, 13],
        1: [20],
        2: [30, 31, 32, 40],
        6: [2**53, 2**53 + 1],
        7: [2**53 + 2, MAX_KEY - 1],
        3: [MAX_KEY],
    }
    assert split.split_ranges(2).number == split.number

    patched = KeyedTable.open(spark, folder).patch(
        make_accounts(spark, {0: "late"}), keys(spark, 2**53 + 2, name="id")
    )
    assert find_rewritten_ranges(
        get_file_mtimes_by_range(split), get_file_mtimes_by_range(patched)
    ) == {4, 7}
    keys_df = keys(spark, 0, 13, 40, 2**53 + 2, MAX_KEY)
    for key_set in (KeySet.of(keys_df), KeySet(keys_df, None)):
        assert collect_owners(patched.fetch(key_set)) == {
            0: "late",
            13: "new",
            40: "stored",
            MAX_KEY: "new",
        }


def test_initially_empty_table_splits_only_above_byte_threshold(
    spark, folder, monkeypatch
):
    stored = KeyedTable.store(make_accounts(spark, {}), "id", folder)
    assert stored.split_ranges().number == stored.number
    populated = stored.patch(make_accounts(spark, STORED_ROWS), keys(spark, name="id"))
    with monkeypatch.context() as patch, pytest.raises(ValueError):
        patch.setattr(ranged, "MAX_RANGES", len(STORED_ROWS) - 1)
        populated.split_ranges(1)
    assert populated.split_ranges().number == populated.number
    with settings(spark, {RANGE_BYTES_KEY: "1"}):
        assert sorted(keys_by_range(populated.split_ranges()).values()) == [
            [key] for key in STORED_ROWS
        ]


def test_split_does_not_overwrite_concurrent_patch(spark, folder, monkeypatch):
    stored = KeyedTable.store(make_accounts(spark, STORED_ROWS), "id", folder, ranges=1)
    original_key_pages = ranged.key_pages

    def key_pages_with_concurrent_patch(*args):
        stored.patch(make_accounts(spark, {10: "newer"}), keys(spark, name="id"))
        return original_key_pages(*args)

    with monkeypatch.context() as patch, pytest.raises(StaleWriter):
        patch.setattr(ranged, "key_pages", key_pages_with_concurrent_patch)
        stored.split_ranges(2)
    split = stored.split_ranges(2)
    assert (collect_owners(split.rows), len(split.range_folders)) == (
        STORED_ROWS | {10: "newer"},
        4,
    )


def test_split_preserves_concurrent_streaming_edits(spark, folder, monkeypatch):
    stored = replica(spark, folder, STORED_ROWS).fold(ranges=1).publish()
    original_key_pages = ranged.key_pages
    edit_df = make_accounts(spark, {10: "newer"}).selectExpr(
        "id key", "'update' op", "struct(*) row", "7L log_offset"
    )

    def key_pages_with_concurrent_append(*args):
        stored.next_step().with_edits(edit_df).with_job(next_offset=8).publish()
        return original_key_pages(*args)

    monkeypatch.setattr(ranged, "key_pages", key_pages_with_concurrent_append)
    split = stored.split_ranges(2)
    compacted = compact_stream(split)
    assert (split.job.next_offset, len(split.range_folders)) == (8, 4)
    assert (
        collect_owners(split.rows)
        == collect_owners(compacted.rows)
        == STORED_ROWS | {10: "newer"}
    )
    assert find_rewritten_ranges(
        get_file_mtimes_by_range(split), get_file_mtimes_by_range(compacted)
    ) == {2}


def test_large_replica_is_range_partitioned_once_then_updated_incrementally(
    spark, folder
):
    log_df = records(
        spark, commits(write(-4, "first"), write(40, "second"), delete(30))
    )
    stored = replica(spark, folder, STORED_ROWS).publish()
    with settings(spark, {RANGE_BYTES_KEY: "1"}):
        partitioned = catch_up(stored, log_df, gate=1)
    assert partitioned.is_in_ranges and len(partitioned.range_folders) == len(
        STORED_ROWS
    )
    mtimes_before = get_file_mtimes_by_range(partitioned)
    current = catch_up(partitioned, log_df)
    assert find_rewritten_ranges(mtimes_before, get_file_mtimes_by_range(current)) == {
        4,
        5,
    }
    expected = STORED_ROWS | {-4: "first", 40: "second"}
    assert collect_owners(current.rows) == {
        key: owner for key, owner in expected.items() if key != 30
    }


def test_replica_fetch_merges_stored_rows_with_uncompacted_edits(spark, folder):
    stored = compact_stream(replica(spark, folder, STORED_ROWS).publish(), ranges=4)
    changes_df = archive(
        spark, commits(delete(10), write(11, "new"), write(40, "unasked"))
    )
    edited = apply_changes(stored, changes_df).publish()
    fetched_df = edited.fetch(KeySet.of(keys(spark, 10, 11, 20)))
    assert collect_owners(fetched_df) == {11: "new", 20: "stored"}
    assert sum("/rows-" in file for file in fetched_df.inputFiles()) == 1


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    accounts_df = spark.range(LARGE).selectExpr(
        "id * 1000 as id", "string(id) as owner", "id as balance_cents"
    )
    return KeyedTable.store(
        accounts_df, "id", str(tmp_path_factory.mktemp("large")), ranges=5
    )


def test_align_keys_scan_size_scales_with_key_count(spark, large):
    rows_read = {}
    for count in (0, 1, 4, 16):
        lookup_keys = [index * 61_003_000 for index in range(count)]
        aligned_df = align_keys(large.rows, large, keys(spark, *lookup_keys), "id")
        assert sorted(
            row_multiset(aligned_df.select("source.id", "replica.id", "kind"))
        ) == [(key, key, None) for key in lookup_keys]
        rows_read[count] = collect_scan_metrics(aligned_df)["rows"]
    # Each side of the comparison reads one page per key (about 20,000 of the 1,000,000 rows).
    assert rows_read[0] == 0 and all(
        0 < rows_read[count] <= 2 * 25_000 * count for count in (1, 4, 16)
    )
    assert collect_scan_metrics(large.fetch(KeySet.of(keys(spark, 5000))))["files"] == 1


def test_fetch_batches_keys_across_scans_and_falls_back_to_range_pruning(
    spark, large, monkeypatch
):
    lookup_keys = [
        *range(0, 300_000, 1000),
        *range(900_000_000, 900_300_000, 1000),
        MAX_KEY,
    ]
    monkeypatch.setattr(ranged, "_KEYS_PER_SCAN", 128)
    with settings(spark, {RANGE_BYTES_KEY: "1"}):
        batched_df = large.fetch(KeySet.of(keys(spark, *lookup_keys)))
    monkeypatch.setattr(lookup, "MAX_LISTED_KEYS", 10)
    fallback_df = large.fetch(KeySet.of(keys(spark, *lookup_keys)))
    assert (
        sorted(collect_owners(batched_df))
        == sorted(collect_owners(fallback_df))
        == lookup_keys[:-1]
    )
    assert (
        collect_scan_metrics(batched_df)["rows"] < LARGE / 5
        and collect_scan_metrics(fallback_df)["files"] == 2
    )


def test_key_filter_with_limited_intervals_excludes_widest_gaps():
    lookup_keys = np.array([MIN_KEY, 1, 2, 9, MAX_KEY])
    assert (
        lookup.near("id", lookup_keys, 3)
        == f"(`id` = {MIN_KEY}L or (`id` between 1L and 9L or `id` = {MAX_KEY}L))"
    )
