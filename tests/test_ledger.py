"""Tests that ledger lookups read only candidate files and have no false negatives."""

import hashlib

from lockstep.sources.ledger import (
    BLOOM_FILTERS_TABLE,
    compact_ledger,
    read_candidate_entries,
    with_bloom_filters,
)
from lockstep.sources.versions import SPLIT_COLUMN, Version
from lockstep.streaming.changes import Deduplicator
from tests.builders import SOURCE, archive, row_multiset, envelope, table, write

PARTS, PER_PART = 300, 40


def make_lsn(entry_id):
    """Return a synthetic LSN with no ordering or shared prefix, so that only Bloom filters can prune parts."""
    return hashlib.md5(str(entry_id).encode()).hexdigest()


def write_ledger_parts(spark, folder, num_batches):
    """Write one ledger part for each of ``num_batches`` batches and return the stream state and the parts."""
    state = Version.latest(spark, folder)
    entries_df = spark.range(num_batches * PER_PART).selectExpr(
        f"'{SOURCE.generation}' as generation",
        "md5(string(id)) as lsn",
        "id as xid",
        "id - 1000000 as log_offset",
        f"id div {PER_PART} as `{SPLIT_COLUMN}`",
    )
    parts_by_batch = state.write_split("ledger", entries_df)
    return state, [parts_by_batch[batch_id] for batch_id in range(num_batches)]


def get_scanned_parts(state, entry_ids):
    lookup_keys = [(SOURCE.generation, make_lsn(entry_id)) for entry_id in entry_ids]
    entries_df = read_candidate_entries(
        state, table(state.spark, lookup_keys, "generation string, lsn string")
    )
    return (
        set()
        if entries_df is None
        else {row.xid // PER_PART for row in entries_df.collect()}
    )


def test_lookup_reads_only_candidate_parts_after_many_batches(
    spark, folder, either_scale
):
    state, parts = write_ledger_parts(spark, folder, PARTS)
    state = with_bloom_filters(state.append(ledger=sum(parts[1:], parts[0]))).publish()
    assert get_scanned_parts(state, [3, 123 * PER_PART, *range(-100, 0)]) == {0, 123}
    assert get_scanned_parts(state, range(-100, 0)) == set()

    deduplicator = Deduplicator(state)
    deduplicator(
        archive(
            spark,
            [
                envelope(lsn, write(1))
                for lsn in ("new", make_lsn(0), make_lsn(PARTS * PER_PART - 1))
            ],
        )
    )
    assert list(row_multiset(deduplicator.state.read("changes").select("lsn"))) == [
        ("new",)
    ]


def test_merges_accumulated_bloom_filters_without_losing_entries(spark, folder):
    state, parts = write_ledger_parts(spark, folder, 11)
    for part in parts[:10]:
        state = with_bloom_filters(state.append(ledger=part)).publish()
    assert len(state.tables[BLOOM_FILTERS_TABLE].paths) == 3
    state = state.append(ledger=parts[10]).publish()
    assert get_scanned_parts(state, [5, 9 * PER_PART]) == {0, 9, 10}
    assert get_scanned_parts(state, range(0, 10 * PER_PART, PER_PART + 1)) == set(
        range(11)
    )

    compacted = compact_ledger(state)
    assert [
        len(compacted.tables[name].paths) for name in ("ledger", BLOOM_FILTERS_TABLE)
    ] == [1, 1]
    assert row_multiset(compacted.read("ledger")) == row_multiset(state.read("ledger"))
    assert (
        10 in get_scanned_parts(compacted, [10 * PER_PART])
        and get_scanned_parts(compacted, [-1]) == set()
    )


def test_deduplicator_maintains_ledger_bloom_filters(spark, folder):
    changes_df = archive(
        spark, [envelope(lsn, write(1)) for lsn in ("a", "z", "m", "n", "a")]
    )
    deduplicator = Deduplicator(Version.latest(spark, folder), max_records=2)
    deduplicator(changes_df)
    assert (deduplicator.state.number, deduplicator.state.facts["filtered_parts"]) == (
        3,
        2,
    )
    assert sorted(
        row_multiset(deduplicator.state.read("changes").select("lsn")).elements()
    ) == [("a",), ("m",), ("n",), ("z",)]
