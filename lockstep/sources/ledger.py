"""Bloom filter file skipping for transaction lookups in the ledger.

Ledger entries never expire, and a stream appends a part with every micro-batch, so each ledger file
gets a Bloom filter. A lookup probes the filters first and reads only the files that may contain one of
the requested transactions. Filters can give false positives but never false negatives, so a replay is
detected no matter how late it arrives.

The filters are stored as a regular table with one row per 512-bit *block*. A transaction sets two bits in
each word of a single block (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters",
2007). Building the filters is therefore an aggregation, and probing them is an equi-join.
"""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.operators.changes import TRANSACTION_KEY_COLUMNS, build_lsn_range_filter
from lockstep.sources.versions import FILE_PATH_EXPR, Parts, Version
from lockstep.workspace import is_broadcastable

State = TypeVar("State", bound=Version)

BLOOM_FILTERS_TABLE = "ledger_filters"

# Limiting transactions per block to this value keeps the false positive rate below 1 in 100,000.
_ENTRIES_PER_BLOCK = 16
_WORD_INDEXES = range(8)
_MERGE_FAN_IN = 8


def read_candidate_entries(
    state: Version, transactions_df: DataFrame
) -> DataFrame | None:
    """Read the ledger files that may contain any of the given transactions, or return None if there are none."""
    if not state.holds("ledger"):
        return None
    ledger = state.tables["ledger"]
    num_indexed_parts = state.facts.get("filtered_parts", 0)
    paths = ledger.paths[num_indexed_parts:]
    if num_indexed_parts:
        filters_df = state.read(BLOOM_FILTERS_TABLE)
        if num_indexed_parts > _MERGE_FAN_IN**2 or not is_broadcastable(filters_df):
            filters_df = filters_df.filter(
                build_lsn_range_filter(transactions_df, "low", "high")
            )
        paths += tuple(
            f"{state.folder.path}/{file}"
            for file in _find_candidate_files(filters_df, transactions_df)
        )
    if not paths and ledger.unwritten is None:
        return None
    return Parts(ledger.schema, paths, ledger.unwritten).read(state.spark)


def with_bloom_filters(state: State) -> State:
    """Add Bloom filters for written ledger parts that have none yet. The filters are published with the state.

    Filters use tiered compaction: every eight parts in a tier are merged into one part in the next. This keeps
    the file count low as micro-batches accumulate, and rewrites each filter only a logarithmic number of times.
    """
    ledger = state.tables.get("ledger")
    num_indexed_parts = state.facts.get("filtered_parts", 0)
    if ledger is None or num_indexed_parts == len(ledger.paths):
        return state
    new_filters_df = _build_bloom_filters(
        Parts(ledger.schema, ledger.paths[num_indexed_parts:]).read(state.spark)
    )
    paths = state.tables[BLOOM_FILTERS_TABLE].paths if num_indexed_parts else ()
    num_writes = state.facts.get("filter_writes", 0) + 1
    num_retained_parts, carry = len(paths), num_writes
    while carry % _MERGE_FAN_IN == 0:
        num_retained_parts = num_retained_parts - (_MERGE_FAN_IN - 1)
        carry = carry // _MERGE_FAN_IN
    merged_df = Parts(
        new_filters_df.schema, paths[num_retained_parts:], new_filters_df
    ).read(state.spark)
    if num_retained_parts < len(paths):
        merged_df = merged_df.repartition("file")
    filter_parts = Parts(
        new_filters_df.schema,
        paths[:num_retained_parts],
        merged_df.sortWithinPartitions("low", "file"),
    )
    return state.replace(**{BLOOM_FILTERS_TABLE: filter_parts}).note(
        filtered_parts=len(ledger.paths), filter_writes=num_writes
    )


def compact_ledger(state: State) -> State:
    """Compact a job's ledger into one sorted part and rebuild its Bloom filters. Safe while a stream is running."""
    [ledger] = state.write(
        ledger=state.read("ledger").orderBy(*TRANSACTION_KEY_COLUMNS)
    )
    [filter_parts] = state.write(
        **{
            BLOOM_FILTERS_TABLE: _build_bloom_filters(
                ledger.read(state.spark)
            ).sortWithinPartitions("low", "file")
        }
    )

    def apply_compaction(latest_state: State) -> State:
        compacted_state = latest_state.replace(
            ledger=ledger + latest_state.appended_since(state, "ledger"),
            **{BLOOM_FILTERS_TABLE: filter_parts},
        )
        return compacted_state.note(filtered_parts=1, filter_writes=0)

    return state.update(apply_compaction)


def _with_bloom_bits(transactions_df: DataFrame) -> DataFrame:
    """Add each transaction's ``block`` index (its hash modulo ``blocks``) and a two-bit mask for each word."""

    def build_bit_expr(seed: int, word: int) -> str:
        return (
            f"shiftleft(1L, int(shiftright(xxhash64(hashed, {seed}), {6 * word}) & 63))"
        )

    return transactions_df.withColumn(
        "hashed", F.xxhash64(*TRANSACTION_KEY_COLUMNS)
    ).selectExpr(
        "*",
        "hashed & (blocks - 1) as block",
        *(
            f"{build_bit_expr(1, word)} | {build_bit_expr(2, word)} as bits_{word}"
            for word in _WORD_INDEXES
        ),
    )


def _build_bloom_filters(entries_df: DataFrame) -> DataFrame:
    """Build the Bloom filter blocks for each file, along with the file's min and max LSN strings."""
    file_window = "over (partition by file)"
    with_stats_df = entries_df.selectExpr(
        *TRANSACTION_KEY_COLUMNS, f"{FILE_PATH_EXPR} as file"
    ).selectExpr(
        "*",
        f"min(lsn) {file_window} as low",
        f"max(lsn) {file_window} as high",
        f"shiftleft(1L, int(greatest(ceil(log2(count(*) {file_window} / {_ENTRIES_PER_BLOCK})), 0))) as blocks",
    )
    word_aggs = (
        F.expr(f"bit_or(bits_{word}) as word_{word}") for word in _WORD_INDEXES
    )
    return (
        _with_bloom_bits(with_stats_df)
        .groupBy("file", "low", "high", "blocks", "block")
        .agg(*word_aggs)
    )


def _find_candidate_files(
    filters_df: DataFrame, transactions_df: DataFrame
) -> list[str]:
    # Filter sizes are powers of two, so each transaction needs only a few probes regardless of the file count.
    filter_sizes = filters_df.agg(F.collect_set("blocks")).scalar()
    probes_df = transactions_df.select(
        *TRANSACTION_KEY_COLUMNS, filter_sizes.alias("sizes")
    ).select(*TRANSACTION_KEY_COLUMNS, F.explode("sizes").alias("blocks"))
    all_bits_set = " and ".join(
        f"word_{word} & bits_{word} = bits_{word}" for word in _WORD_INDEXES
    )
    matches_df = (
        _with_bloom_bits(probes_df)
        .join(filters_df, ["blocks", "block"])
        .filter(f"lsn between low and high and {all_bits_set}")
    )
    return sorted(row.file for row in matches_df.select("file").distinct().collect())
