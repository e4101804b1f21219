"""Compute the corpus-wide count of every feature in every document.

Exploding to one row per feature, aggregating and joining back would shuffle many times the corpus size.
Instead, documents are hash-partitioned into *blocks* of a few megabytes, and features into the same
number of *buckets*. Each block sends each distinct feature to its bucket once, as a packed four-byte tag
and a count. The bucket sums the counts and returns the totals in request order.

With very many blocks, requests are routed over multiple *hops*. Each hop replaces one digit of the sender
id with that digit of the bucket id, and merges incoming requests before forwarding them. This keeps
messages large, and no task receives a feature more than ``fanOut`` times, even if it is in every document.

Features whose tags collide within a bucket are counted together. A total may therefore overcount
but never undercounts, and every occurrence of a feature gets the same total.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm.batches import (
    Columns,
    arrow_schema,
    table_to_batch,
    flatten_strings,
    run_lengths,
    run_starts,
    ship_library,
    to_batch,
)

BLOCK_BYTES_CONF = "spark.lockstep.llm.blockBytes"
FAN_OUT_CONF = "spark.lockstep.llm.fanOut"

_REQUESTS_SCHEMA = "sender bigint, receiver bigint, addresses binary, counts binary"
_RESPONSES_SCHEMA = "sender bigint, receiver bigint, totals binary"
_BLOCKS_PER_TASK = 8
_HIGH_HALF_SHIFT = np.uint64(32)
_LOW_HALF_MASK = np.uint64(0xFFFFFFFF)
_COUNT_DTYPE = np.dtype("<u4")


class Features(Protocol):
    """Features extracted from one block of documents."""

    hashes: np.ndarray

    def report(self, totals: np.ndarray) -> Columns:
        """Build the block's output from the corpus-wide total for each of the well-mixed 64-bit ``hashes``."""


def with_corpus_totals(
    docs: DataFrame,
    key_cols: list[str],
    extract_features: Callable[[pa.RecordBatch], Features],
    schema: str,
    row_bytes: str = "octet_length(text)",
) -> DataFrame:
    """Deduplicate ``docs`` on ``key_cols`` and return the combined ``Features.report`` output of all blocks.

    The block count is derived from the sum of ``row_bytes``, so block size does not grow with the corpus.
    """
    spark = docs.sparkSession
    ship_library(spark)
    total_bytes = docs.selectExpr(f"sum({row_bytes})").first()[0] or 1
    min_blocks = math.ceil(
        total_bytes / int(spark.conf.get(BLOCK_BYTES_CONF, str(3 << 20)))
    )
    hops = max(
        math.ceil(math.log(min_blocks, int(spark.conf.get(FAN_OUT_CONF, "16384")))), 1
    )
    radix = math.ceil(min_blocks ** (1 / hops))
    first_hop = _RoutingHop(radix, radix ** (hops - 1), radix**hops)
    num_blocks = radix**hops
    output_schema = arrow_schema(schema)
    blocks = docs.withColumn("block", F.pmod(F.xxhash64(*key_cols), F.lit(num_blocks)))
    blocks = (
        _repartition_by_block(blocks, "block", num_blocks)
        .dropDuplicates(["block", *key_cols])
        .groupBy("block")
    )

    def build_requests(block: pa.Table) -> pa.Table:
        addresses = np.sort(
            _hashes_to_addresses(
                extract_features(table_to_batch(block)).hashes, num_blocks
            )
        )
        starts = run_starts(addresses)
        return first_hop.questions(
            block["block"][0].as_py(),
            addresses[starts],
            run_lengths(starts, len(addresses)),
        )

    def build_report(block: pa.Table, responses: pa.Table) -> pa.Table:
        features = extract_features(table_to_batch(block))
        inverse = np.unique(
            _hashes_to_addresses(features.hashes, num_blocks), return_inverse=True
        )[1]
        return pa.table(
            to_batch(
                features.report(_unpack_totals(responses)[inverse].astype(np.int64)),
                output_schema,
            )
        )

    responses = first_hop.answers(blocks.applyInArrow(build_requests, _REQUESTS_SCHEMA))
    return blocks.cogroup(responses.groupBy("sender")).applyInArrow(
        build_report, schema
    )


def _repartition_by_block(df: DataFrame, block_col: str, num_blocks: int) -> DataFrame:
    """Repartition by ``block_col``, exceeding the session's shuffle partitions if needed to bound task size."""
    num_partitions = math.ceil(num_blocks / _BLOCKS_PER_TASK)
    shuffle_partitions = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return (
        df.repartition(num_partitions, block_col)
        if num_partitions > int(shuffle_partitions)
        else df.repartition(block_col)
    )


def _hashes_to_addresses(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack each feature's bucket id into the high 32 bits and its tag within the bucket into the low 32 bits."""
    return ((hashes >> _HIGH_HALF_SHIFT) * np.uint64(num_buckets)) & ~_LOW_HALF_MASK | (
        hashes & _LOW_HALF_MASK
    )


@dataclass(frozen=True)
class _RoutingHop:
    """A routing step that sets the digit with place value ``unit`` in base-``radix`` ids below ``blocks``."""

    radix: int
    unit: int
    blocks: int

    @property
    def _address_type(self) -> np.dtype:
        """The packed address dtype. The last hop reaches the bucket itself, so only the 32-bit tag is needed."""
        return np.dtype("<u4" if self.unit == 1 else "<u8")

    def questions(
        self, sender: int, addresses: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build one request per receiver. ``addresses`` must be distinct and sorted in ascending order."""
        prefixes = (addresses >> _HIGH_HALF_SHIFT).view(np.int64) // self.unit
        starts = run_starts(prefixes)
        offsets = np.append(starts, len(addresses))
        return pa.table(
            {
                "sender": np.full(len(starts), sender),
                "receiver": sender
                + (prefixes[starts] % self.radix - sender // self.unit % self.radix)
                * self.unit,
                "addresses": _pack(addresses, offsets, self._address_type),
                "counts": _pack(counts, offsets, _COUNT_DTYPE),
            }
        )

    def answers(self, requests_df: DataFrame) -> DataFrame:
        by_receiver = _repartition_by_block(
            requests_df, "receiver", self.blocks
        ).groupBy("receiver")
        if self.unit == 1:
            return by_receiver.applyInArrow(
                lambda requests: self._answer(requests), _RESPONSES_SCHEMA
            )
        next_hop = _RoutingHop(self.radix, self.unit // self.radix, self.blocks)
        forwarded = by_receiver.applyInArrow(
            lambda requests: self._pass_on(requests, next_hop), _REQUESTS_SCHEMA
        )
        cogrouped = by_receiver.cogroup(next_hop.answers(forwarded).groupBy("sender"))
        return cogrouped.applyInArrow(
            lambda requests, responses: self._answer(
                requests, _unpack_totals(responses)
            ),
            _RESPONSES_SCHEMA,
        )

    def _merge(
        self, requests: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct addresses, their summed counts, the inverse indices and the request offsets."""
        addresses, offsets = _unpack(requests["addresses"], self._address_type)
        distinct, inverse = np.unique(addresses, return_inverse=True)
        counts = np.minimum(
            np.bincount(inverse, _unpack(requests["counts"], _COUNT_DTYPE)[0]),
            float(_LOW_HALF_MASK),
        )
        return distinct, counts, inverse, offsets

    def _pass_on(self, requests: pa.Table, next_hop: _RoutingHop) -> pa.Table:
        return next_hop.questions(
            requests["receiver"][0].as_py(), *self._merge(requests)[:2]
        )

    def _answer(self, requests: pa.Table, totals: np.ndarray | None = None) -> pa.Table:
        _, counts, inverse, offsets = self._merge(requests)
        packed = _pack(
            (counts if totals is None else totals)[inverse], offsets, _COUNT_DTYPE
        )
        return requests.select(["sender", "receiver"]).append_column("totals", packed)


def _unpack_totals(responses: pa.Table) -> np.ndarray:
    return _unpack(responses.sort_by("receiver")["totals"], _COUNT_DTYPE)[0]


def _pack(values: np.ndarray, offsets: np.ndarray, dtype: np.dtype) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * dtype.itemsize).astype(np.int32)),
        pa.py_buffer(values.astype(dtype)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack(packed: pa.ChunkedArray, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_strings(packed.combine_chunks())
    return data.view(dtype), offsets // dtype.itemsize
