"""Test that corpus-wide totals are independent of the number of blocks and shuffle rounds."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from lockstep.llm.batches import splitmix64_mix
from lockstep.llm.overlap import OVERLAP_BOUNDS_SCHEMA, OverlapBounds
from lockstep.llm.tally import BLOCK_BYTES_CONF, FAN_OUT_CONF, with_corpus_totals
from lockstep.workspace import settings
from tests.builders import row_multiset


@pytest.mark.parametrize("fan_out", ["100", "3"])
def test_multi_block_result_matches_single_block(spark, fan_out):
    rng = np.random.default_rng(0)
    shingle_sets = [
        splitmix64_mix(np.unique(rng.zipf(1.3, i % 40)).view(np.uint64)).view(np.int64)
        for i in range(120)
    ]
    block = pa.record_batch(
        {"node": range(len(shingle_sets)), "shingles": shingle_sets}
    )
    single_block_bounds = OverlapBounds(block, percent=51)
    _, inverse, counts = np.unique(
        single_block_bounds.hashes, return_inverse=True, return_counts=True
    )
    with settings(spark, {BLOCK_BYTES_CONF: "3", FAN_OUT_CONF: fan_out}):
        docs = spark.createDataFrame(pa.table(block))
        result_df = with_corpus_totals(
            docs.union(docs),
            ["node"],
            partial(OverlapBounds, percent=51),
            OVERLAP_BOUNDS_SCHEMA,
            row_bytes="1",
        )
    assert row_multiset(result_df) == row_multiset(
        pa.table(single_block_bounds.report(counts[inverse]))
    )
