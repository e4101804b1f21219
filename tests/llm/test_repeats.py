"""Test suffix arrays against naive sorting, and substring deduplication against a sliding-window reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lockstep.llm import repeats
from lockstep.llm.batches import arrow_schema, sizes_to_offsets, to_batch
from lockstep.llm.repeats import remove_repeats
from lockstep.llm.suffix_array import build_suffix_arrays
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    mutate_text,
    no_documents,
    make_edge_case_documents,
    generate_text,
)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.binary(max_size=30)
        | st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes),
        max_size=5,
    )
)
def test_suffix_arrays_match_sorted_suffixes(texts):
    offsets = sizes_to_offsets([len(text) for text in texts])
    expected = [
        start + pos
        for start, text in zip(offsets, texts)
        for pos in sorted(range(len(text)), key=lambda pos: text[pos:])
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


def reference_remove_repeats(texts, length):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def collect_results(df):
    return [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in df.collect()
    ]


@pytest.mark.parametrize("shard_passages", [48, 2])
def test_duplicates_shared_passages_and_periodic_texts_match_reference(
    spark, in_many_blocks, shard_passages
):
    base = generate_text(1, 200)
    passage = generate_text(2, 40)
    line = generate_text(3, 9)
    texts = [base] * 60 + [mutate_text(base, seed, 3) for seed in range(20)]
    texts += [
        f"{generate_text(seed, seed % 17)} {passage} {generate_text(-seed, seed % 5)}"
        for seed in range(10, 80)
    ]
    texts += [
        f"{generate_text(seed, 20)} {line} {generate_text(seed % 7 + 500, 20)}"
        for seed in range(100, 170)
    ]
    texts += ["a" * 99, "a" * 100, "a" * 101, "a" * 900, "ab" * 300, "é" * 51]
    texts += [passage[:50], passage[50:], generate_text(4, 9000) * 2]
    random.Random(0).shuffle(texts)
    texts_by_id = {i * 7 - 300: text for i, text in enumerate(texts)}
    result_df = remove_repeats(
        make_documents(spark, texts_by_id), shard_passages=shard_passages
    )
    assert sorted(collect_results(result_df)) == list(
        reference_remove_repeats(texts_by_id, 100)
    )


@pytest.mark.parametrize(("length", "shard_passages"), [(1, 48), (13, 10_000), (13, 4)])
def test_random_binary_alphabet_texts_match_reference(spark, length, shard_passages):
    rng = random.Random(length)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randrange(90))) for doc_id in range(50)
    }
    result_df = remove_repeats(make_documents(spark, texts), length, shard_passages)
    assert sorted(collect_results(result_df)) == list(
        reference_remove_repeats(texts, length)
    )


def test_interrupted_periodic_runs_across_chunks_match_reference(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_STRETCH_WINDOWS", 777)
    rng = random.Random(0)
    units = ["=", " ", "ab", "abc" * 12 + "x", generate_text(1, 9), "é"]
    runs = [
        rng.choice(units) * rng.randrange(160) + generate_text(seed, seed % 3)
        for seed in range(90)
    ]
    texts = {doc_id: "".join(runs[doc_id::3]) for doc_id in range(3)}
    assert sorted(
        collect_results(remove_repeats(make_documents(spark, texts)))
    ) == list(reference_remove_repeats(texts, 100))


def test_30_mb_periodic_texts_reduce_to_one_period(spark):
    size = 30_000_000
    docs = spark.range(2).selectExpr(
        "id as doc_id", f"repeat(if(id = 0, '=====', 'ab-ab'), {size // 5}) as text"
    )
    assert sorted(collect_results(remove_repeats(docs))) == [
        (0, size, [(1, size)], b"="),
        (1, size, [(5, size)], b"ab-ab"),
    ]


@pytest.mark.parametrize(
    ("unit", "growth"), [(b"=", 0.05), (b"ab-", 0.05), (b" " * 99 + b"\n", 30)]
)
def test_report_size_is_bounded_for_repetitive_text(spark, unit, growth):
    block = pa.record_batch(
        {"rank": [0], "tie": [0], "start": [0], "text": [unit * (300_000 // len(unit))]}
    )
    passages = repeats._Passages(block, 100)
    report = to_batch(
        passages.report(np.full(len(passages.hashes), 2)),
        arrow_schema(repeats._CHAINS_SCHEMA),
    )
    assert report.nbytes < growth * block.nbytes


def test_edge_case_rows_each_get_a_result_and_duplicate_rows_do_not_match_each_other(
    spark,
):
    expected = [
        next(reference_remove_repeats({doc_id: text}, 100))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert sorted(
        collect_results(remove_repeats(make_edge_case_documents(spark))), key=str
    ) == sorted(expected, key=str)
    assert remove_repeats(no_documents(spark)).count() == 0
