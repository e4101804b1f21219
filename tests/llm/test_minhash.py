"""Test that MinHash fingerprints give unbiased Jaccard similarity estimates for both long and very short texts."""

from statistics import mean

import pytest
from pyspark.sql import functions as F

from lockstep.llm.minhash import MinHash
from lockstep.workspace import stage
from tests.builders import table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    mutate_text,
    no_documents,
    make_edge_case_documents,
    generate_text,
    shingles_of,
    spark_xxhash,
)


def estimation_errors(spark, minhash, pairs):
    pairs_df = stage(table(spark, pairs, "one string, other string"))
    similarity_col = minhash.similarity(
        minhash.fingerprint(F.col("one")), minhash.fingerprint(F.col("other"))
    )
    scored_pairs = [
        (*map(shingles_of, row[:2]), row[2])
        for row in pairs_df.select("*", similarity_col).collect()
    ]
    return [
        estimate - len(left & right) / len(left | right)
        for left, right, estimate in scored_pairs
    ]


@pytest.mark.parametrize(
    "minhash",
    [MinHash(), MinHash(bins=512, bits=1), MinHash(bins=128, bits=16)],
    ids=str,
)
@pytest.mark.parametrize(("length", "changes"), [(16, 1), (150, 10), (2000, 60)])
def test_estimates_are_accurate_and_unbiased(spark, minhash, length, changes):
    texts = [generate_text(seed, length) for seed in range(40)]
    errors = estimation_errors(
        spark,
        minhash,
        [(text, mutate_text(text, seed, changes)) for seed, text in enumerate(texts)],
    )
    assert abs(mean(errors)) < 0.03
    assert max(map(abs, errors)) < 0.2


def test_fingerprint_matches_reference_one_permutation_minhash(spark):
    """With 64 bins of 4 bits, each bin is one hexadecimal digit."""
    probes_df = spark.range(64).selectExpr(
        "transform(sequence(0, 7), turn -> pmod(hash(int(id), turn), 64))"
    )
    probes = [row[0] for row in probes_df.collect()]

    def generate_reference_digits(text):
        hashes = sorted(
            (
                spark_xxhash(*shingle) & (2**63 - 2)
                for shingle in shingles_of(text) or [()]
            ),
            reverse=True,
        )
        min_hash_by_bin = {hash_value >> 57: hash_value for hash_value in hashes}
        for bin_index in range(64):
            fallback_bins = sorted(
                min_hash_by_bin,
                key=lambda source_bin: spark_xxhash((bin_index, 4), (source_bin, 8))
                ^ 2**63,
            )
            source_bin = next(
                candidate
                for candidate in [bin_index, *probes[bin_index], *fallback_bins]
                if candidate in min_hash_by_bin
            )
            yield f"{spark_xxhash((bin_index, 4), (min_hash_by_bin[source_bin], 8)) & 15:x}"

    texts = [
        "",
        "two Words",
        generate_text(1, 12),
        generate_text(2, 70),
        generate_text(3, 3000),
    ]
    minhash = MinHash(bins=64)
    result_df = make_documents(spark, texts).select(
        minhash.to_hex(minhash.fingerprint(F.col("text")))
    )
    assert [row[0] for row in result_df.collect()] == [
        "".join(generate_reference_digits(text)) for text in texts
    ]


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        max(
            estimation_errors(
                spark, MinHash(), [(f"a{i}", f"b{i}") for i in range(100)]
            )
        )
        < 0.1
    )


def test_fingerprint_normalizes_ascii_case_whitespace_and_nulls(spark):
    minhash = MinHash()
    texts = [
        "One two\tthree four five six",
        " one TWO three\r\nfour  five six",
        None,
        "",
        " \n",
        "É",
        "é",
    ]
    fingerprints = (
        spark.range(1)
        .select(*(minhash.to_hex(minhash.fingerprint(F.lit(text))) for text in texts))
        .first()
    )
    assert (
        fingerprints[0]
        == fingerprints[1]
        != fingerprints[2]
        == fingerprints[3]
        == fingerprints[4]
        and fingerprints[5] != fingerprints[6]
    )
    assert {len(fingerprint) for fingerprint in fingerprints} == {256}


def test_fingerprint_handles_edge_case_rows_and_empty_input(spark):
    minhash = MinHash()
    fingerprint = minhash.fingerprint(F.col("text"))
    self_similarity = minhash.similarity(fingerprint, fingerprint)
    assert make_edge_case_documents(spark).select(self_similarity).collect() == [
        (1.0,)
    ] * len(EDGE_CASE_ROWS)
    assert no_documents(spark).select(self_similarity).count() == 0
    with pytest.raises(ValueError):
        MinHash(bins=100)
