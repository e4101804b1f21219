"""Tests that phrase counts and collocations match a brute-force Python reference implementation."""

import random
import re
from collections import Counter
from itertools import repeat

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lockstep.llm import phrase_candidates, phrases, queries, queries_sql
from lockstep.llm.batches import sizes_to_offsets
from lockstep.llm.collocations import find_collocations, score_phrases
from lockstep.llm.double_array import ROOT, DoubleArray
from tests.builders import row_multiset, table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    fold,
    no_documents,
    make_edge_case_documents,
    generate_text,
)

TEXTS_SCHEMA = "lang string, text string"


def reference_counts(rows, min_count, max_words):
    counts = Counter()
    for lang, text in rows:
        for words in (
            re.findall(r"[^ \t]+", clause)
            for clause in re.split(r"[.,;:!?\n-\r]", fold(text))
        ):
            spans = (
                (start, size)
                for start in range(len(words))
                for size in range(min(max_words, len(words) - start) + 1)
            )
            counts.update(
                ("und" if lang is None else lang, " ".join(words[start : start + size]))
                for start, size in spans
            )
    return {
        key: count for key, count in counts.items() if count >= min_count or not key[1]
    }


def reference_collocations(rows, min_count, max_words, percent, top_k):
    counts = reference_counts(rows, min_count, max_words)
    scored = []
    candidates = [
        (lang, phrase, count)
        for (lang, phrase), count in counts.items()
        if " " in phrase
    ]
    for lang, phrase, count in candidates:
        others = (
            (other, other_count)
            for other_lang, other, other_count in candidates
            if other_lang == lang and other != phrase
        )
        if not any(
            f" {phrase} " in f" {other} " and 100 * other_count >= percent * count
            for other, other_count in others
        ):
            words, total_words = phrase.split(" "), counts[lang, ""]
            split_counts = [
                [counts[lang, " ".join(part)] for part in (words[:k], words[k:])]
                for k in range(1, len(words))
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 1000 * count * total_words // (pair[0] * pair[1]),
            )
            scored.append(
                (
                    lang,
                    phrase,
                    count,
                    left,
                    right,
                    total_words,
                    1000 * count * total_words // (left * right),
                )
            )
    ranks = Counter()
    for lang, *row in sorted(
        scored, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= top_k:
            yield lang, ranks[lang], *row


def counted(df):
    return {(row.lang, row.phrase): row["count"] for row in df.collect()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    idioms = [
        "Once upon\ta  time",
        "upon a hill",
        "ha ha ha ha ha ha ha",
        "É é\u00a0x en",
        "a b.c d\ve f",
    ]
    texts = (
        f"{generate_text(seed, 9, 12)} {rng.choice(idioms)}, {generate_text(-seed, 40, 700)}"
        for seed in range(300)
    )
    return [(rng.choice(["en", "en", "", None, "und"]), text) for text in texts]


@settings(deadline=None, database=None, max_examples=100)
@given(
    st.lists(st.binary(max_size=4), unique=True, max_size=60),
    st.lists(st.binary(max_size=4), max_size=9),
)
def test_double_array_trie_accepts_exactly_key_prefixes(keys, extra_probes):
    trie, terminal_states = DoubleArray.build(
        np.frombuffer(b"".join(keys), np.uint8), sizes_to_offsets(list(map(len, keys)))
    )
    for probe in [
        *keys,
        *extra_probes,
        *(key + suffix for key, suffix in zip(keys, extra_probes)),
    ]:
        state, is_prefix = np.array([ROOT]), True
        for label in probe:
            state, has_transition = trie.step(state, np.array([label]))
            is_prefix &= bool(has_transition[0])
        assert is_prefix == (not probe or any(key.startswith(probe) for key in keys))
        assert [
            key
            for key, terminal in zip(keys, terminal_states)
            if is_prefix and terminal == state[0]
        ] == [probe] * (probe in keys)


@pytest.mark.parametrize(
    "plan",
    [{}, {"trie_bytes": 30_000}, {"trie_bytes": 1}],
    ids=["one trie", "several", "none"],
)
def test_counts_are_exact_for_any_number_of_tries(spark, rows, plan):
    counts_df = phrases.count_phrases(
        table(spark, rows, TEXTS_SCHEMA).repartition(3), 4, 4, **plan
    )
    assert counted(counts_df) == reference_counts(rows, 4, 4)


def test_saturated_prefilters_drop_no_phrases_and_counts_come_from_tries(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(phrase_candidates, "_MAX_SIEVE_WORDS", 2)
    docs_df = table(spark, rows, TEXTS_SCHEMA).repartition(2)
    assert counted(phrases.count_phrases(docs_df, 4, 2)) == reference_counts(rows, 4, 2)
    monkeypatch.setattr(
        phrases,
        "_count_with_tries",
        lambda *_: table(spark, [], "serial bigint, count bigint"),
    )
    assert phrases.count_phrases(docs_df, 4, 1).isEmpty()


def test_counts_words_separately_when_truncated_hashes_collide(spark):
    words = [b"w%d" % i for i in range(60_000)]
    hashes = (
        phrase_candidates._hash_words(
            repeat(phrase_candidates._language_seed("en")), words
        )
        & phrase_candidates._WORD_MASK
    )
    [(colliding_hash, _)] = Counter(hashes.tolist()).most_common(1)
    word_a, word_b = (
        words[i].decode() for i in np.flatnonzero(hashes == colliding_hash)
    )
    rows = [("en", f"the {word_a}. " * 5 + f"the {word_b}. " * 2 + f"{word_b}. " * 2)]
    assert counted(
        phrases.count_phrases(table(spark, rows, TEXTS_SCHEMA), 4, 2)
    ) == reference_counts(rows, 4, 2)


@pytest.mark.parametrize(("percent", "top"), [(100, 1000), (60, 7)])
def test_scoring_subphrase_filtering_and_ranking_match_reference(
    spark, rows, at_scale, percent, top
):
    collocations_df = find_collocations(
        table(spark, rows, TEXTS_SCHEMA).repartition(2), 4, 5, percent, top
    )
    assert (
        row_multiset(collocations_df)
        == Counter(reference_collocations(rows, 4, 5, percent, top))
        != {}
    )


def test_scores_are_exact_when_products_overflow_int64(spark):
    count = 10**13 + 1
    left = 3 * 10**13 + 3
    right = 7 * 10**13 + 1
    total_words = 21 * 10**13 + 2
    counts = [
        ("en", "of the", count),
        ("en", "of", left),
        ("en", "the", right),
        ("en", "", total_words),
    ]
    [scored] = score_phrases(
        table(spark, counts, "lang string, phrase string, count bigint")
    ).collect()
    assert scored.score == 1000 * count * total_words // (left * right) == 999


def test_handles_edge_case_rows_long_text_and_empty_input(spark):
    rows = [(lang, text) for _, text, lang, *_ in EDGE_CASE_ROWS]
    assert row_multiset(
        find_collocations(make_edge_case_documents(spark), min_count=2)
    ) == Counter(reference_collocations(rows, 2, 5, 100, 2000))
    long_text_df = table(spark, [("en", "ha " * 1_500_000), ("en", None)], TEXTS_SCHEMA)
    expected = {
        ("en", ""): 1_500_000,
        ("en", "ha"): 1_500_000,
        ("en", "ha ha"): 1_499_999,
    }
    assert counted(phrases.count_phrases(long_text_df, 100, 2)) == expected
    assert find_collocations(no_documents(spark)).isEmpty()


def test_mine_collocations_matches_reference_sql(spark, data_dir, duck):
    result = queries.mine_collocations(spark, data_dir).toArrow()
    expected = duck.sql(queries_sql.COLLOCATIONS).to_arrow_table()
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert row_multiset(result) == row_multiset(expected) != {}
