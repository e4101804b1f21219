"""Test edit-distance neighbors against brute force, and canonical forms and roots against a Python reference."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lockstep.llm import queries, spelling
from lockstep.llm.fm_index import WordIndex
from tests.builders import row_multiset, table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    fold,
    no_documents,
    make_edge_case_documents,
)

WORDS_SCHEMA = "word string, n bigint"

word_strategy = st.text("ab\x00é😀", min_size=1, max_size=4) | st.text(
    "ab", min_size=1, max_size=7
)


def is_one_edit_apart(left, right):
    left, right = sorted((left, right), key=len)
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    return len(right) == len(left) + 1 and any(
        right[:pos] + right[pos + 1 :] == left for pos in range(len(right))
    )


def extract_words(text):
    return re.findall("[A-Za-z\u00c0-\u00ff]+", fold(text))


def reference_groups(occurrences, min_length=6, min_count=5, ratio=5):
    """Group spelling variants. Words one edit apart share a symmetric-delete key, so only compare within each key."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    deletion_index = defaultdict(set)
    neighbors = defaultdict(set)
    for word in counts:
        for pos in range(len(word) + 1):
            deletion_index[word[:pos] + word[pos + 1 :]].add(word)
    for left, right in (
        pair
        for words in deletion_index.values()
        for pair in product(words, words)
        if is_one_edit_apart(*pair)
    ):
        neighbors[left].add(right)
    top_neighbors = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbors.items()
    }
    canonical_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(canonical_forms[word]) if word in canonical_forms else word

    return Counter(
        (
            w,
            canonical_forms.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(canonical_forms.get(w)),
        )
        for w, n in counts.items()
    )


@settings(deadline=None, database=None, max_examples=200)
@given(st.sets(word_strategy, min_size=1), st.data())
def test_search_finds_each_neighbor_once_for_any_range_split(words, data):
    words, searches = sorted(words), []
    for word_id, word in enumerate(words):
        boundaries = sorted(
            {
                0,
                len(word) + 1,
                *data.draw(st.sets(st.integers(0, len(word)), max_size=2)),
            }
        )
        searches += [
            (word_id, low, high) for low, high in zip(boundaries, boundaries[1:])
        ]
    actual = [
        (words[i], words[j])
        for i, j in zip(*WordIndex(words).neighbours(*np.array(searches).T))
    ]
    assert sorted(actual) == [
        pair
        for pair in product(words, words)
        if len(pair[0]) <= len(pair[1]) and is_one_edit_apart(*pair)
    ]


@pytest.mark.parametrize("shard_words", [spelling.SHARD_WORDS, 40])
def test_sharding_words_with_common_prefix_or_suffix_preserves_all_pairs(
    spark, at_scale, shard_words
):
    rng = random.Random(0)
    stems = ("".join(rng.choices("abé", k=rng.randint(3, 6))) for _ in range(500))
    words = sorted(
        {rng.choice([stem, f"common{stem}", f"{stem}common"]) for stem in stems}
        | {"a", "b", "ab"}
    )
    actual = spelling.find_near_pairs(
        table(spark, [(word, 1) for word in words], WORDS_SCHEMA), shard_words
    ).collect()
    expected = [pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)]
    assert sorted(tuple(sorted((row.word, row.other))) for row in actual) == expected


def test_canonical_forms_break_ties_by_code_point_and_roots_resolve_transitively(spark):
    chain = [("x" + "y" * length, 5**length) for length in range(7)]
    rows = [
        *chain,
        ("bat", 1),
        ("bat", 1),
        ("cat", 10),
        ("éat", 10),
        ("bait", 2),
        (None, 9),
        ("", 9),
        ("rat", None),
    ]
    actual = {
        row.word: row[1:]
        for row in spelling.group_variants(table(spark, rows, WORDS_SCHEMA)).collect()
    }
    assert actual.pop("bat") == ("cat", "cat", 2, 3, 10) and actual.pop("bait") == (
        None,
        "bait",
        2,
        1,
        None,
    )
    roots = {word: root for word, (_, root, *_) in actual.items()}
    assert roots == {word: "xyyyyyy" for word, _ in chain} | {
        "cat": "cat",
        "éat": "éat",
    }


def test_handles_edge_case_rows_very_long_words_and_empty_input(spark):
    words = [word for _, text, *_ in EDGE_CASE_ROWS for word in extract_words(text)]
    assert row_multiset(
        spelling.find_spelling_variants(make_edge_case_documents(spark), 2, 2, 2)
    ) == reference_groups(words, 2, 2, 2)
    long_word = "ab" * 1500
    huge_word = "z" * 1_000_000
    result_df = spelling.find_spelling_variants(
        make_documents(spark, [f"{long_word} " * 5, f"{long_word}C {huge_word}"]),
        min_count=1,
    )
    lengths_df = result_df.selectExpr("length(word)", "length(form)")
    assert sorted(row_multiset(lengths_df)) == [
        (3000, None),
        (3001, 3000),
        (len(huge_word), None),
    ]
    assert spelling.find_spelling_variants(no_documents(spark)).isEmpty()


def test_spelling_groups_match_reference_on_sample_documents(spark, data_dir, duck):
    words = [
        word
        for (text,) in duck.sql("select text from documents").fetchall()
        for word in extract_words(text)
    ]
    assert (
        row_multiset(queries.group_spellings(spark, data_dir))
        == reference_groups(words)
        != {}
    )
