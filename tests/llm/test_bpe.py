"""Tests that token IDs and decoded text match the ``tokenizers`` library for any buffer size."""

import random
import tracemalloc
from itertools import repeat

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from lockstep.llm.bpe import Tokenizer
from lockstep.llm.queries import BPE_FILE, tokenizer_path
from lockstep.llm.transducer import BYTE_ALPHABET, Transducer, sufficient_lookahead
from tests.builders import row_multiset, table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    no_documents,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module", params=[BPE_FILE, "byte_bpe_50k.json"])
def pair(request):
    path = tokenizer_path(request.param)
    return Tokenizer(path), tokenizers.Tokenizer.from_file(path)


def assert_tokenizers_match(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = tokenizer.encode_texts(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert tokenizer.decode_lists(ids) == [
        reference.decode(tokens, skip_special_tokens=False) for tokens in expected
    ]


def reference_bpe_merge(word, merges):
    tokens = " ".join(word).split()
    for left, right in merges:
        i = 0
        while i < len(tokens) - 1:
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [left + right]
            i += 1
    return tokens


def test_required_lookahead_equals_merge_chain_length():
    chain = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert (
        reference_bpe_merge("abcd", chain)[0] != reference_bpe_merge("abcde", chain)[0]
    )
    assert (sufficient_lookahead(chain), sufficient_lookahead(chain[::-1])) == (4, 1)


@pytest.mark.parametrize("seed", range(30))
def test_minimum_buffer_matches_whole_word_encoding(seed):
    rng, merges = random.Random(seed), []
    letters = "abcdefg"[: 2 + seed % 6]
    tokens = list(letters)
    for _ in range(30):
        left, right = rng.choices(tokens[: rng.randint(len(letters), len(tokens))], k=2)
        if left + right not in tokens and len(left + right) <= 2 + seed % 4:
            merges.append((left, right))
            tokens.append(left + right)
    vocab = [*BYTE_ALPHABET, *tokens[len(letters) :]]
    words = ["".join(rng.choices(letters, k=rng.randrange(150))) for _ in range(30)] + [
        "a" * 99,
        "",
    ]
    encoded = Transducer(
        {token: token_id for token_id, token in enumerate(vocab)}, merges, stride=0
    ).encode(pa.array(words))
    assert [[vocab[token_id] for token_id in ids] for ids in encoded.to_pylist()] == [
        reference_bpe_merge(w, merges) for w in words
    ]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError):
        Transducer({}, [("ab", "c"), ("a", "b")])


def test_matches_reference_on_special_tokens_long_words_and_latin_characters(pair):
    texts = [
        "",
        " ",
        "It's 12.5%, isn't IT'S?",
        "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
        "ΟΔΟΣ e\u0301 \u0301",
    ]
    texts += [
        "a" * 9001,
        "!?" * 4000,
        generate_text(1, 1500).replace(" ", ""),
        "漢字" * 1500,
    ]
    assert_tokenizers_match(
        pair, texts + [f"A{c}b 1{c}2 !{c}{c}'s{c}" for c in map(chr, range(0x300))]
    )


@settings(deadline=None, database=None, max_examples=100)
@given(st.lists(st.text(max_size=40), max_size=5))
def test_matches_reference_on_arbitrary_text(pair, texts):
    assert_tokenizers_match(pair, texts)


FRAGMENTS = [
    *"aZé1!' \n漢\u0301\u0323\u1100\u1161İ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
    "|>",
]


@pytest.mark.parametrize("seed", range(12))
def test_stream_encoding_is_independent_of_chunk_boundaries(pair, seed):
    (tokenizer, reference), rng = pair, random.Random(seed)
    text = "".join(
        rng.choice(FRAGMENTS) * rng.choice([1, 1, 1, 1, 2, 3, 150]) for _ in range(300)
    )
    boundaries = sorted(rng.choices(range(len(text)), k=len(text) // (1 + 9 * seed)))
    chunks = (
        text[start:end]
        for start, end in zip([0, *boundaries], [*boundaries, len(text)])
    )
    streamed_ids = np.concatenate(
        list(tokenizer.encode_stream(chunks, chunk_chars=1 + 40 * seed))
    )
    assert streamed_ids.tolist() == reference.encode(text, add_special_tokens=False).ids


def test_preserves_order_of_multi_chunk_and_short_texts(pair):
    word = "".join(random.Random(0).choices("etaoinshrdlu", k=200_000))
    assert_tokenizers_match(pair, ["short", word, "", generate_text(2, 20_000), "last"])
    assert_tokenizers_match(pair, [" " * 70_000])


def test_encodes_unbounded_word_incrementally_in_constant_memory(pair):
    tokenizer, peak_bytes = pair[0], []
    for num_chunks in (1, 4, 16):
        tracemalloc.start()
        token_counts = [
            len(ids)
            for ids in tokenizer.encode_stream(
                repeat("qx" * 1500, num_chunks), chunk_chars=3000
            )
        ]
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert all(token_counts[2:]) and peak_bytes[2] < 1.25 * peak_bytes[1] < 2 << 20


def test_stream_decoding_buffers_incomplete_multibyte_characters(pair):
    tokenizer, reference = pair
    ids = np.array(reference.encode("𝔘nï 漢", add_special_tokens=False).ids)
    decoded_chunks = list(
        tokenizer.decode_stream(np.split(ids, len(ids)), readable=True)
    )
    assert decoded_chunks[0] == "" and "".join(decoded_chunks).rstrip() == "𝔘nï 漢"
    assert "".join(tokenizer.decode_stream([ids[:1]], readable=True)) == "\ufffd"
    random_ids = [
        random.Random(seed).choices([*range(300), 49_407, 99_999], k=30)
        for seed in range(50)
    ]
    assert tokenizer.decode_lists(pa.array(random_ids)) == [
        reference.decode(ids, skip_special_tokens=False) for ids in random_ids
    ]


def test_encodes_and_decodes_edge_case_rows_in_spark(spark, pair):
    tokenizer, reference = pair
    expected_ids = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    encoded_df = tokenizer.encode(make_edge_case_documents(spark))
    assert row_multiset(encoded_df) == row_multiset(
        table(spark, expected_ids, encoded_df.schema)
    )
    expected_texts = [
        (doc_id, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected_ids
    ]
    decoded_df = tokenizer.decode(
        table(spark, [*expected_ids, (8, None), (9, [None, -1])], encoded_df.schema)
    )
    assert row_multiset(decoded_df) == row_multiset(
        table(spark, [*expected_texts, (8, ""), (9, "")], decoded_df.schema)
    )
    assert tokenizer.encode(no_documents(spark), decoded=True).count() == 0
