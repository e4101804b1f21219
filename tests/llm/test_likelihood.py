"""Test lattice sums against exhaustive segmentation, and token counts against a pure-Python reference."""

import math
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from lockstep.llm import likelihood
from lockstep.llm.lattice import PieceModel
from lockstep.llm.queries import PIECES_FILE, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    no_documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)


@pytest.fixture(scope="module")
def vocabulary():
    return PieceModel.load(tokenizer_path(PIECES_FILE))


def segmentations(word_bytes, piece_ids):
    if not word_bytes:
        yield []
    for end in range(1, len(word_bytes) + 1):
        if word_bytes[:end] in piece_ids:
            yield from (
                [piece_ids[word_bytes[:end]], *rest]
                for rest in segmentations(word_bytes[end:], piece_ids)
            )


def test_forward_backward_matches_exhaustive_segmentation(vocabulary):
    words = ["a", "unrelated", "größe", "😀▁", "tokenization"]
    counts = np.array([1, 2, 3, 4, 5])
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces)}
    log_marginals = []
    expected_counts = np.zeros(len(piece_ids))
    for word, count in zip(words, counts):
        paths = list(segmentations(f" {word}".encode(), piece_ids))
        weights = np.exp([vocabulary.log_probabilities[path].sum() for path in paths])
        log_marginals.append(math.log(weights.sum()))
        for path, weight in zip(paths, weights):
            np.add.at(expected_counts, path, count * weight / weights.sum())
    assert vocabulary.log_marginals(pa.array(words)) == pytest.approx(log_marginals)
    assert np.allclose(
        vocabulary.expected_counts(pa.array(words), counts), expected_counts
    )
    assert np.exp(vocabulary.log_probabilities).sum() + math.exp(
        vocabulary.log_end
    ) == pytest.approx(1)


def test_very_long_word_does_not_underflow(vocabulary):
    assert -math.inf < vocabulary.log_marginals(pa.array(["ab" * 20_000]))[0] < -10_000


@pytest.mark.parametrize("common_words", [0, 40])
def test_edge_case_scores_match_reference(spark, vocabulary, at_scale, common_words):
    train_texts = [
        generate_text(1, 300, vocabulary=200),
        "The SAME row,",
        None,
        "İ \x00",
        "The SAME row,",
    ]
    model = likelihood.train(make_documents(spark, train_texts), vocabulary, refits=1)
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    piece_probabilities = dict(
        zip(model.pieces.pieces, np.exp(model.pieces.log_probabilities))
    )

    @cache
    def marginal(suffix):
        terms = (
            piece_probabilities.get(suffix[:end], 0) * marginal(suffix[end:])
            for end in range(1, len(suffix) + 1)
        )
        return sum(terms) if suffix else 1

    expected = []
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        lattice_score = sum(
            math.log10(marginal(f" {word}".encode())) for word in split_words(text)
        )
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                base_score,
                lattice_score + model.pieces.log_end / math.log(10),
            )
        )
    actual = model.score(make_edge_case_documents(spark), common_words).collect()
    for row, expected_row in zip(
        *(sorted(rows, key=lambda row: str(row[:2])) for rows in (actual, expected)),
        strict=True,
    ):
        assert tuple(row) == pytest.approx(expected_row)


def test_training_improves_in_domain_score_and_ranks_it_above_noise(spark, vocabulary):
    held_out_text = generate_text(2, 200)
    docs = make_documents(
        spark, [held_out_text, " ".join(word[::-1] for word in held_out_text.split())]
    )
    untrained = likelihood.train(no_documents(spark), vocabulary)
    trained = likelihood.train(
        make_documents(spark, [generate_text(1, 20_000)]), vocabulary
    )
    (untrained_score, _), (trained_score, noise_score) = (
        [row.score for row in sorted(m.score(docs).collect())]
        for m in (untrained, trained)
    )
    assert trained_score > untrained_score and trained_score > noise_score
    assert trained.score(no_documents(spark)).count() == 0
