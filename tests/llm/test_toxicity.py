"""Tests for toxicity detection on unseen documents and counterfactual training on neutral identity mentions."""

import math
import random
import string
from collections import Counter
from functools import reduce

import pytest
import regex
import xxhash

from lockstep.llm import logistic, queries, toxicity
from lockstep.llm.documents import in_fold
from lockstep.llm.word_features import BOUNDARY_WEIGHT, NGRAM_HASH_BASE, MAX_GRAM
from tests.builders import row_multiset, table
from tests.llm.corpus import (
    make_documents,
    no_documents,
    make_edge_case_documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
EDGE_CASE_LABELS = [
    (None, 1),
    (1, None),
    (2, 0),
    (3, 0),
    (-6, 0),
    (4, 0),
    (4, 1),
    (5, 0),
    (99, 1),
]
# Nonsense words used as placeholders for insults.
INSULTS = ["zorgle", "zorgled", "zorgling", "vexnit", "quarple"]


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic documents and labels where one identity term appears in every toxic document and no others."""
    rng, texts = random.Random(0), []
    for doc_id in range(600):
        group = rng.choice(["straight", "christian", "young"])
        sentence = (
            f"That {rng.choice(INSULTS)} gay {rng.choice(INSULTS)}!"
            if doc_id % 5 == 0
            else f"A {group} friend."
        )
        texts.append(
            f"{generate_text(doc_id, 30)}. {sentence} That {generate_text(-doc_id, 20)}"
        )
    return make_documents(spark, texts), table(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return toxicity.train(*biased)


def predict_toxic(spark, model, texts):
    return [
        row[0] >= toxicity.THRESHOLD
        for row in make_documents(spark, texts).select(model.score(spark)).collect()
    ]


def test_detects_toxicity_in_unseen_word_forms_and_at_end_of_long_text(spark, model):
    long_text = generate_text(9999, 30_000)
    texts = [
        "you VEXNIT, you quarple",
        "zorglers, zorglish",
        f"{long_text} vexnit zorgle",
        long_text,
        "vexing quarters",
    ]
    assert predict_toxic(spark, model, texts) == [True, True, True, False, False]


def test_detects_toxicity_at_end_of_long_word_and_in_unspaced_text(spark, model):
    unspaced = generate_text(7, 400_000).replace(" ", "")
    texts = [
        f"{unspaced[:40]}vexnit {unspaced[40:80]}quarple",
        f"{unspaced}vexnitquarple{unspaced[:9]}",
        unspaced,
    ]
    assert predict_toxic(spark, model, texts) == [True, True, False]


def plain_features(text):
    def to_int64(value):
        return (value + 2**63) % 2**64 - 2**63

    features = Counter()
    for word, count in Counter(
        regex.findall(r"[\p{L}\p{M}\p{N}\p{So}]+", text.lower())
    ).items():
        log_tf, padded = math.log2(1 + count), f" {word} "
        features[to_int64(xxhash.xxh3_64_intdigest(word.encode()))] += (
            BOUNDARY_WEIGHT * log_tf
        )
        ngrams = (
            padded[start : start + size]
            for size in range(1, MAX_GRAM + 1)
            for start in range(len(padded) - size + 1)
        )
        for ngram in filter(str.strip, ngrams):
            ngram_hash = reduce(
                lambda acc, char: acc * NGRAM_HASH_BASE + ord(char), ngram, 1
            )
            features[to_int64(ngram_hash)] += (
                BOUNDARY_WEIGHT if " " in ngram else 1
            ) * log_tf
    return features


def reference_score(model, features):
    return 1 / (
        1
        + math.exp(
            -model.bias
            - sum(
                model.weights.get(feature, 0) * value
                for feature, value in features.items()
            )
        )
    )


def test_score_matches_reference_implementation(spark):
    texts = ["", "A a, b!", "Ünï 漢字漢字 😀 e\u0301 x1-x1_x1", generate_text(1, 60)]
    rng = random.Random(0)
    feature_vectors = list(map(plain_features, texts))
    model = toxicity.ToxicityModel(
        {
            feature: rng.random() / 300
            for vector in feature_vectors
            for feature in vector
        },
        -2.0,
    )
    scores = [
        row[0]
        for row in make_documents(spark, texts).select(model.score(spark)).collect()
    ]
    assert scores == pytest.approx(
        [reference_score(model, vector) for vector in feature_vectors], abs=1e-12
    )


def test_fit_satisfies_optimality_conditions_and_reports_non_convergence(spark, biased):
    docs = biased[0].filter("doc_id < 100")
    labels = biased[1].selectExpr("doc_id", "toxic ^ int(doc_id = 7) as toxic")
    model = toxicity.train(docs, labels, fairness=0, sparsity=0.5)
    gradient = Counter()
    non_toxic_totals = Counter()
    for row in docs.join(labels, "doc_id").collect():
        features = plain_features(row.text)
        residual = row.toxic - reference_score(model, features)
        for feature, value in features.items():
            gradient[feature] += residual * value
            non_toxic_totals[feature] += value * (1 - row.toxic)
    for feature in gradient:
        weight = model.weights.get(feature, 0)
        penalized_gradient = (
            gradient[feature]
            - 0.5
            - logistic.CHANCE * math.sqrt(non_toxic_totals[feature])
            - logistic.RIDGE * weight
        )
        assert (abs(penalized_gradient) if weight else penalized_gradient) < 0.06
    assert (
        model.converged
        and not toxicity.train(
            docs, labels, fairness=0, sparsity=0.5, max_rounds=0
        ).converged
    )


@pytest.mark.parametrize("count", [600, 2000])
def test_learns_large_insult_vocabulary(spark, count):
    rng = random.Random(count)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(count)]
    texts = [
        f"{generate_text(n, 12)} {insults[n // 2 % count] if n % 2 else generate_text(-n, 1)}"
        for n in range(10 * count)
    ]
    docs = (
        make_documents(spark, texts)
        .selectExpr("*", "int(doc_id % 2) as toxic")
        .repartition(4)
    )
    model = toxicity.train(docs, docs.filter(~in_fold(4, 2)))
    predictions_df = docs.filter(in_fold(4, 2)).withColumn(
        "flag", (model.score(spark) >= toxicity.THRESHOLD).cast("int")
    )
    true_positives, predicted_positives, actual_positives = predictions_df.selectExpr(
        "sum(flag * toxic)", "sum(flag)", "sum(toxic)"
    ).first()
    assert model.converged and true_positives > 0.9 * max(
        predicted_positives, actual_positives
    )


def test_held_out_labels_do_not_affect_scores(spark, folder, biased):
    docs = biased[0].filter("doc_id < 100")
    labels = biased[1]
    scores = []
    for name, flip_condition in {
        "true": in_fold(4, 9),
        "flipped": in_fold(4, 2),
    }.items():
        docs.write.parquet(f"{folder}/{name}/documents.parquet")
        flipped_labels = labels.withColumn(
            "toxic", labels["toxic"].bitwiseXOR(flip_condition.cast("int"))
        )
        flipped_labels.write.parquet(f"{folder}/{name}/labels.parquet")
        scores.append(
            dict(
                queries.score_toxicity(spark, f"{folder}/{name}")
                .select("doc_id", "score")
                .collect()
            )
        )
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_fairness_penalty_removes_false_positives_on_neutral_mentions(
    spark, biased, model
):
    neutral_texts = [
        f"{generate_text(seed, 20)}. My neighbour is gay." for seed in range(1000, 1020)
    ]
    assert all(predict_toxic(spark, toxicity.train(*biased, fairness=0), neutral_texts))
    assert not any(predict_toxic(spark, model, neutral_texts))


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    pairs = toxicity.generate_counterfactuals(
        ["Nothing here. A Tall friend! Taller still."], [("tall", "short", "small")]
    )
    assert set(pairs) == {
        (" a tall friend", " a short friend"),
        (" a tall friend", " a small friend"),
    }


def test_edge_case_documents_pass_filter_unchanged(spark, model):
    docs = make_edge_case_documents(spark)
    filtered_df = model.reject(docs)
    assert filtered_df.columns == docs.columns
    assert row_multiset(filtered_df.select("doc_id", "text")) == row_multiset(
        docs.select("doc_id", "text")
    )
    assert model.reject(no_documents(spark)).count() == 0


@pytest.mark.parametrize("labels", [[], EDGE_CASE_LABELS])
def test_model_trained_on_empty_or_edge_case_labels_flags_nothing(spark, labels):
    model = toxicity.train(
        make_edge_case_documents(spark), table(spark, labels, LABELS_SCHEMA)
    )
    assert predict_toxic(spark, model, [None, "", "anything"]) == [False] * 3
