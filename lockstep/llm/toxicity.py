"""A toxicity classifier trained not to flag text merely for mentioning an identity group.

The model is a sparse logistic regression on words and their character n-grams at every position. Weights are
non-negative, so adding harmless text never masks abuse. In labelled data, some groups tend to appear mostly in
toxic documents, which leads a naive classifier to flag every mention of them. To counter this, each labelled
sentence with an identity term is paired with counterfactual copies that name the other groups, and score
differences within a pair are penalised (Garg et al., "Counterfactual Fairness in Text Classification through
Robustness", 2019).

Training uses an active-set method over the full feature space. In each round, Spark aggregates the gradient of
every feature, features that would reduce the loss are added to the *active set*, and the problem is solved on
that set. Training converges when no such features remain.
"""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.llm import logistic
from lockstep.llm.batches import (
    SLICE_BYTES,
    Columns,
    map_partitions,
    map_slices,
    ship_library,
    slice_batch,
)
from lockstep.llm.documents import sample_by_hash, materialize, valid_utf8_text
from lockstep.llm.models import load_model, save_model
from lockstep.llm.word_features import WordCounts

logger = logging.getLogger(__name__)

THRESHOLD = 0.3

# Neutral English identity terms. A term is only swapped with others in the same tuple.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "nonbinary",
        "queer",
        "straight",
        "transgender",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "hispanic",
        "indian",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "mexicans",
        "refugees",
    ),
    ("boy", "female", "girl", "male", "man", "woman"),
    ("boys", "females", "girls", "males", "men", "women"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

# Candidate L1 regularisation strengths. At the lowest, a single example can give a word a non-zero weight.
SPARSITIES = (0.5, 1.0, 2.0, 4.0, 8.0)

_VALIDATION_FOLDS = 5
_SENTENCE = re.compile(r"[^.!?\n]+")
_TRAINING_SLICE_BYTES = 2 << 20

# A feature becomes a candidate when its negative gradient exceeds its penalty by more than _SLACK. The limit on
# candidates quadruples each round, subject to a budget on the number of matrix cells they add.
_SLACK = 0.05
_INITIAL_CANDIDATE_FEATURES = 4_096
_CELLS_PER_ROUND = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. ``weights`` maps feature hashes to log-odds; ``converged`` is set if training converged."""

    weights: dict[int, float]
    bias: float
    converged: bool = True

    def save(self, spark: SparkSession, path: str) -> None:
        parameters = {
            "weights": list(self.weights.items()),
            "bias": self.bias,
            "converged": self.converged,
        }
        save_model(spark, path, "toxicity", parameters)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        parameters = load_model(spark, path, "toxicity").facts["parameters"]
        if "converged" not in parameters:
            raise ValueError(
                f"{path} holds a model of word stems, which has to be trained again"
            )
        return cls(
            dict(parameters["weights"]), parameters["bias"], parameters["converged"]
        )

    def score(self, spark: SparkSession, column: str = "text") -> Column:
        """Return the probability that each text is toxic. Null or empty text is scored on the bias alone.

        Text is never truncated. Scoring uses up to roughly 40 times the size of the text in memory.
        """
        ship_library(spark)

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            batches = slice_batch(pa.record_batch({"text": texts}), "text", SLICE_BYTES)
            scores = np.concatenate(
                [
                    np.empty(0),
                    *(self.evidence(WordCounts.of(batch["text"])) for batch in batches),
                ]
            )
            return pa.array(logistic.sigmoid(self.bias + scores))

        return toxicity(valid_utf8_text(column))

    def reject(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged. Empty input yields an empty result.

        The score depends only on the text, so duplicate rows are either all kept or all dropped.
        """
        return docs.where(self.score(docs.sparkSession) < threshold)

    def evidence(self, counts: WordCounts) -> np.ndarray:
        """Return the log-odds of each text, excluding the bias."""
        return counts.times(*self._columns) if self.weights else np.zeros(counts.rows)

    @cached_property
    def _columns(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(np.fromiter(self.weights, np.int64)), np.fromiter(
            self.weights.values(), float
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 20_000,
    sparsity: float | None = None,
    max_rounds: int = 100,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Samples at most ``max_examples`` labelled rows, and at most as many distinct sequences of identity terms
    from their sentences. ``fairness`` scales the counterfactual penalty; 0 disables it. If ``sparsity`` is
    omitted, it is tuned on a validation split of one fifth of the sample. If training has not converged
    after ``max_rounds``, a warning is logged and the model's ``converged`` is False.

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic. One text is used per
    id, and identical texts are deduplicated. With no labels or no rows, the model classifies nothing as toxic.
    """
    examples = _build_training_examples(
        docs, labels, fairness, identity_terms, max_examples
    )
    fit = _ActiveSetFit.begin(examples)
    if sparsity is None:
        fit = fit.converge(SPARSITIES[0], max_rounds, with_trials=False)
        sparsity, fit = fit.best_on_trials()
    model = fit.converge(sparsity, max_rounds, with_trials=True).model
    if not model.converged:
        logger.warning("the toxicity model has not converged in %d rounds", max_rounds)
    return model


def generate_counterfactuals(
    texts: Sequence[str], groups: Sequence[Sequence[str]]
) -> list[tuple[str, str]]:
    """Return lower-cased (sentence, counterfactual) pairs, swapping each identity term for each of its alternatives."""
    swaps, pattern = _build_term_swaps(groups)
    pairs = []
    for sentence in (
        sentence for text in texts for sentence in _SENTENCE.findall(text.lower())
    ):
        for i in range(
            max((len(swaps[term]) for term in pattern.findall(sentence)), default=0)
        ):
            pairs.append(
                (
                    sentence,
                    pattern.sub(
                        lambda match: swaps[match[0]][i % len(swaps[match[0]])],
                        sentence,
                    ),
                )
            )
    return pairs


def _build_term_swaps(
    groups: Sequence[Sequence[str]],
) -> tuple[dict[str, list[str]], re.Pattern]:
    swaps = {
        term: [other for other in group if other != term]
        for group in groups
        if len(group) > 1
        for term in group
    }
    return swaps, re.compile(rf"\b(?:{'|'.join(map(re.escape, swaps)) or '(?!)'})\b")


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float,
    groups: Sequence[Sequence[str]],
    limit: int,
) -> DataFrame:
    """Return the labelled texts, plus unlabelled counterfactual pairs of ``text`` and ``swapped``."""
    valid_labels = labels.where("doc_id is not null and toxic is not null")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.expr("double(max(int(toxic)) > 0) as toxic")
    )
    sampled = F.broadcast(sample_by_hash(materialize(doc_labels), limit, "doc_id"))
    labelled = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        sampled, "doc_id"
    )
    labelled = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    labelled = materialize(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))
    examples = labelled.selectExpr("text", "'' as swapped", "1.0D as weight", "toxic")
    if fairness and _build_term_swaps(groups)[0]:
        # Both sides of a pair share the rest of the sentence, so only the identity terms are needed.
        sentences = map_slices(
            labelled, partial(_extract_identity_terms, groups=groups), "text string"
        )
        mentions = materialize(sentences.groupBy("text").count())
        swap = partial(_swap_terms, groups=groups, fairness=fairness)
        pairs = map_slices(
            sample_by_hash(mentions, limit, "text"),
            swap,
            "text string, swapped string, weight double",
        )
        examples = examples.unionByName(materialize(pairs), allowMissingColumns=True)
    examples = examples.withColumn("id", F.xxhash64("text", "swapped"))
    return examples.withColumn(
        "is_trial", F.expr(f"toxic is not null and pmod(id, {_VALIDATION_FOLDS}) = 0")
    )


def _extract_identity_terms(
    batch: pa.RecordBatch, groups: Sequence[Sequence[str]]
) -> Columns:
    (swaps, pattern), lowercased = _build_term_swaps(groups), pc.utf8_lower(
        batch["text"]
    )
    texts = lowercased.filter(
        pc.match_substring_regex(lowercased, "|".join(rf"\Q{term}\E" for term in swaps))
    )
    matches = (
        pattern.findall(sentence)
        for text in texts.to_pylist()
        for sentence in _SENTENCE.findall(text)
    )
    return {"text": [" ".join(terms) for terms in matches if terms]}


def _swap_terms(
    batch: pa.RecordBatch, groups: Sequence[Sequence[str]], fairness: float
) -> Columns:
    rows = []
    for terms, count in zip(batch["text"].to_pylist(), batch["count"].to_pylist()):
        pairs = generate_counterfactuals([terms], groups)
        rows += [(*pair, fairness * count / len(pairs)) for pair in pairs]
    return {
        name: [row[i] for row in rows]
        for i, name in enumerate(("text", "swapped", "weight"))
    }


@dataclass(frozen=True)
class _ActiveSetFit:
    """Solver state: the active ``features``, their design matrix over the example ``rows``, the weights and bias."""

    examples: DataFrame
    rows: pd.DataFrame
    features: np.ndarray
    problem: logistic.LogisticProblem
    point: np.ndarray
    converged: bool = False

    @classmethod
    def begin(cls, examples: DataFrame) -> _ActiveSetFit:
        rows = (
            examples.select("id", "toxic", "weight", "is_trial")
            .toArrow()
            .sort_by("id")
            .to_pandas()
        )
        empty = np.empty(0, np.int64)
        problem = logistic.LogisticProblem(
            empty,
            empty,
            np.empty(0),
            rows["toxic"].to_numpy(),
            rows["weight"].to_numpy(),
        )
        return cls(
            examples,
            rows,
            empty,
            problem,
            np.array([math.log(logistic.PRIOR / (1 - logistic.PRIOR))]),
        )

    @property
    def model(self) -> ToxicityModel:
        nonzero = np.flatnonzero(self.point[:-1])
        weights = dict(
            zip(self.features[nonzero].tolist(), self.point[nonzero].tolist())
        )
        return ToxicityModel(weights, float(self.point[-1]), self.converged)

    def converge(
        self, sparsity: float, max_rounds: int, with_trials: bool
    ) -> _ActiveSetFit:
        examples = self.examples if with_trials else self.examples.where("not is_trial")
        fit = self
        train_mask = with_trials | ~self.rows["is_trial"].to_numpy()
        for round_num in range(max_rounds + 1):
            coefs, solved = fit.problem.only(train_mask).solve(fit.point, sparsity)
            fit = replace(fit, point=coefs, converged=False)
            if round_num == max_rounds:
                break
            candidates = _select_candidate_features(
                examples,
                fit.model,
                sparsity,
                min(_INITIAL_CANDIDATE_FEATURES << 2 * round_num, _CELLS_PER_ROUND),
            )
            if not len(candidates) and solved:
                return replace(fit, converged=True)
            fit = fit.joined_by(candidates)
        return fit

    def joined_by(self, candidates: np.ndarray) -> _ActiveSetFit:
        """Return a copy with ``candidates`` added to the active set and other zero-weight features dropped."""
        nonzero = np.flatnonzero(self.point[:-1])
        features = np.union1d(self.features[nonzero], candidates)
        coefs = np.append(np.zeros(len(features)), self.point[-1])
        coefs[features.searchsorted(self.features[nonzero])] = self.point[nonzero]
        extract = partial(_cells, features=features)
        schema = "id bigint, column int, value float"
        cells = map_slices(
            self.examples, extract, schema, size=_TRAINING_SLICE_BYTES
        ).toArrow()
        ids, column, value = (
            col.to_numpy()
            for col in cells.sort_by([("id", "ascending"), ("column", "ascending")])
        )
        row = self.rows["id"].searchsorted(ids)
        problem = replace(
            self.problem,
            row=row,
            column=column.astype(np.int64),
            value=value.astype(float),
        )
        return replace(self, features=features, problem=problem, point=coefs)

    def best_on_trials(self) -> tuple[float, _ActiveSetFit]:
        """Return the sparsity with the lowest validation loss, along with its fit on the training split."""
        is_validation = self.rows["is_trial"].to_numpy()
        solutions = [self.point]
        training = self.problem.only(~is_validation)
        validation = self.problem.only(is_validation)
        for sparsity in SPARSITIES[1:]:
            solutions.append(training.solve(solutions[-1], sparsity)[0])
        best = np.argmin([validation.loss(coefs) for coefs in solutions])
        return SPARSITIES[best], replace(self, point=solutions[best])


def _cells(batch: pa.RecordBatch, features: np.ndarray) -> Columns:
    row, column, value = WordCounts.of_differences(
        batch["text"], batch["swapped"]
    ).columns(pd.Index(features))
    return {
        "id": batch["id"].take(row),
        "column": column,
        "value": value.astype(np.float32),
    }


def _select_candidate_features(
    examples: DataFrame, model: ToxicityModel, sparsity: float, limit: int
) -> np.ndarray:
    """Return the top-ranked zero-weight features for which a positive weight would reduce the loss."""

    def sum_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        model_features = np.fromiter(model.weights, np.int64)
        for batch in (
            chunk
            for input_batch in batches
            for chunk in slice_batch(input_batch, "text", 2 * SLICE_BYTES)
        ):
            counts = WordCounts.of_differences(batch["text"], batch["swapped"])
            label = batch["toxic"].to_numpy(zero_copy_only=False)
            gradients = logistic.loss_gradients(
                model.evidence(counts), model.bias, label, batch["weight"].to_numpy()
            )
            for columns in counts.sums(-gradients, label == 0):
                is_new = ~pd.Index(columns[0]).isin(model_features)
                yield {
                    name: values[is_new]
                    for name, values in zip(
                        ("feature", "pull", "clean", "cells"), columns
                    )
                }

    partial_sums = map_partitions(
        examples,
        sum_gradients,
        "feature bigint, pull double, clean double, cells double",
    )
    excess = F.sum("pull") - sparsity - logistic.CHANCE * F.sqrt(F.sum("clean"))
    totals = partial_sums.groupBy("feature").agg(
        excess.alias("excess"), F.sum("cells").alias("cells")
    )
    candidates = totals.where(F.col("excess") > _SLACK).selectExpr(
        "*", "-float(excess * excess / cells) as rank"
    )
    top_k = materialize(
        candidates.drop("excess").orderBy("rank", "feature").limit(limit)
    ).toArrow()
    top_k = top_k.sort_by([("rank", "ascending"), ("feature", "ascending")])
    return top_k["feature"].to_numpy()[
        : np.cumsum(top_k["cells"].to_numpy()).searchsorted(_CELLS_PER_ROUND) + 1
    ]
