"""Score documents by their likelihood under a subword lattice model and a word unigram baseline.

Text is split on ASCII whitespace, with A to Z lowercased, and an end token is appended to each
document. Pieces never span two words, so a document's lattice is the concatenation of its word
lattices, and its marginal probability is the product of the word marginals and the end token probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.llm.batches import (
    Columns,
    EncodedWords,
    list_array,
    map_partitions,
    map_slices,
    slice_batch,
)
from lockstep.llm.documents import materialize_with_row_ids, materialize, text_or_empty
from lockstep.llm.lattice import PieceModel
from lockstep.llm.models import load_model, save_model
from lockstep.operators.skew import salted_join

_LATTICE_BYTES = 128 << 10
_COMMON_WORD_BYTES = 64
_PARTIAL_SCORES_SCHEMA = "doc_id bigint, n_words bigint, score double, known bigint, log_counts double, rare array<string>"


@dataclass(frozen=True)
class LanguageModel:
    """Subword piece weights and the ``count`` of each ``word`` in the training corpus.

    ``texts`` is the number of training documents. ``tokens`` and ``distinct_tokens`` include the end token.
    """

    pieces: PieceModel
    words: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model. Word counts grow with the corpus, so they are stored as a table."""
        totals = {
            "texts": self.texts,
            "tokens": self.tokens,
            "distinct_tokens": self.distinct_tokens,
        }
        pieces = pa.table(
            {
                "piece": self.pieces.pieces,
                "log_probability": self.pieces.log_probabilities,
            }
        )
        parameters = {"log_end": self.pieces.log_end, "totals": totals}
        save_model(
            spark,
            path,
            "language",
            parameters,
            pieces=spark.createDataFrame(pieces),
            words=self.words,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        version = load_model(spark, path, "language")
        parameters = version.facts["parameters"]
        log_probs = {
            bytes(piece): log_probability
            for piece, log_probability in version.read("pieces").collect()
        }
        pieces = PieceModel.from_log_probabilities(log_probs, parameters["log_end"])
        return cls(pieces, version.read("words"), **parameters["totals"])

    def score(self, docs: DataFrame, common_words: int = 250_000) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the text, marginalized over all subword segmentations.
        ``base_score`` is the log10 probability of its tokens under add-one smoothed counts, and ``n_known``
        is the number of its tokens seen in training. Null or blank text is scored as just the end token.
        Rows are scored independently, regardless of ID, and other columns are ignored. Empty input returns
        no rows. Very long texts are not truncated and need tens of times their size in memory.

        Counts for up to ``common_words`` short words are broadcast, and the rest are looked up
        with a join. The split does not affect the result.
        """
        short_words = self.words.filter(F.octet_length("word") <= _COMMON_WORD_BYTES)
        common_counts = short_words.filter(
            F.col("count") >= _find_count_threshold(short_words, common_words)
        ).toArrow()
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.pieces, common_counts)
        )
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        partial_scores = materialize_with_row_ids(
            map_slices(
                texts,
                lambda batch: _score_texts(batch, *broadcast_model.value),
                _PARTIAL_SCORES_SCHEMA,
            )
        )
        rare_word_stats = (
            salted_join(
                partial_scores.select("serial", F.explode("rare").alias("word")),
                self.words,
                ["word"],
                ["serial"],
            )
            .groupBy("serial")
            .agg(
                F.expr("count(*) as rare_known"),
                F.expr("sum(log10(count + 1)) as rare_log_counts"),
            )
        )
        log_total = math.log10(self.tokens + self.distinct_tokens + 1)
        log_counts = (
            F.col("log_counts")
            + F.coalesce("rare_log_counts", F.lit(0.0))
            + math.log10(self.texts + 1)
        )
        return partial_scores.join(rare_word_stats, "serial", "left").select(
            "doc_id",
            F.expr("n_words + 1 as n_tokens"),
            F.expr(
                f"known + coalesce(rare_known, 0) + {min(self.texts, 1)} as n_known"
            ),
            (log_counts - (F.col("n_words") + 1) * log_total).alias("base_score"),
            "score",
        )


def train(docs: DataFrame, vocabulary: PieceModel, refits: int = 2) -> LanguageModel:
    """Count the words in ``docs`` and fit the vocabulary's scores to those counts.

    Runs ``refits`` expectation-maximization (EM) iterations over the distinct words. The set of
    pieces is fixed, and their scores are also unchanged if there are no refits or no documents.
    Duplicate rows are counted every time they occur.
    """
    partial_counts = map_slices(
        docs.select(text_or_empty().alias("text")),
        _count_words,
        "word string, count bigint",
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_docs = docs.count()
    distinct_words, total_words = word_counts.agg(F.count("*"), F.sum("count")).first()
    pieces = vocabulary
    for _ in range(refits):
        pieces = vocabulary.updated(_expected_counts(word_counts, pieces), num_docs)
    return LanguageModel(
        pieces,
        word_counts,
        num_docs,
        (total_words or 0) + num_docs,
        distinct_words + min(num_docs, 1),
    )


def _count_words(batch: pa.RecordBatch) -> Columns:
    words = EncodedWords.of(pc.ascii_lower(batch["text"]))
    return {
        "word": words.distinct,
        "count": np.bincount(words.codes, minlength=len(words.distinct)),
    }


def _expected_counts(word_counts: DataFrame, model: PieceModel) -> np.ndarray:
    """Return each piece's expected count over all words. Only one value per piece is collected to the driver."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(len(broadcast_model.value.pieces))
        for chunk in (
            chunk
            for batch in batches
            for chunk in slice_batch(batch, "word", _LATTICE_BYTES)
        ):
            counts += broadcast_model.value.expected_counts(
                chunk["word"], chunk["count"].to_numpy()
            )
        yield {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}

    totals = (
        map_partitions(word_counts, count_partition, "piece int, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(model.pieces))


def _find_count_threshold(word_counts: DataFrame, limit: int) -> float:
    """Return a power-of-two minimum count that selects the most words within ``limit``, or infinity if none fit."""
    histogram = (
        word_counts.groupBy(F.length(F.bin("count")).alias("level")).count().collect()
    )
    threshold = math.inf
    for bit_length, num_words in sorted(histogram, reverse=True):
        limit -= num_words
        if limit < 0:
            break
        threshold = 1 << bit_length - 1
    return threshold


def _score_texts(
    batch: pa.RecordBatch, model: PieceModel, common_counts: pa.Table
) -> Columns:
    words = EncodedWords.of(pc.ascii_lower(batch["text"]))
    chunks = slice_batch(
        pa.record_batch({"word": words.distinct}), "word", _LATTICE_BYTES
    )
    log_marginals = np.concatenate(
        [np.empty(0), *(model.log_marginals(chunk["word"]) for chunk in chunks)]
    )
    counts = (
        common_counts["count"]
        .take(pc.index_in(words.distinct, common_counts["word"]))
        .fill_null(0)
        .to_numpy()
    )
    rare_positions = np.flatnonzero((counts == 0)[words.codes])
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.sizes,
        "score": (words.total(log_marginals) + model.log_end) / math.log(10),
        "known": words.sizes - np.diff(rare_positions.searchsorted(words.offsets)),
        "log_counts": words.total(np.log10(counts + 1)),
        "rare": list_array(
            rare_positions.searchsorted(words.offsets),
            words.distinct.take(words.codes[rare_positions]),
        ),
    }
