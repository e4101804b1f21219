"""Detect credentials in text using regex rules and a randomness score.

Two character-level Markov models are trained, one on random strings and one on ordinary identifiers. A
long token that is much more likely under the random model is reported even if no rule matches it.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.llm.batches import (
    Columns,
    flatten_strings,
    map_partitions,
    map_slices,
    sizes_to_segment_ids,
    concat_ranges,
)
from lockstep.llm.documents import sample_by_hash, materialize, valid_utf8_text
from lockstep.llm.models import load_model, save_model

RANDOM_KIND = "random"
# Each rule is (kind, regex whose last capture group is the secret, minimum secret length).
RULES = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)

_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
# Symbol 0 represents both start-of-token padding and any character outside the alphabet.
_BYTE_TO_SYMBOL = np.array([_ALPHABET.find(chr(byte)) + 1 for byte in range(256)])
_NUM_SYMBOLS = len(_ALPHABET) + 1
_BACKOFF_COUNT = 32.0
_FINDINGS_SCHEMA = (
    "doc_id bigint, spans array<struct<kind: string, start: int, end: int>>"
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) of each trigram's last symbol given the first two."""

    log_ratios: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        ratios = pa.table(
            {"trigram": np.arange(len(self.log_ratios)), "log_ratio": self.log_ratios}
        )
        save_model(spark, path, "randomness", {}, ratios=spark.createDataFrame(ratios))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RandomnessModel:
        ratios = load_model(spark, path, "randomness").read("ratios").toArrow()
        return cls(ratios.sort_by("trigram")["log_ratio"].to_numpy())

    def randomness(self, tokens: pa.Array) -> np.ndarray:
        """Return the log-likelihood ratio of each token, in nats per character."""
        trigrams, sizes = _encode_trigrams(tokens)
        return np.bincount(
            sizes_to_segment_ids(sizes), self.log_ratios[trigrams], len(sizes)
        ) / np.maximum(sizes, 1)

    def scan(
        self,
        docs: DataFrame,
        min_length: int = 16,
        threshold: float = 0.5,
        whole_matches: bool = False,
    ) -> DataFrame:
        """Return each row's ``doc_id`` and the ``spans`` (kind, start, end) of the secrets in its full text.

        Each rule reports its leftmost non-overlapping matches whose secret meets the minimum length. For an
        assignment, the span covers only the value. With ``whole_matches`` it starts at the keyword instead,
        but the minimum length still applies to the value. The model also reports tokens of at least
        ``min_length`` characters that score at least ``threshold``, unless a rule's span covers them. Spans
        use code point offsets, are end-exclusive, and are sorted by start, then by rule. Null text has no spans.
        Rows are scanned independently regardless of id, and other columns are ignored. Empty input
        returns no rows. Scanning a very long text takes a few times its size in memory.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        texts = docs.select("doc_id", valid_utf8_text().alias("text"))
        return map_slices(
            texts,
            lambda batch: broadcast_model.value._find(
                batch, min_length, threshold, whole_matches
            ),
            _FINDINGS_SCHEMA,
        )

    def _find(
        self,
        batch: pa.RecordBatch,
        min_length: int,
        threshold: float,
        whole_matches: bool,
    ) -> Columns:
        spans: list[list[tuple[str, int, int]]] = [[] for _ in range(len(batch))]
        for kind, pattern, min_secret_length in RULES:
            for row, match in _find_matches(batch["text"], pattern):
                if len(match[match.lastindex]) >= min_secret_length:
                    spans[row].append(
                        (kind, *match.span(0 if whole_matches else match.lastindex))
                    )
        candidates = list(
            _find_matches(
                batch["text"], f"({_TOKEN_CHARACTER}{{{min_length},}})={{0,2}}"
            )
        )
        scores = self.randomness(
            pa.array([match[1] for _, match in candidates], pa.string())
        )
        for i in np.flatnonzero(scores >= threshold):
            row, match = candidates[i]
            spans[row].append((RANDOM_KIND, *match.span()))
        return {
            "doc_id": batch["doc_id"],
            "spans": [list(_sort_and_filter_spans(row_spans)) for row_spans in spans],
        }


def train(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on the ``token`` and ``is_random`` columns, ignoring rows where either is null.

    Only trigram counts are collected to the driver. A class with no samples gets a uniform distribution.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_counts = np.zeros(2 * _NUM_SYMBOLS**3, np.int64)
        for batch in batches:
            trigrams, sizes = _encode_trigrams(batch["token"])
            is_random = batch["is_random"].to_numpy(zero_copy_only=False).repeat(sizes)
            np.add.at(partial_counts, is_random * _NUM_SYMBOLS**3 + trigrams, 1)
        yield {
            "cell": np.flatnonzero(partial_counts),
            "seen": partial_counts[partial_counts > 0],
        }

    labelled = samples.selectExpr("token", "boolean(is_random) as is_random").dropna()
    totals = (
        map_partitions(labelled, count_trigrams, "cell int, seen bigint")
        .groupBy("cell")
        .sum("seen")
        .toArrow()
    )
    counts = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), 2 * _NUM_SYMBOLS**3
    )
    ordinary_logp, random_logp = map(
        _transition_log_probs,
        counts.reshape(2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS),
    )
    return RandomnessModel((random_logp - ordinary_logp).astype(np.float32).ravel())


def label_samples(docs: DataFrame, max_documents: int = 1_000) -> DataFrame:
    """Generate labelled training samples from at most ``max_documents`` rows of an unlabelled corpus.

    Ordinary samples are the tokens outside rule matches, plus identifiers built from adjacent words in
    common naming styles. Random samples are digests of those words, in encodings commonly used for keys.
    """
    text = valid_utf8_text()
    for _, pattern, _ in RULES:
        text = F.regexp_replace(text, f"(?i){pattern}", " ")
    sampled = sample_by_hash(
        docs.select("doc_id", "text"), max_documents, "doc_id", "text"
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    tokens = materialize(
        sampled.repartition(num_partitions).select(
            F.regexp_extract_all(text, F.lit(f"{_TOKEN_CHARACTER}+"), 0).alias("tokens")
        )
    )
    phrases = tokens.selectExpr(
        "explode(transform(sequence(0, size(tokens), 3), "
        "at -> concat_ws(' ', get(tokens, at), get(tokens, at + 1), get(tokens, at + 2)))) as phrase"
    ).filter("phrase != ''")
    return (
        tokens.select(
            F.explode("tokens").alias("token"), F.lit(False).alias("is_random")
        )
        .union(phrases.select(_generate_identifier(F.col("phrase")), F.lit(False)))
        .union(phrases.select(_generate_random_key(F.col("phrase")), F.lit(True)))
    )


def _choose_by_hash(seed: Column, choices: list[Column]) -> Column:
    return F.elt(F.pmod(F.hash(seed), len(choices)) + 1, *choices)


def _generate_identifier(phrase: Column) -> Column:
    joined = [F.translate(phrase, " ", separator) for separator in ("_", "-", "/", "")]
    camel_case = F.translate(F.initcap(phrase), " ", "")
    digits = F.shiftrightunsigned(F.xxhash64(phrase), 1).cast("string")
    suffixed = [
        F.concat_ws("_", joined[0], F.right(digits, F.lit(4))),
        F.concat(camel_case, F.right(digits, F.lit(2))),
    ]
    return _choose_by_hash(
        phrase, [*joined, F.upper(joined[0]), camel_case, digits, *suffixed]
    )


def _generate_random_key(seed: Column) -> Column:
    hex_digest = F.sha2(seed, 256)
    base64 = F.base64(F.unhex(hex_digest))
    base62 = F.translate(base64, "+/", "")
    encodings = [
        hex_digest,
        F.upper(hex_digest),
        base64,
        F.translate(base64, "+/", "-_"),
    ]
    return F.left(
        _choose_by_hash(seed, [*encodings, base62, F.upper(base62), F.lower(base62)]),
        F.lit(32),
    )


def _encode_trigrams(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of the trigram ending at each symbol, and the length of each token."""
    data, offsets = flatten_strings(tokens)
    sizes = np.diff(offsets)
    positions = concat_ranges(offsets[:-1] + 2 * np.arange(1, len(offsets)), sizes)
    symbols = np.zeros(len(data) + 2 * len(sizes), np.int64)
    symbols[positions] = _BYTE_TO_SYMBOL[data]
    return (
        symbols[positions - 2] * _NUM_SYMBOLS + symbols[positions - 1]
    ) * _NUM_SYMBOLS + symbols[positions], sizes


def _transition_log_probs(trigrams: np.ndarray) -> np.ndarray:
    """Compute second-order transition log probabilities, smoothing each order towards the next lower one."""
    probabilities = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for counts in (trigrams.sum(axis=(0, 1)), trigrams.sum(axis=0), trigrams):
        probabilities = (counts + _BACKOFF_COUNT * probabilities) / (
            counts.sum(-1, keepdims=True) + _BACKOFF_COUNT
        )
    return np.log(probabilities)


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, using Arrow's regex engine to prefilter to the few texts that match."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match


def _sort_and_filter_spans(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    max_end = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != RANDOM_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)
