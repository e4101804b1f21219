"""Command-line interface to the corpus operators, run with ``python -m lockstep.llm`` or ``spark-submit``.

Inputs and outputs are Parquet paths, and the output must not already exist. Each command prints one JSON
object. The exit status is 0 on success, 1 if training did not converge, and 2 for an invalid option, a
missing input or an existing output.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.commands import CommandResult, run_command
from lockstep.llm import (
    chat,
    collocations,
    jaccard,
    likelihood,
    mixing,
    repeats,
    secret_scan,
    spelling,
    toxicity,
    warc,
)
from lockstep.llm.bpe import Tokenizer
from lockstep.llm.exact import DigestIndex
from lockstep.llm.lattice import PieceModel
from lockstep.llm.minhash import MinHash
from lockstep.workspace import Folder, write_table


class Commands:
    """CLI commands. Each public method is a command, and its parameters are the command's options."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def archive(self, pages: str, archive: str, revisit_from: int = 0) -> CommandResult:
        """Write pages to a new WARC archive, deduplicating payloads of at least revisit_from bytes."""
        self._require_new(archive)
        warc.write_archive(self._read(pages), archive, revisit_from)
        return {"records": warc.read_index(self.spark, archive).count()}, True

    def extract(self, archive: str, output: str, wanted: str = "") -> CommandResult:
        """Extract pages from an archive, optionally filtered by a table of page_id values."""
        page_ids_df = self._read(wanted).select("page_id") if wanted else None
        return self._write(
            output, lambda: warc.read_pages(self.spark, archive, page_ids_df)
        )

    def drop_exact_copies(
        self, documents: str, index: str, delivery: str, output: str
    ) -> CommandResult:
        """Deduplicate texts within a delivery and against other deliveries in a digest index, and update the index."""
        docs = self._read(documents)
        return self._write(
            output, lambda: DigestIndex(self.spark, index).deduplicate(docs, delivery)
        )

    def fingerprint(
        self,
        documents: str,
        output: str,
        bins: int = MinHash.bins,
        bits: int = MinHash.bits,
    ) -> CommandResult:
        """Compute the MinHash fingerprint of each document."""
        fingerprint = (
            MinHash(bins, bits).fingerprint(F.col("text")).alias("fingerprint")
        )
        return self._write(
            output, lambda: self._read(documents).select("doc_id", fingerprint)
        )

    def group_near_copies(
        self, documents: str, output: str, percent: int = jaccard.SIMILARITY_PERCENT
    ) -> CommandResult:
        """Assign each document a near-duplicate group id."""
        return self._write(
            output,
            lambda: jaccard.near_duplicate_groups(self._read(documents), percent),
        )

    def drop_near_copies(
        self, documents: str, output: str, percent: int = jaccard.SIMILARITY_PERCENT
    ) -> CommandResult:
        """Drop near duplicates, keeping one row per group."""
        return self._write(
            output, lambda: jaccard.drop_near_duplicates(self._read(documents), percent)
        )

    def mix(
        self,
        documents: str,
        output: str,
        weights: str = "",
        temperature: float = 2,
        epochs: float = 1,
        seed: int = 0,
    ) -> CommandResult:
        """Resample and shuffle rows to match source weights, given as a JSON object or derived from a temperature."""
        docs = self._read(documents)
        target_weights = json.loads(weights) if weights else None
        return self._write(
            output,
            lambda: mixing.replicate(
                docs,
                mixing.compute_sampling_rates(
                    docs, target_weights, temperature, epochs
                ),
                seed,
            ),
        )

    def train_toxicity(
        self, documents: str, labels: str, model: str, fairness: float = 1.0
    ) -> CommandResult:
        """Fit a toxicity model to labelled documents and save it."""
        toxicity_model = toxicity.train(
            self._read(documents), self._read(labels), fairness
        )
        toxicity_model.save(self.spark, model)
        return {
            "features": len(toxicity_model.weights),
            "converged": toxicity_model.converged,
        }, toxicity_model.converged

    def reject_toxic(
        self,
        documents: str,
        model: str,
        output: str,
        threshold: float = toxicity.THRESHOLD,
    ) -> CommandResult:
        """Keep the rows that a saved toxicity model scores below a threshold."""
        toxicity_model = toxicity.ToxicityModel.load(self.spark, model)
        return self._write(
            output, lambda: toxicity_model.reject(self._read(documents), threshold)
        )

    def train_language_model(
        self, documents: str, vocabulary: str, model: str, refits: int = 2
    ) -> CommandResult:
        """Compute corpus word counts, refit the scores of a SentencePiece file to them, and save both."""
        language_model = likelihood.train(
            self._read(documents), PieceModel.load(vocabulary), refits
        )
        language_model.save(self.spark, model)
        return {
            "tokens": language_model.tokens,
            "distinct_tokens": language_model.distinct_tokens,
        }, True

    def score_likelihood(
        self, documents: str, model: str, output: str
    ) -> CommandResult:
        """Compute each document's log10 probability under a saved language model."""
        language_model = likelihood.LanguageModel.load(self.spark, model)
        return self._write(output, lambda: language_model.score(self._read(documents)))

    def label_tokens(self, documents: str, output: str) -> CommandResult:
        """Generate tokens labelled as random or non-random from a sample of an unlabelled corpus."""
        return self._write(
            output, lambda: secret_scan.label_samples(self._read(documents))
        )

    def train_randomness(self, samples: str, model: str) -> CommandResult:
        """Fit the secret scanner's randomness model to rows of token and is_random, and save it."""
        labelled_df = self._read(samples)
        secret_scan.train(labelled_df).save(self.spark, model)
        return {"samples": labelled_df.count()}, True

    def scan_secrets(self, documents: str, model: str, output: str) -> CommandResult:
        """Detect secrets in each document and write their spans."""
        randomness_model = secret_scan.RandomnessModel.load(self.spark, model)
        return self._write(output, lambda: randomness_model.scan(self._read(documents)))

    def remove_repeats(
        self, documents: str, output: str, length: int = 100
    ) -> CommandResult:
        """Remove duplicate substrings of the given byte length, keeping the first occurrence."""
        return self._write(
            output, lambda: repeats.remove_repeats(self._read(documents), length)
        )

    def encode(self, documents: str, tokenizer: str, output: str) -> CommandResult:
        """Encode each document as token ids using a tokenizer.json file."""
        return self._write(
            output, lambda: Tokenizer(tokenizer).encode(self._read(documents))
        )

    def decode(self, tokens: str, tokenizer: str, output: str) -> CommandResult:
        """Decode token ids into readable text."""
        return self._write(
            output,
            lambda: Tokenizer(tokenizer).decode(self._read(tokens), readable=True),
        )

    def group_spellings(
        self,
        documents: str,
        output: str,
        min_length: int = spelling.MIN_LENGTH,
        min_count: int = spelling.MIN_COUNT,
    ) -> CommandResult:
        """Map each word to a much more frequent spelling at edit distance 1, and to the root of its variant group."""
        return self._write(
            output,
            lambda: spelling.find_spelling_variants(
                self._read(documents), min_length, min_count
            ),
        )

    def mine_collocations(
        self,
        documents: str,
        output: str,
        min_count: int = collocations.MIN_COUNT,
        top: int = collocations.TOP_K,
    ) -> CommandResult:
        """List the top collocations per language, ranked by observed over expected frequency."""
        return self._write(
            output,
            lambda: collocations.find_collocations(
                self._read(documents), min_count, top=top
            ),
        )

    def format_chats(
        self, conversations: str, output: str, parts: str = ""
    ) -> CommandResult:
        """Flatten turns into training text with a loss mask, from their text or from a column of typed parts."""
        return self._write(
            output, lambda: chat.format_chats(self._read(conversations), parts=parts)
        )

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def _require_new(self, path: str) -> None:
        if Folder(self.spark, path).has(""):
            raise FileExistsError(f"{path} exists already")

    def _write(self, output: str, build_df: Callable[[], DataFrame]) -> CommandResult:
        """Build and write the result. Most operators run eagerly, so check first that ``output`` does not exist."""
        self._require_new(output)
        return {"rows": write_table(build_df(), output).count()}, True


def main(argv: Sequence[str] | None = None) -> int:
    return run_command(Commands, argv, ValueError, {})
