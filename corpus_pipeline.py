"""Convert raw documents into shuffled token sequences: filter, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage except the last preserves all columns of ``docs``. Empty input produces empty output, and
null text is treated as an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lockstep.llm import mixing, toxicity
from lockstep.llm.bpe import Tokenizer
from lockstep.llm.exact import DigestIndex
from lockstep.llm.jaccard import drop_near_duplicates
from lockstep.llm.queries import BPE_FILE, read_table, token_digests, tokenizer_path
from lockstep.sources.versions import Version
from lockstep.workspace import Folder, new_output_path, scratch_scope


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the documents and ``labels`` in ``sf_dir``."""
    model = toxicity.train(
        read_table(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return model.reject(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID."""
    return DigestIndex(spark, new_output_path(spark, "digests")).deduplicate(
        docs, "corpus"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size. Output IDs may repeat."""
    return mixing.replicate(docs, mixing.compute_sampling_rates(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the tokens and decoded text."""
    encoded_df = Tokenizer(tokenizer_path(BPE_FILE)).encode(docs, decoded=True)
    return encoded_df.select("doc_id", *token_digests(), "ids")


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table.

    Each stage writes Parquet to ``output`` (a new directory by default), which the next stage reads.
    Rerunning with the same ``output`` resumes after the last completed stage; the input tables must
    not change between runs. A stage's intermediate tables are removed as soon as its result is
    written.
    """
    checkpoint = Version.latest(spark, output or new_output_path(spark, "corpus"))
    source_path = Folder(spark, sf_dir).path
    if checkpoint.number and checkpoint.facts.get("source") != source_path:
        raise FileExistsError(
            f"{output} holds results that were not made from {sf_dir}"
        )
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        if not checkpoint.holds(name):
            with scratch_scope(spark):
                checkpoint = (
                    checkpoint.note(source=source_path)
                    .replace(**{name: stage(spark, docs, sf_dir)})
                    .publish()
                )
        docs = checkpoint.read(name)
    return docs


def load_stage_results(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Return the results of the completed stages in ``output``, keyed by stage name."""
    checkpoint = Version.latest(spark, output)
    return {name: checkpoint.read(name) for name, _ in STAGES if checkpoint.holds(name)}
