"""Predefined jobs that run the corpus operators on a folder of documents, labels, pages and conversations."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.llm import chat, likelihood, mixing, secret_scan, spelling, toxicity, warc
from lockstep.llm.bpe import Tokenizer
from lockstep.llm.collocations import find_collocations
from lockstep.llm.documents import in_fold, materialize
from lockstep.llm.exact import DigestIndex
from lockstep.llm.jaccard import near_duplicate_groups
from lockstep.llm.lattice import PieceModel
from lockstep.llm.repeats import remove_repeats
from lockstep.operators.skew import salted_join
from lockstep.workspace import new_output_path, repartition_for_parallelism

BPE_FILE = "word_bpe_49k.json"
PIECES_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(filename: str) -> str:
    """Return the path to a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, folder).select("doc_id", "text"), "doc_id"
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads, then read back each record's metadata."""
    archive_path = new_output_path(spark, "warc")
    warc.write_archive(read_table(spark, folder, "pages"), archive_path)
    records = (
        warc.read_records(spark, archive_path)
        .withColumn("size", F.length("payload"))
        .drop("payload", "url")
    )
    return warc.resolve_revisits(
        records, "page_id", "size", "payload_digest"
    ).selectExpr(
        "page_id",
        "bigint(response.size) as payload_bytes",
        "response.payload_digest",
        "record_type",
        "if(record_type = 'revisit', response.page_id, null) as refers_to",
    )


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the exact duplicate to keep, which is the one with the largest id.

    The index keeps the first copy it sees, so it is initialized with the newer half of the corpus.
    The older half is then deduplicated against it and appended.
    """
    docs = read_table(spark, folder)
    index = DigestIndex(spark, new_output_path(spark, "digests"))
    median_id = docs.agg(F.percentile_approx("doc_id", 0.5, 100)).first()[0]
    is_newer = F.coalesce(F.col("doc_id") > F.lit(median_id), F.lit(False))
    dedup_results = materialize(
        index.admit(docs.filter(is_newer), "newer").union(
            index.admit(docs.filter(~is_newer), "older")
        )
    )
    group_sizes = dedup_results.groupBy("digest").agg(F.count("*").alias("group_size"))
    return salted_join(dedup_results, group_sizes, ["digest"], ["doc_id"]).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) as text_sha256"
    )


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, folder)).select(
        "doc_id", "n_shingles", "component_id"
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its document count."""
    docs = read_table(spark, folder)
    return mixing.replicate(docs, mixing.compute_sampling_rates(docs))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model with the labels of one of four folds held out, then score every document."""
    is_held_out = in_fold(4, 2)
    model = toxicity.train(
        read_table(spark, folder),
        read_table(spark, folder, "labels").filter(~is_held_out),
    )
    scores = _read_texts(spark, folder).select(
        "doc_id", is_held_out.alias("held_out"), model.score(spark).alias("score")
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under models trained with one of seven folds held out."""
    docs = _read_texts(spark, folder)
    is_held_out = in_fold(7, 2)
    model = likelihood.train(
        docs.filter(~is_held_out), PieceModel.load(tokenizer_path(PIECES_FILE))
    )
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the full matches of the fixed rules."""

    def format_spans(spans_expr: str) -> Column:
        return F.expr(
            f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    model = secret_scan.train(secret_scan.label_samples(read_table(spark, folder)))
    kinds = [kind for kind, _, _ in secret_scan.RULES]
    return model.scan(_read_texts(spark, folder), whole_matches=True).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) as n_{kind}"
            )
            for kind in kinds
        ),
        F.sha2(
            format_spans(
                f"filter(spans, span -> span.kind != '{secret_scan.RANDOM_KIND}')"
            ),
            256,
        ).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and return removal statistics per document."""
    return remove_repeats(read_table(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) as n_removed",
        "bigint(size(spans)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    encoded = Tokenizer(tokenizer_path(BPE_FILE)).encode(
        _read_texts(spark, folder), decoded=True
    )
    return encoded.select("doc_id", *token_digests())


def group_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Map each frequent word of six or more letters to a much more frequent spelling at edit distance 1, if any."""
    return spelling.find_spelling_variants(_read_texts(spark, folder))


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 phrases of two to five words by ratio of observed to expected frequency."""
    return find_collocations(
        repartition_for_parallelism(
            read_table(spark, folder).select("doc_id", "lang", "text"), "doc_id"
        )
    )


def audit_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation for training and return digests of the content recovered from its text and loss mask."""
    return chat.digest_chats(
        chat.format_chats(read_table(spark, folder, "conversations"))
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 of the space-separated ``ids`` and of the ``decoded`` text."""
    return [
        F.expr("bigint(size(ids)) as n_tokens"),
        F.expr("sha2(array_join(cast(ids as array<string>), ' '), 256) as ids_sha256"),
        F.expr("sha2(decoded, 256) as decoded_sha256"),
    ]
