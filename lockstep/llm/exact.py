"""Exact deduplication against a persistent index of all previously ingested texts.

Texts are duplicates if they are identical after ASCII lowercasing; null text is treated as empty.
The index is a Parquet table bucketed and sorted by digest. Each delivery (a batch of new documents)
is reduced to one row per digest and anti-joined against the index with a sort-merge join that
shuffles only the delivery. The remaining rows are appended.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.llm.documents import (
    digest,
    ascii_lower,
    materialize_with_row_ids,
    select_one_row_per_key,
    materialize,
    text_or_empty,
)
from lockstep.operators.skew import salted_join
from lockstep.workspace import Folder, parallelism

_LAYOUT_FILE = "_layout.json"


def text_digest() -> Column:
    return digest(ascii_lower(text_or_empty())).alias("digest")


class DigestIndex:
    """A persistent digest index at ``path``, created with ``buckets`` buckets if it does not exist.

    Only one job may write to an index at a time.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        folder = Folder(spark, path)
        if not folder.has(_LAYOUT_FILE):
            folder.create(
                _LAYOUT_FILE, json.dumps({"buckets": buckets or parallelism(spark)})
            )
        self.spark = spark
        self.buckets = int(json.loads(folder.read_text(_LAYOUT_FILE))["buckets"])
        # Spark reads bucketing metadata only from the catalog, so register the folder as an external table.
        self._table = (
            f"digest_index_{hashlib.sha256(folder.path.encode()).hexdigest()[:32]}"
        )
        location = folder.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"create table if not exists {self._table} (digest binary, keep_id bigint, delivery string) using parquet "
            f"clustered by (digest) sorted by (digest) into {self.buckets} buckets location '{location}'"
        )
        spark.catalog.refreshTable(self._table)

    @property
    def entries(self) -> DataFrame:
        """One row per text: its ``digest``, canonical document (``keep_id``) and source ``delivery``."""
        return self.spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return self._in_buckets(digests).join(
            self.entries.hint("merge"), "digest", "left_anti"
        )

    def admit(self, docs: DataFrame, delivery: str) -> DataFrame:
        """Add the new texts in ``docs`` to the index and return a deduplication result for each row.

        The output columns are ``doc_id``, ``keep_id`` (the canonical document for the text), ``copies``
        (the number of rows with that text in this delivery), ``kept`` and ``digest``. A text from an
        earlier delivery is not kept again. Otherwise exactly one row is kept, the one with the largest
        id, even if that row is duplicated; null ids sort lowest. Other input columns are ignored. Texts
        are hashed in full regardless of length. An empty delivery adds nothing and returns no rows.

        This is idempotent: ingesting a delivery again under the same name adds no duplicate entries
        and returns the same results, so a job that failed at any point can safely be rerun.
        """
        rows = materialize_with_row_ids(docs.select("doc_id", text_digest()))
        unique_digests = materialize(
            rows.groupBy("digest").agg(
                F.expr("max(struct(doc_id, serial)) as best"),
                F.expr("count(*) as copies"),
            )
        )
        self._append(
            self.unseen(unique_digests).select("digest", "best.doc_id", F.lit(delivery))
        )
        indexed = self._in_buckets(unique_digests).join(
            self.entries.hint("merge"), "digest"
        )
        is_kept = (F.col("delivery") == delivery) & (
            F.col("serial") == F.col("best.serial")
        )
        return salted_join(rows, indexed, ["digest"], ["serial"]).select(
            "doc_id", "keep_id", "copies", is_kept.alias("kept"), "digest"
        )

    def deduplicate(self, docs: DataFrame, delivery: str) -> DataFrame:
        """Add ``docs`` to the index and return the deduplicated rows with all their columns."""
        kept_keys = (
            self.admit(docs, delivery)
            .filter("kept")
            .select(F.struct("doc_id", "digest").alias("key"))
        )
        return select_one_row_per_key(
            docs, F.struct("doc_id", text_digest()), kept_keys
        )

    def copy_to(self, path: str, buckets: int | None = None) -> DigestIndex:
        """Copy the index with one file per bucket, to compact small files or increase the bucket count."""
        target = DigestIndex(self.spark, path, buckets or self.buckets)
        target._append(target.unseen(self.entries))
        return target

    def _in_buckets(self, digests: DataFrame) -> DataFrame:
        return digests.repartition(self.buckets, "digest")

    def _append(self, entries: DataFrame) -> None:
        entries.write.insertInto(self._table)
