"""The log as a Kafka topic of exactly one partition, which is what gives it a total order.

Needs Spark's ``spark-sql-kafka`` package. TLS and SASL settings go in ``options``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lockstep.operators.changes import between


def to_log_records(messages_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to log records. A row from any partition but 0 fails the job."""
    return messages_df.selectExpr(
        "if(partition = 0, offset, raise_error('the log topic must have exactly one partition')) as log_offset",
        "string(key) as record_key",
        "string(value) as record_value",
    )


@dataclass(frozen=True)
class Topic:
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, start: int | None) -> dict[str, str]:
        """Return options that read from offset ``start`` (the earliest offset if None) and fail on data loss."""
        return {
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": (
                "earliest" if start is None else json.dumps({self.name: {"0": start}})
            ),
            "failOnDataLoss": "true",
        }

    def read(self, spark: SparkSession, start: int | None = None) -> DataFrame:
        """Batch-read records from offset ``start``, fetching offset ranges in parallel."""
        reader = spark.read.format("kafka").options(**self.reader_options(start))
        return to_log_records(
            reader.option("minPartitions", spark.sparkContext.defaultParallelism).load()
        )

    def stream(
        self,
        spark: SparkSession,
        start: int | None = None,
        records_per_batch: int = 1_000_000,
    ) -> DataFrame:
        """Stream records from offset ``start`` in micro-batches of at most ``records_per_batch``."""
        reader = spark.readStream.format("kafka").options(**self.reader_options(start))
        reader = reader.options(
            minPartitions=spark.sparkContext.defaultParallelism,
            maxOffsetsPerTrigger=records_per_batch,
        )
        return to_log_records(reader.load())

    def append(
        self, records: DataFrame, start: int, end: int, records_per_write: int = 100_000
    ) -> None:
        """Write the captured log records with offsets in ``[start, end)`` to the topic, in order.

        The single partition allows only one writer at a time, so records are sent in bounded batches. Each
        batch ends on a transaction boundary, so a retry produces only replayed or incomplete transactions,
        which readers drop.
        """
        while start < end:
            tail_df = between(records, min(start + records_per_write, end) - 1, end)
            boundary_offset = (
                tail_df.filter("from_json(record_value, 'Final boolean').Final")
                .selectExpr("min(log_offset)")
                .first()[0]
            )
            batch_end = end if boundary_offset is None else boundary_offset + 1
            self.send(
                between(records, start, batch_end)
                .repartition(1)
                .sortWithinPartitions("log_offset")
            )
            start = batch_end

    def send(self, sorted_df: DataFrame) -> None:
        writer_options = {
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "kafka.enable.idempotence": "true",
        }
        messages_df = sorted_df.selectExpr(
            "record_key as key", "record_value as value", "0 as partition"
        )
        messages_df.write.format("kafka").options(
            topic=self.name, **writer_options
        ).save()
