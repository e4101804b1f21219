"""Kafka log tests that do not require a broker: column mapping, reader options and write order."""

import json

import pytest
from pyspark.errors import PySparkException

from lockstep.sources.kafka import Topic, to_log_records
from tests.builders import envelope, records, table, write

# Placeholder broker address; the tests never connect to it.
TOPIC = Topic("broker.invalid:9092", "changes")
MESSAGES_SCHEMA = "partition int, offset bigint, key binary, value binary"


def test_converts_messages_to_records_and_rejects_second_partition(spark):
    assert to_log_records(
        table(spark, [(0, 7, b"k", "é".encode())], MESSAGES_SCHEMA)
    ).first() == (7, "k", "é")
    with pytest.raises(PySparkException, match="exactly one partition"):
        to_log_records(table(spark, [(1, 7, b"k", b"v")], MESSAGES_SCHEMA)).collect()


def test_reader_starts_at_absolute_offset_and_fails_on_data_loss():
    options = TOPIC.reader_options(start=42)
    assert (json.loads(options["startingOffsets"]), options["failOnDataLoss"]) == (
        {"changes": {"0": 42}},
        "true",
    )


def test_append_preserves_record_order_and_transaction_boundaries(spark, monkeypatch):
    sent_batches = []
    monkeypatch.setattr(
        Topic,
        "send",
        lambda _, batch_df: sent_batches.append(
            [row.log_offset for row in batch_df.collect()]
        ),
    )
    log = [
        envelope("0/1", write(n), index=n, final=n == size - 1, total=size)
        for size in (3, 1, 1, 1)
        for n in range(size)
    ]
    TOPIC.append(
        records(spark, log).repartition(4), start=0, end=6, records_per_write=2
    )
    assert sent_batches == [[0, 1, 2], [3, 4], [5]]
