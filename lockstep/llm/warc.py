"""WARC 1.1 archives stored as seekable Zstandard bundles, so fetching a record takes one small read.

An archive is a directory. ``bundles`` holds the records, grouped into independent frames, and
``index`` is a Parquet table that maps each record id to a bundle, a frame and an offset in that
frame. Each task attempt writes uniquely named bundles, and Spark commits the index rows of only
one attempt. Reads go through the index, so orphaned bundles from lost executors are never visible.

Executors access the directory through PyArrow, so it must be on a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.llm.batches import Columns, map_partitions, sizes_to_offsets
from lockstep.llm.documents import (
    digest,
    materialize_with_row_ids,
    materialize,
    text_or_empty,
)
from lockstep.llm.seekable import FrameReader, FrameWriter
from lockstep.operators.skew import salted_join
from lockstep.workspace import Folder, parallelism

_INDEX_SCHEMA = (
    "record_id string, page_id bigint, bundle string, frame int, offset int, length int"
)
_RECORDS_SCHEMA = (
    "record_id string, page_id bigint, url string, record_type string, refers_to string, "
    "payload_digest string, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_READ = 16


def write_archive(
    pages: DataFrame,
    path: str,
    revisit_from: int = 0,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> None:
    """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

    Empty input produces an archive with no records.

    The payload is the UTF-8 encoded html, or empty if it is null. Identical payloads of at least
    ``revisit_from`` bytes are deduplicated: the page with the largest id is written as a ``response``,
    and the rest as ``revisit`` records that refer to it. Null ids sort lowest, and only one of a set of
    duplicate rows becomes the response. URLs are percent-encoded where a header requires it; null or
    empty URLs become ``about:blank``. Other columns are ignored. Frames and bundles roll over after
    reaching their target size, so a record is never split, whatever its length.
    """
    payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("content", digest(F.col("payload")))
    metadata = materialize_with_row_ids(payloads.drop("payload"))
    originals = metadata.groupBy("content").agg(
        F.expr("max(struct(page_id, url, serial)) as original")
    )
    contents = (
        payloads.groupBy("content")
        .agg(F.first("payload").alias("payload"))
        .join(originals, "content")
    )
    is_response = f"serial = original.serial or length(payload) < {int(revisit_from)}"
    records = salted_join(
        metadata,
        contents.withColumn("sha1", F.unhex(F.sha1("payload"))),
        ["content"],
        ["serial"],
    )
    records = records.selectExpr(
        "page_id",
        "url",
        "serial",
        "sha1",
        "original",
        f"if({is_response}, payload, null) as payload",
    )
    folder = Folder(pages.sparkSession, path).path
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_bundles,
        folder=folder,
        run=uuid.uuid4(),
        date=date,
        frame_bytes=frame_bytes,
        bundle_bytes=bundle_bytes,
    )
    map_partitions(records, write, _INDEX_SCHEMA).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_records(
    spark: SparkSession, path: str, lookup_keys: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records, optionally filtered by the ``record_id`` or ``page_id`` in ``lookup_keys``.

    Only frames containing matching records are fetched. A revisit has no ``payload`` and references its
    response in ``refers_to``. A payload digest mismatch fails the job.
    """
    entries = read_index(spark, path)
    if lookup_keys is not None:
        entries = entries.join(lookup_keys, lookup_keys.columns, "left_semi")
    entries = entries.select("bundle", "frame", "offset", "length")
    repartitioned = entries.repartition(
        parallelism(spark), "bundle", F.expr(f"frame div {_FRAMES_PER_READ}")
    )
    read = partial(_read_bundles, folder=Folder(spark, path).path)
    return map_partitions(
        repartitioned.sortWithinPartitions("bundle", "frame", "offset"),
        read,
        _RECORDS_SCHEMA,
    )


def read_pages(
    spark: SparkSession, path: str, lookup_keys: DataFrame | None = None
) -> DataFrame:
    """Return the ``page_id``, ``url`` and ``html`` of each record selected by ``read_records``.

    A revisit resolves to the html of its response, which is fetched once even if it is not in ``lookup_keys``.
    URLs are returned as stored in the archive, and null html is read back as an empty string.
    """
    records = materialize(read_records(spark, path, lookup_keys))
    responses = records.filter("refers_to is null")
    revisits = records.filter("refers_to is not null")
    originals = responses
    if lookup_keys is not None:
        originals = materialize(
            read_records(
                spark, path, revisits.selectExpr("refers_to as record_id").distinct()
            )
        )
    payloads = originals.selectExpr("record_id as refers_to", "payload")
    resolved_revisits = salted_join(
        revisits.drop("payload"), payloads, ["refers_to"], ["record_id"]
    )
    return responses.unionByName(resolved_revisits).selectExpr(
        "page_id", "url", "string(payload) as html"
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add a ``response`` struct with the given ``columns`` from the record that holds each row's payload."""
    records = materialize(
        records.withColumn("response_id", F.coalesce("refers_to", "record_id"))
    )
    responses = records.filter("refers_to is null").select(
        "response_id", F.struct(*columns).alias("response")
    )
    return salted_join(records, responses, ["response_id"], ["record_id"], "left").drop(
        "response_id"
    )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = f"{folder}/bundles".partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _to_target_uri(url: str | None) -> str:
    return quote(url or _DEFAULT_URL, safe=string.punctuation)


def _serialize_record(
    row: dict, run: uuid.UUID, date: str
) -> tuple[str, int | None, bytes]:
    """Serialize a page as a WARC record, returning the record id, page id and record bytes."""
    record_id = f"<{uuid.uuid5(run, str(row['serial'])).urn}>"
    fields = {
        "WARC-Type": "revisit" if row["payload"] is None else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _to_target_uri(row["url"]),
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(row['sha1']).decode()}",
    }
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
    if row["payload"] is None:
        block += _BLANK_LINE
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{uuid.uuid5(run, str(row['original']['serial'])).urn}>",
            "WARC-Refers-To-Target-URI": _to_target_uri(row["original"]["url"]),
            "WARC-Refers-To-Date": date,
        }
    else:
        block += (
            b"\r\nContent-Length: %d" % len(row["payload"])
            + _BLANK_LINE
            + row["payload"]
        )
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return (
        record_id,
        row["page_id"],
        header.encode() + _BLANK_LINE + block + _BLANK_LINE,
    )


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    payload_digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if hashlib.sha1(payload).digest() != base64.b32decode(payload_digest):
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )
    return {
        "record_id": fields["WARC-Record-ID"],
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": fields.get("WARC-Refers-To"),
        "payload_digest": payload_digest,
        "payload": payload,
    }


def _batch_into_frames(
    records: Iterable[tuple], frame_bytes: int
) -> Iterator[list[tuple]]:
    buffer, size = [], 0
    for record in records:
        buffer.append(record)
        size += len(record[-1])
        if size >= frame_bytes:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def _write_bundles(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    run: uuid.UUID,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> Iterator[Columns]:
    filesystem, bundle_dir = _resolve_filesystem(folder)
    frames = _batch_into_frames(
        (_serialize_record(row, run, date) for row in _rows(batches)), frame_bytes
    )
    for first_frame in frames:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        filesystem.create_dir(bundle_dir)
        with filesystem.open_output_stream(
            f"{bundle_dir}/{bundle}", compression=None
        ) as stream:
            writer = FrameWriter(stream)
            for frame in chain([first_frame], frames):
                record_ids, page_ids, records = zip(*frame)
                lengths = [len(record) for record in records]
                yield {
                    "record_id": record_ids,
                    "page_id": page_ids,
                    "bundle": [bundle] * len(frame),
                    "frame": [writer.write(b"".join(records))] * len(frame),
                    "offset": sizes_to_offsets(lengths)[:-1],
                    "length": lengths,
                }
                if writer.size >= bundle_bytes:
                    break
            writer.finish()


def _read_bundles(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    filesystem, bundle_dir = _resolve_filesystem(folder)
    for bundle, bundle_entries in groupby(_rows(batches), itemgetter("bundle")):
        with filesystem.open_input_file(f"{bundle_dir}/{bundle}") as stream:
            reader = FrameReader(stream)
            for frame, entries in groupby(bundle_entries, itemgetter("frame")):
                content = reader.read(frame)
                records = [
                    _parse_record(
                        content[entry["offset"] : entry["offset"] + entry["length"]]
                    )
                    for entry in entries
                ]
                yield {
                    name: [record[name] for record in records] for name in records[0]
                }
