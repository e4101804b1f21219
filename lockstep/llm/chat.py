"""Format conversations as training text with a loss mask, and parse that text back.

The turns of a conversation are shuffled once and flattened into one row. An oversized conversation is
split into *segments* at turn boundaries, using a running total computed in blocks. Even a conversation
holding a third of the table is therefore distributed across all tasks, without truncation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lockstep.llm.batches import (
    SLICE_BYTES,
    Columns,
    map_partitions,
    map_slices,
    sizes_to_offsets,
    run_starts,
)
from lockstep.llm.chat_template import (
    ChatTemplate,
    ChatRenderer,
    parse,
    parse_part,
    unescape,
)
from lockstep.llm.documents import materialize, valid_utf8_text
from lockstep.model import MAX_KEY
from lockstep.operators.ordered import scan, sum_before
from lockstep.operators.skew import salted_join

SEGMENT_BYTES = 1 << 20

_TURN_SORT_COLUMNS = ["position", "role", "parts"]
_SEGMENT_COLUMNS = ["conv_id", "segment", "is_whole"]
_FORMATTED_SCHEMA = """conv_id bigint, segment bigint, is_whole boolean, text string,
    loss_spans array<struct<start: int, end: int>>,
    attachments array<struct<kind: string, uri: string, start: int, tokens: bigint>>, attachment_tokens bigint"""
_PARSED_SCHEMA = """conv_id bigint, segment bigint, is_whole boolean,
    turns array<struct<role: string, parts: array<struct<kind: string, text: string, uri: string>>>>,
    loss_text string, formatted_chars bigint, attachment_tokens bigint"""
_DIGESTS_SCHEMA = "conv_id bigint, turns_sha256 string, loss_sha256 string"
# Approximate overhead of a turn's control tokens or a part's placeholder.
_MARKUP_BYTES = 32


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    parts: str | None = None,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Flatten rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation.

    ``parts`` may name a column to use instead of ``text``: an array of structs with a ``kind`` of text, image,
    audio or document, and any of ``text``, ``uri``, ``width``, ``height``, ``seconds`` and ``pages``.

    The result has the ``text``, its ``loss_spans`` in code points, its ``attachments`` in placeholder order,
    and their total token count in ``attachment_tokens``. A conversation larger than ``segment_bytes`` has
    ``is_whole`` set to false and is split into rows whose texts concatenate in ``segment`` order.
    A single turn is never split, regardless of length.

    Turns are sorted by number, nulls last, with ties broken by role and content. Duplicate rows are separate turns.
    A null role or text is treated as empty, null parts are skipped, and all rows with a null id form one
    conversation. Empty input yields no rows, and other columns are ignored.
    """
    if segment_bytes < 1:
        raise ValueError("segment_bytes must be positive")
    content = (
        F.col(parts)
        if parts
        else F.array(
            F.struct(F.lit("text").alias("kind"), valid_utf8_text().alias("text"))
        )
    )
    normalized_df = turns_df.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(MAX_KEY)).alias("position"),
        valid_utf8_text("role").alias("role"),
        content.alias("parts"),
    )
    sized_df = normalized_df.withColumn(
        "bytes", F.expr(_turn_bytes(normalized_df.schema["parts"].dataType.elementType))
    )
    segments_df = (
        _split_into_segments(sized_df, segment_bytes)
        .groupBy("conversation.conv_id", "segment", "is_whole")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS))).alias("turns"),
            F.sum("bytes").alias("bytes"),
        )
    )
    return map_partitions(
        segments_df, partial(_format_segments, template=template), _FORMATTED_SCHEMA
    )


def parse_chats(formatted_df: DataFrame) -> DataFrame:
    """Parse each ``format_chats`` row into its ``turns`` of ``role`` and ``parts``, and its ``loss_text``.

    Both are parsed from the text and unescaped. Adjacent text parts are merged, and empty ones are dropped.
    """
    return map_slices(formatted_df, _parse_segments, _PARSED_SCHEMA)


def digest_chats(formatted_df: DataFrame) -> DataFrame:
    """Return one audit row per conversation, computed entirely from the output of ``format_chats``.

    The columns are ``conv_id``, ``n_turns``, ``turns_sha256`` (over each turn's role and text, newline-terminated),
    ``loss_chars`` and ``loss_sha256`` (over all text in loss spans), ``formatted_chars`` and ``attachment_tokens``.
    """
    transcript_sql = "array_join(transform(turns, turn -> concat(turn.role, '\\n', array_join(turn.parts.text, ''), '\\n')), '')"
    # Only segmented conversations keep their texts, since SHA-256 has to process the segments sequentially.
    stats_df = materialize(
        parse_chats(formatted_df).selectExpr(
            *_SEGMENT_COLUMNS,
            "bigint(size(turns)) as n_turns",
            f"if(is_whole, sha2({transcript_sql}, 256), {transcript_sql}) as turns_sha256",
            "bigint(length(loss_text)) as loss_chars",
            "if(is_whole, sha2(loss_text, 256), loss_text) as loss_sha256",
            "formatted_chars",
            "attachment_tokens",
        )
    )
    whole_df = stats_df.filter("is_whole").drop("segment", "is_whole")
    segmented_df = stats_df.filter("not is_whole")
    if segmented_df.isEmpty():
        return whole_df
    sorted_df = segmented_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    digests_df = map_partitions(sorted_df, _digest_sorted_segments, _DIGESTS_SCHEMA)
    combined_df = segmented_df.drop(*digests_df.columns[1:]).unionByName(
        digests_df, allowMissingColumns=True
    )
    agg_exprs = (
        (F.max if name in digests_df.columns else F.sum)(name).alias(name)
        for name in whole_df.columns[1:]
    )
    return whole_df.unionByName(combined_df.groupBy("conv_id").agg(*agg_exprs))


def _turn_bytes(part_schema: StructType) -> str:
    size_exprs = [
        f"coalesce(octet_length(part.{name}), 0)"
        for name in ("text", "uri")
        if name in part_schema.names
    ]
    sum_sql = " + ".join(["total", f"{_MARKUP_BYTES}", *size_exprs])
    return f"{_MARKUP_BYTES} + octet_length(role) + coalesce(aggregate(parts, 0L, (total, part) -> {sum_sql}), 0)"


def _split_into_segments(turns_df: DataFrame, segment_bytes: int) -> DataFrame:
    sizes_df = turns_df.groupBy("conversation").agg(F.sum("bytes").alias("total"))
    oversized_df = materialize(sizes_df.filter(F.col("total") > segment_bytes))
    whole_exprs = ["*", "0L as segment", "true as is_whole"]
    if oversized_df.isEmpty():
        return turns_df.selectExpr(*whole_exprs)
    joined_df = salted_join(
        turns_df, oversized_df, ["conversation"], _TURN_SORT_COLUMNS, "left"
    )
    offsets_df = scan(
        joined_df.filter("total is not null"),
        *_TURN_SORT_COLUMNS,
        within=["conversation"],
        before=sum_before("bytes"),
    )
    segmented_df = offsets_df.selectExpr(
        "* except (before)",
        f"before div {segment_bytes} as segment",
        "false as is_whole",
    )
    return (
        joined_df.filter("total is null")
        .selectExpr(*whole_exprs)
        .unionByName(segmented_df)
    )


def _format_segments(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[Columns]:
    for batch in batches:
        starts = run_starts(
            sizes_to_offsets(batch["bytes"].to_numpy())[:-1] // SLICE_BYTES
        ).tolist()
        for segments in (
            batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])
        ):
            renderers = [ChatRenderer(template) for _ in range(len(segments))]
            for renderer, turns in zip(renderers, segments["turns"].to_pylist()):
                for turn in turns:
                    parts = turn["parts"] or ()
                    renderer.add_turn(
                        turn["role"],
                        (parse_part(part) for part in parts if part is not None),
                    )
            yield {
                **{name: segments[name] for name in _SEGMENT_COLUMNS},
                "text": [renderer.text for renderer in renderers],
                "loss_spans": [renderer.loss_spans for renderer in renderers],
                "attachments": [renderer.attachments for renderer in renderers],
                "attachment_tokens": [
                    sum(attachment.tokens for attachment in renderer.attachments)
                    for renderer in renderers
                ],
            }


def _parse_segments(batch: pa.RecordBatch) -> Columns:
    texts, span_lists, attachment_lists = (
        batch[name].to_pylist() for name in ("text", "loss_spans", "attachments")
    )

    def build_part(content: str | int, attachments: list[dict]) -> tuple:
        if isinstance(content, str):
            return "text", content, None
        return attachments[content]["kind"], None, attachments[content]["uri"]

    return {
        **{name: batch[name] for name in (*_SEGMENT_COLUMNS, "attachment_tokens")},
        "turns": [
            [
                (role, [build_part(content, attachments) for content in contents])
                for role, contents in parse(text)
            ]
            for text, attachments in zip(texts, attachment_lists)
        ],
        "loss_text": [
            "".join(unescape(text[span["start"] : span["end"]]) for span in spans)
            for text, spans in zip(texts, span_lists)
        ],
        "formatted_chars": list(map(len, texts)),
    }


def _digest_sorted_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    segments = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
        digests = {"turns_sha256": hashlib.sha256(), "loss_sha256": hashlib.sha256()}
        for segment in conv_segments:
            for name, digest in digests.items():
                digest.update(segment[name].encode())
        yield {
            "conv_id": [conv_id],
            **{name: [digest.hexdigest()] for name, digest in digests.items()},
        }
