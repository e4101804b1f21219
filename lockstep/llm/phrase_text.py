"""Tokenize and dictionary-encode a corpus once, so that phrase counting passes read word IDs instead of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm.batches import (
    Columns,
    flatten_strings,
    list_array,
    map_partitions,
    sizes_to_offsets,
    slice_batch,
)
from lockstep.llm.documents import materialize, valid_utf8_text

UNKNOWN_LANGUAGE = "und"

# Delimiters end a segment, and phrases never span segments. Spaces and tabs only end a word.
_IS_DELIMITER_BYTE = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IS_WORD_BYTE = ~_IS_DELIMITER_BYTE & ~np.isin(np.arange(256), list(b" \t"))

_SHARD_BYTES = 2 << 20
_SHARDS_SCHEMA = (
    "lang string, words string, counts array<int>, size bigint, positions binary"
)


def encode_shards(docs: DataFrame) -> DataFrame:
    """Encode documents as shard rows, each covering about 2 MB of text in one ``lang``. No shuffle is needed.

    A shard holds its distinct space-separated ``words``, their ``counts``, and ``size`` encoded ``positions``.
    """
    lang = F.make_valid_utf8(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(
        lang.alias("lang"), F.concat(valid_utf8_text(), F.lit("\n")).alias("text")
    )
    return materialize(
        map_partitions(texts, _encode_batches, _SHARDS_SCHEMA), large_rows=True
    )


@dataclass(frozen=True)
class Shard:
    """A decoded shard. ``word_at`` is the word ID at each position, and ``continues`` is false at segment starts."""

    lang: str
    words: list[bytes]
    word_at: np.ndarray
    continues: np.ndarray

    @classmethod
    def all_of(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
        for batch in batches:
            for lang, words, positions in zip(
                batch["lang"], batch["words"], batch["positions"]
            ):
                packed = np.frombuffer(positions.as_buffer(), "<i4")
                continues_segment = np.append((packed & 1).astype(bool), False)
                yield cls(
                    lang.as_py(),
                    words.as_buffer().to_pybytes().split(b" "),
                    packed >> 1,
                    continues_segment,
                )


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        lang_ids = langs.indices.to_numpy()
        rows_by_lang = np.split(
            lang_ids.argsort(kind="stable"), np.cumsum(np.bincount(lang_ids))
        )
        for lang, row_indices in zip(langs.dictionary.to_pylist(), rows_by_lang):
            for chunk in slice_batch(batch.take(row_indices), "text", _SHARD_BYTES):
                yield from _encode_texts(lang, chunk["text"])


def _encode_texts(lang: str, texts: pa.Array) -> Iterator[Columns]:
    """Encode newline-terminated texts as one shard. Yield nothing if they contain no words."""
    data, _ = flatten_strings(pc.ascii_lower(texts))
    in_word = _IS_WORD_BYTE[data]
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    if len(starts):
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(ends - starts)),
            pa.py_buffer(data[in_word]),
        ]
        words = pa.Array.from_buffers(
            pa.large_string(), len(starts), buffers
        ).dictionary_encode()
        word_ids = words.indices.to_numpy()
        vocabulary = words.dictionary.cast(pa.string())
        continues_segment = np.roll(
            ~np.logical_or.reduceat(_IS_DELIMITER_BYTE[data], starts), 1
        )
        yield {
            "lang": [lang],
            "words": pc.binary_join(list_array([0, len(vocabulary)], vocabulary), " "),
            "counts": list_array([0, len(vocabulary)], np.bincount(word_ids)),
            "size": [len(word_ids)],
            "positions": [(word_ids << 1 | continues_segment).astype("<i4").tobytes()],
        }
