"""Encode and decode a corpus with a pretrained byte-level BPE tokenizer.

Token ids and decoded texts match the ``tokenizers`` library without truncation, padding or
added special tokens. The streaming transducer applies the merges once per distinct word in each
slice of documents. Long texts are streamed in chunks. No shuffle is required.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame

from lockstep.llm.batches import (
    Columns,
    EncodedWords,
    flatten_strings,
    list_array,
    map_partitions,
    map_slices,
    sizes_to_offsets,
    slice_batch,
)
from lockstep.llm.documents import valid_utf8_text
from lockstep.llm.transducer import BYTE_ALPHABET, Transducer

_CHAR_TO_BYTE = str.maketrans(BYTE_ALPHABET, "".join(map(chr, range(256))))
_ADDED_TOKEN_PREFIX = b"\xff"
_IDS_PER_STEP = 4096
_WORD_BYTES_PER_STEP = 128 << 10

# For streaming: the characters to pre-tokenize at a time, and the split points to try before the lookahead margin.
CHUNK_CHARS = 1 << 16
_MAX_SPLIT_ATTEMPTS = 64

# Configuration of tokenizers that lowercase the text and keep only words, digits and punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_find_words = regex.compile(_WORD_PATTERN).findall


class Tokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizer.json`` file."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported += [
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        decoder = (config["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or any(unsupported)
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self.transducer = Transducer(model["vocab"], merges, word_suffix)

        self._added = {token["content"]: token["id"] for token in added_tokens}
        added_pattern = (
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )
        self._added_token = re.compile(f"({added_pattern})")
        # Below U+0300 there are no combining characters, and all Unicode versions agree on case and category.
        self._beyond_latin = re.compile(rf"[^\x00-\u02ff]|{added_pattern}")
        hf_tokenizer = tokenizers.Tokenizer.from_file(path)
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        self._drops_white_space = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and config["pre_tokenizer"].get("pretokenizers") == _WORD_SPLITTERS
            and all(token.split() == [token] for token in self._added)
        )

        self._has_decoder = decoder is not None
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._added).items()
        }
        self._spelled, self._bytes = np.full((2, max(id_to_token) + 1), b"", object)
        for token_id, token in id_to_token.items():
            self._spelled[token_id] = b" " + token.encode()
            spaced_token = token.removesuffix(word_suffix) + " " * (
                token != token.removesuffix(word_suffix)
            )
            self._bytes[token_id] = (
                token.encode() if token in self._added else _to_bytes(spaced_token)
            )

    def encode(self, docs: DataFrame, decoded: bool = False) -> DataFrame:
        """Return each row's ``doc_id`` and the token ``ids`` of its full text, plus the decoded text if ``decoded``.

        A null text yields no tokens. Rows are encoded independently, regardless of id, and other columns
        are ignored. Special token strings in a text are encoded as those tokens. Empty input yields no
        rows. A very long text, even one without spaces, needs little memory beyond the row itself.
        """
        tokenizer_bc = docs.sparkSession.sparkContext.broadcast(self)

        def encode_batch(batch: pa.RecordBatch) -> Columns:
            ids = tokenizer_bc.value.encode_texts(batch["text"])
            return {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "decoded": decoded and tokenizer_bc.value.decode_lists(ids),
            }

        schema = "doc_id bigint, ids array<int>" + ", decoded string" * decoded
        return map_slices(
            docs.select("doc_id", valid_utf8_text().alias("text")), encode_batch, schema
        )

    def decode(self, encoded_df: DataFrame, readable: bool = False) -> DataFrame:
        """Decode rows of ``doc_id`` and ``ids`` to ``text``. Null lists count as empty, and unknown ids are skipped.

        If the tokenizer defines no decoder, the result is the token strings joined by spaces. With
        ``readable``, tokens are decoded to their bytes instead, with a space for each end-of-word suffix.
        """
        tokenizer_bc = encoded_df.sparkSession.sparkContext.broadcast(self)

        def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield {
                    "doc_id": batch["doc_id"],
                    "text": tokenizer_bc.value.decode_lists(batch["ids"], readable),
                }

        return map_partitions(
            encoded_df.select("doc_id", "ids"),
            decode_batches,
            "doc_id bigint, text string",
        )

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts that fit in one chunk are batched, and longer ones are streamed."""
        is_long = np.diff(flatten_strings(texts)[1]) > CHUNK_CHARS
        short_texts = texts.filter(~is_long) if is_long.any() else texts
        if self._drops_white_space:
            fragments = EncodedWords.of(short_texts)
        else:
            fragments = EncodedWords(
                short_texts,
                np.arange(len(short_texts)),
                np.arange(len(short_texts) + 1),
            )
        word_lists = list(
            map(self._split, fragments.distinct.to_numpy(zero_copy_only=False))
        )
        encoded = [fragments.expand(self._encode_words(word_lists))]
        for text in texts.filter(is_long):
            ids = np.concatenate(list(self.encode_stream([text.as_py()])))
            encoded.append(list_array([0, len(ids)], ids))
        return pa.concat_arrays(encoded).take(is_long.argsort(kind="stable").argsort())

    def encode_stream(
        self, chunks: Iterable[str], chunk_chars: int = CHUNK_CHARS
    ) -> Iterator[np.ndarray]:
        """Encode an arbitrarily chunked text, yielding token ids once later input can no longer change them.

        Buffers about ``chunk_chars`` characters plus the transducer's buffer, regardless of text or word length.
        Only an unbroken run of combining marks is buffered in full, since normalisation may reorder all of it.
        """
        buffer = ""
        pending = b""
        flush_threshold = chunk_chars
        for chunk in chunks:
            for start in range(0, len(chunk), chunk_chars):
                buffer += chunk[start : start + chunk_chars]
                if len(buffer) >= flush_threshold:
                    words, buffer = self._settled_words(buffer)
                    ids, pending = self._release(pending, words)
                    flush_threshold = max(chunk_chars, 2 * len(buffer))
                    yield ids
        yield self._release(pending, [*self._split_bytes(buffer), b""])[0]

    def _settled_words(self, text: str) -> tuple[list[bytes], str]:
        """Split ``text`` near its end, returning the preceding words (the last one partial) and the remaining text.

        The margin after the split point exceeds the pre-tokenizer's lookahead. A split point is safe if
        pre-tokenizing the margin on its own reproduces the remaining words exactly.
        """
        words = self._split_bytes(text)
        margin = _MAX_SPLIT_ATTEMPTS + max(map(len, self._added), default=0)
        for split_at in range(
            len(text) - margin, max(len(text) - margin - _MAX_SPLIT_ATTEMPTS, 0), -1
        ):
            if unicodedata.combining(unicodedata.normalize("NFD", text[split_at])[0]):
                continue
            tail_words = self._split_bytes(text[split_at:])
            if not tail_words:
                return [*words, b""], text[split_at:]
            complete_words, (boundary_word, *later_words) = (
                words[: -len(tail_words)],
                words[-len(tail_words) :],
            )
            prefix = boundary_word.removesuffix(tail_words[0])
            if (
                later_words == tail_words[1:]
                and boundary_word.endswith(tail_words[0])
                and not prefix.startswith(_ADDED_TOKEN_PREFIX)
            ):
                return [*complete_words, prefix], text[split_at:]
        return [b""], text

    def _release(self, pending: bytes, words: list[bytes]) -> tuple[np.ndarray, bytes]:
        """Return the stable ids and leftover bytes. The first word continues ``pending``, and the last is partial."""
        *complete_words, partial_word = [pending + words[0], *words[1:]]
        stable_ids, pending = self.transducer.advance(partial_word, ends_word=False)
        return (
            np.append(
                self._encode_words([complete_words]).flatten().to_numpy(),
                np.array(stable_ids, np.int32),
            ),
            pending,
        )

    def _encode_words(self, word_lists: list[list[str | bytes]]) -> pa.ListArray:
        """Return the token ids for each list of complete words and added tokens."""
        # Prepend the added tokens so that they get the lowest dictionary codes.
        words = pa.array(
            [*map(_encode_added_token, self._added), *chain.from_iterable(word_lists)],
            pa.binary(),
        ).dictionary_encode()
        regular_words = pa.record_batch({"word": words.dictionary[len(self._added) :]})
        ids = [
            pa.array(
                [[token_id] for token_id in self._added.values()], pa.list_(pa.int32())
            )
        ]
        ids += [
            self.transducer.encode(chunk["word"])
            for chunk in slice_batch(regular_words, "word", _WORD_BYTES_PER_STEP)
        ]
        codes = words.indices.to_numpy()[len(self._added) :]
        return EncodedWords(
            words.dictionary, codes, sizes_to_offsets(list(map(len, word_lists)))
        ).expand(pa.concat_arrays(ids))

    def decode_lists(self, id_lists: pa.ListArray, readable: bool = False) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).tolist()
        texts = []
        for start, end in zip(offsets, offsets[1:]):
            id_chunks = (
                ids[offset : min(offset + _IDS_PER_STEP, end)]
                for offset in range(start, end, _IDS_PER_STEP)
            )
            texts.append("".join(self.decode_stream(id_chunks, readable)))
        return texts

    def decode_stream(
        self, id_chunks: Iterable[np.ndarray], readable: bool = False
    ) -> Iterator[str]:
        """Decode token ids incrementally, yielding the characters completed by each chunk.

        The only state is up to three bytes of an incomplete character, and whether the first
        token has been seen. Invalid or truncated byte sequences become U+FFFD.
        """
        id_to_bytes = self._bytes if readable or self._has_decoder else self._spelled
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        strip_leading_space = id_to_bytes is self._spelled
        for ids in id_chunks:
            if content := b"".join(
                id_to_bytes[ids[(ids >= 0) & (ids < len(id_to_bytes))]].tolist()
            ):
                yield utf8_decoder.decode(content[strip_leading_space:])
                strip_leading_space = False
        yield utf8_decoder.decode(b"", final=True)

    def _split_bytes(self, text: str) -> list[bytes]:
        return [
            word.encode() if isinstance(word, str) else word
            for word in self._split(text)
        ]

    def _split(self, text: str) -> list[str | bytes]:
        """Pre-tokenize a text into added tokens and normalised words. Merges never cross these boundaries."""
        if self._drops_white_space and not self._beyond_latin.search(text):
            return _find_words(text.lower())
        words = []
        for part in self._added_token.split(text):
            if part in self._added:
                words.append(_encode_added_token(part))
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    _to_bytes(word)
                    for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words


def _to_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


def _encode_added_token(added_token: str) -> bytes:
    """Prefix an added token with a byte that never occurs in UTF-8, so it cannot collide with a regular word."""
    return _ADDED_TOKEN_PREFIX + added_token.encode()
