"""Typed content parts, and the chat template that renders turns as a single text with control tokens.

A turn is rendered as ``<|im_start|>role``, a newline, its content and ``<|im_end|>``. An image, audio
clip or document becomes a numbered placeholder such as ``<|image_0|>``. Every control token begins with
``<|``. Roles and texts are escaped by adding a backslash between any ``<`` and ``|`` separated by zero or
more backslashes. This prevents control token injection, and removing the backslash restores the content exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_CONTROL_TOKEN = re.compile(r"<\|(\w+)\|>")
_UNSAFE = re.compile(r"<(?=\\*\|)")
_ESCAPED = re.compile(r"<\\(?=\\*\|)")
_ESCAPED_IN_ROLE = re.compile(r"\\([\\n])")


class Visitor(Protocol):
    def visit_text(self, part: Text) -> None: ...
    def visit_image(self, part: Image) -> None: ...
    def visit_audio(self, part: Audio) -> None: ...
    def visit_document(self, part: Document) -> None: ...


class Text(NamedTuple):
    text: str

    def accept(self, visitor: Visitor) -> None:
        visitor.visit_text(self)


class Image(NamedTuple):
    uri: str | None
    width: int | None = None
    height: int | None = None

    def accept(self, visitor: Visitor) -> None:
        visitor.visit_image(self)


class Audio(NamedTuple):
    uri: str | None
    seconds: float | None = None

    def accept(self, visitor: Visitor) -> None:
        visitor.visit_audio(self)


class Document(NamedTuple):
    uri: str | None
    pages: int | None = None

    def accept(self, visitor: Visitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document

_ATTACHMENT_TYPES = {"image": Image, "audio": Audio, "document": Document}


def parse_part(struct: Mapping) -> Part:
    """Convert a struct to a typed part. An unknown ``kind`` becomes a document if it has a ``uri``, otherwise text."""
    kind = struct.get("kind")
    if kind == "text" or (kind not in _ATTACHMENT_TYPES and struct.get("uri") is None):
        return Text(struct.get("text") or "")
    attachment_cls = _ATTACHMENT_TYPES.get(kind, Document)
    return attachment_cls(*map(struct.get, attachment_cls._fields))


@dataclass(frozen=True)
class ChatTemplate:
    """Configuration for the loss mask and for attachment token counts.

    An image uses one token per square patch after downscaling to fit ``max_image_side``. Unknown sizes default
    to the maximum for an image, ``unknown_seconds`` for an audio clip and one page for a document.
    """

    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False
    patch_pixels: int = 28
    max_image_side: int = 896
    tokens_per_second: int = 25
    unknown_seconds: float = 30.0
    tokens_per_page: int = 256


class Attachment(NamedTuple):
    """Metadata for a placeholder. ``start`` is its offset in code points, and ``tokens`` its expanded length."""

    kind: str
    uri: str | None
    start: int
    tokens: int


@dataclass
class ChatRenderer:
    """Visitor that renders turns and records their loss spans and attachments in order."""

    template: ChatTemplate
    loss_spans: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[Attachment] = field(default_factory=list)
    _written: list[str] = field(default_factory=list)
    _unwritten: list[str] = field(default_factory=list)
    _length: int = 0
    _is_trained: bool = False

    @property
    def text(self) -> str:
        return "".join(self._written)

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        self._is_trained = role in self.template.trained_roles
        role_line = role.replace("\\", "\\\\").replace("\n", "\\n")
        self._write(f"{TURN_START}{escape(role_line)}\n")
        for part in parts:
            part.accept(self)
        self._end_text()
        self._write(TURN_END, self._is_trained and self.template.train_on_turn_end)
        self._write("\n")

    def visit_text(self, part: Text) -> None:
        # Buffer adjacent text parts and escape them together, since their concatenation could form a control token.
        self._unwritten.append(part.text)

    def visit_image(self, part: Image) -> None:
        max_side = self.template.max_image_side
        patch_size = self.template.patch_pixels
        sides = [_size_or_default(side, max_side) for side in (part.width, part.height)]
        patch_counts = (
            math.ceil(side * max_side / (max(max_side, *sides) * patch_size))
            for side in sides
        )
        self._attach("image", part.uri, math.prod(patch_counts))

    def visit_audio(self, part: Audio) -> None:
        seconds = _size_or_default(part.seconds, self.template.unknown_seconds)
        self._attach(
            "audio", part.uri, math.ceil(seconds * self.template.tokens_per_second)
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            _size_or_default(part.pages, 1) * self.template.tokens_per_page,
        )

    def _attach(self, kind: str, uri: str | None, num_tokens: int) -> None:
        self._end_text()
        self.attachments.append(Attachment(kind, uri, self._length, num_tokens))
        self._write(f"<|{kind}_{len(self.attachments) - 1}|>")

    def _end_text(self) -> None:
        self._write(escape("".join(self._unwritten)), self._is_trained)
        self._unwritten.clear()

    def _write(self, text: str, include_in_loss: bool = False) -> None:
        if text and include_in_loss:
            self.loss_spans.append((self._length, self._length + len(text)))
        self._written.append(text)
        self._length += len(text)


def _size_or_default(size: float | None, default: float) -> float:
    return size if size is not None and 0 < size < 1 << 31 else default


def escape(text: str) -> str:
    return _UNSAFE.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("<", text)


def parse(text: str) -> Iterator[tuple[str, list[str | int]]]:
    """Yield the role and content of each turn in a rendered text. Content is a list of texts and attachment indices."""
    pieces = _CONTROL_TOKEN.split(text)
    for token_name, body in zip(pieces[1::2], pieces[2::2]):
        if f"<|{token_name}|>" == TURN_START:
            role_line, _, body = body.partition("\n")
            role = _ESCAPED_IN_ROLE.sub(
                lambda match: match[1].replace("n", "\n"), unescape(role_line)
            )
            content = []
        elif f"<|{token_name}|>" == TURN_END:
            yield role, content
            continue
        else:
            content.append(int(token_name.rpartition("_")[2]))
        if body:
            content.append(unescape(body))
