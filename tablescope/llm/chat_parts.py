"""Typed chat message parts and the chat template that renders them as a single string.

A turn is `<|im_start|>role\\n...<|im_end|>\\n`, and an attachment is a numbered placeholder such as `<|image_2|>`.
Every special token starts with `<|`, which never appears in escaped text, so message content cannot inject a turn.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
PART_SCHEMA = "struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

_OPENER = re.compile(r"<(?=\\*\|)")
_ESCAPED_OPENER = re.compile(r"<\\(?=\\*\|)")
_PLACEHOLDER = re.compile(r"<\|[a-z]+_\d+\|>")
_MAX_AUDIO_SECONDS = 1e9


@dataclass(frozen=True)
class TokenRates:
    """Token costs of each attachment type for a model's encoders."""

    image_tile_side: int = 512
    per_image_tile: int = 170
    per_image: int = 85
    per_audio_second: float = 25.0
    per_document_page: int = 256


@dataclass(frozen=True)
class Text:
    """The text content of a message."""

    text: str

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    """An image attachment, with dimensions in pixels."""

    uri: str | None
    width: int
    height: int

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    """An audio attachment."""

    uri: str | None
    seconds: float

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    """A file attachment that is neither an image nor audio."""

    uri: str | None
    pages: int

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document


def parse_parts(raw_parts: Sequence[Mapping | None] | None) -> Iterator[Part]:
    """Parse raw parts into typed objects. Adjacent texts are merged so a special token cannot form across parts."""
    for is_text, parts in groupby(
        filter(None, raw_parts or ()), lambda part: part["kind"] in (None, "text")
    ):
        if is_text:
            yield Text("".join(part["text"] or "" for part in parts))
        else:
            yield from map(_parse_attachment, parts)


@dataclass
class Flattener:
    """A visitor that renders turns and records loss spans and the attachment metadata for each placeholder.

    Offsets are in code points. `plain_texts` holds the segments whose tokens still need to be counted by a tokenizer.
    """

    rates: TokenRates
    trained_roles: Sequence[str]
    attachments_before: int = 0
    pieces: list[str] = field(default_factory=list)
    plain_texts: list[str] = field(default_factory=list)
    loss_spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    n_chars: int = 0
    n_marker_tokens: int = 0
    in_trained_turn: bool = False

    def visit_turn(self, role: str, parts: Iterator[Part]) -> None:
        """Render a complete turn."""
        self.in_trained_turn = role in self.trained_roles
        self._write_marker(TURN_START, 1)
        self._write_plain(quote(role, safe="") + "\n")
        for part in parts:
            part.accept(self)
        self._write_marker(TURN_END, 2)

    def visit_text(self, part: Text) -> None:
        """Write escaped text, recording a loss span if the turn's role is in `trained_roles`."""
        start = self.n_chars
        self._write_plain(escape(part.text))
        if self.in_trained_turn and part.text:
            self.loss_spans.append({"start": start, "end": self.n_chars})

    def visit_image(self, part: Image) -> None:
        """Write an image placeholder, with a base token cost plus a cost per tile."""
        tiles_x, tiles_y = (
            math.ceil(side / self.rates.image_tile_side)
            for side in (part.width, part.height)
        )
        self._attach(
            "image",
            part.uri,
            self.rates.per_image + self.rates.per_image_tile * tiles_x * tiles_y,
        )

    def visit_audio(self, part: Audio) -> None:
        """Write an audio placeholder, with a token cost proportional to its duration."""
        self._attach(
            "audio", part.uri, math.ceil(part.seconds * self.rates.per_audio_second)
        )

    def visit_document(self, part: Document) -> None:
        """Write a document placeholder, with a token cost proportional to its page count."""
        self._attach("document", part.uri, part.pages * self.rates.per_document_page)

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        number = self.attachments_before + len(self.attachments) + 1
        self.attachments.append(
            {
                "number": number,
                "kind": kind,
                "uri": uri,
                "at": self.n_chars,
                "n_tokens": n_tokens,
            }
        )
        self._write_marker(f"<|{kind}_{number}|>", n_tokens)

    def _write_plain(self, text: str) -> None:
        self.plain_texts.append(text)
        self._write_marker(text, 0)

    def _write_marker(self, text: str, n_tokens: int) -> None:
        self.pieces.append(text)
        self.n_chars += len(text)
        self.n_marker_tokens += n_tokens


def escape(text: str) -> str:
    """Escape special tokens by adding a backslash after each `<` followed by zero or more backslashes and a `|`."""
    return _OPENER.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPED_OPENER.sub("<", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in a formatted chat, with placeholders removed."""
    for turn in formatted.split(TURN_END)[:-1]:
        role, _, body = turn.removeprefix(TURN_START).partition("\n")
        yield unquote(role), "".join(map(unescape, _PLACEHOLDER.split(body)))


def _parse_attachment(part: Mapping) -> Part:
    if part["kind"] == "image":
        return Image(
            part["uri"], max(part["width"] or 1, 1), max(part["height"] or 1, 1)
        )
    if part["kind"] == "audio":
        return Audio(
            part["uri"],
            part["seconds"] if 0 < (part["seconds"] or 0) < _MAX_AUDIO_SECONDS else 1.0,
        )
    return Document(part["uri"], max(part["pages"] or 1, 1))
