"""Format multimodal conversations (text, image, audio and document parts) for training, using only Spark SQL.

A turn is rendered as ``<s>role``, a newline, its newline-separated parts, and ``</s>``. Each attachment is replaced
by a placeholder, and a separate array column records what it refers to and how many tokens it expands to.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    lit,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from leafline.llm.support.joins import materialize_and_cleanup, salted_join

PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
TURNS_PER_CHUNK = 256


@dataclass(frozen=True)
class ChatTemplate:
    """The control tokens of a chat format. ``reserved`` tokens are known to the model but unused by the format."""

    turn_start: str = "<s>"
    turn_end: str = "</s>"
    image: str = "<image>"
    audio: str = "<audio>"
    document: str = "<document>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self._controls}
        for token in self._controls:
            if (
                not token
                or token[0].isalnum()
                or set(token) & set("&#;\n")
                or set(token[1:]) & first_chars
            ):
                raise ValueError(
                    f"{token!r} must open with a sign that is inside no control string, and lack &#;"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (
            self.turn_start,
            self.turn_end,
            self.image,
            self.audio,
            self.document,
            *self.reserved,
        )

    def escape(self, text: Column, one_line: bool = False) -> Column:
        """Escape ``&`` and the first character of each control token as character references, e.g. ``&#60;/s>``."""
        for token in ("&", *self._controls, *["\n"] * one_line):
            text = replace(
                text, lit(token), lit(_to_char_reference(token[0]) + token[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        for char in (*sorted({token[0] for token in self._controls}), "\n", "&"):
            text = replace(text, lit(_to_char_reference(char)), lit(char))
        return text


@dataclass(frozen=True)
class TokenRates:
    """A model's token costs for attachments. An attachment of unknown size counts as one tile, second or page."""

    tile_pixels: int = 512
    per_image: int = 85
    per_tile: int = 170
    per_audio_second: int = 25
    per_page: int = 256


class PartVisitor(ABC):
    """Builds a column expression that dispatches on the part type. Unknown and null types are treated as text."""

    def visit(self, part: Column) -> Column:
        return (
            when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    @abstractmethod
    def visit_text(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_image(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_audio(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Flattens a part into its rendered ``text`` and, for attachments, its ``type``, ``uri`` and ``n_tokens``."""

    template: ChatTemplate
    rates: TokenRates

    def visit_text(self, part: Column) -> Column:
        return self._flat(
            self.template.escape(coalesce(part["text"], lit(""))), *[lit(None)] * 3
        )

    def visit_image(self, part: Column) -> Column:
        cols, rows = (
            ceil(_size(part[dim]) / self.rates.tile_pixels)
            for dim in ("width", "height")
        )
        return self._placeholder(
            part,
            self.template.image,
            self.rates.per_image + self.rates.per_tile * cols * rows,
        )

    def visit_audio(self, part: Column) -> Column:
        return self._placeholder(
            part,
            self.template.audio,
            _size(part["seconds"]) * self.rates.per_audio_second,
        )

    def visit_document(self, part: Column) -> Column:
        return self._placeholder(
            part, self.template.document, _size(part["pages"]) * self.rates.per_page
        )

    def _placeholder(self, part: Column, placeholder: str, n_tokens: Column) -> Column:
        return self._flat(lit(placeholder), part["type"], part["uri"], ceil(n_tokens))

    @staticmethod
    def _flat(text: Column, part_type: Column, uri: Column, n_tokens: Column) -> Column:
        return struct(
            text.alias("text"),
            part_type.alias("type"),
            uri.alias("uri"),
            n_tokens.alias("n_tokens"),
        )


def text_parts(text: Column) -> Column:
    """Wrap plain text in a single-element parts array."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_TYPE))


def format_conversations(
    turns: DataFrame,
    parts: Column,
    template: ChatTemplate = ChatTemplate(),
    rates: TokenRates = TokenRates(),
    turns_per_chunk: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Render turns (``conv_id``, ``turn``, ``role``) as training text. ``parts`` is an array of ``PART_TYPE``.

    To bound task memory, conversations are split into chunks of ``turns_per_chunk`` turn numbers. Each chunk is a row
    of ``conv_id``, ``piece`` (the chunk id), ``n_pieces``, ``text``, ``loss_spans`` (the trained role's text parts),
    ordered ``attachments``, and ``attachment_tokens``. The ``start`` of a span or attachment is a zero-based code
    point offset into the chunk's text. Concatenating the chunks in order gives the full conversation.

    Null roles, texts and parts arrays are treated as empty. Duplicate rows are kept as separate turns, ties on turn
    number are broken by role and text, and null turn numbers sort last. Null ids are grouped into one conversation.
    Other columns are dropped.
    """
    chunk_id = coalesce(expr(f"turn div {turns_per_chunk}"), lit(2**63 - 1)).alias(
        "piece"
    )
    flat_parts = transform(
        coalesce(parts, array()), PartFlattener(template, rates).visit
    )
    flattened = turns.select(
        "conv_id",
        chunk_id,
        "turn",
        coalesce("role", lit("")).alias("role"),
        flat_parts.alias("parts"),
    )

    header = concat(
        lit(template.turn_start), template.escape(col("role"), one_line=True), lit("\n")
    )
    rendered = flattened.withColumns(
        {"header": header, "body": array_join("parts.text", "\n")}
    )
    length = (F.length("header") + F.length("body") + len(template.turn_end)).cast(
        "bigint"
    )
    turn_window = Window.partitionBy("conv_id", "piece").orderBy(
        "turn", "role", "body", "parts"
    )
    start = (
        F.sum(length).over(
            turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - length
    )

    part_spans = _with_offsets(col("parts"), col("start") + F.length("header"))
    loss_parts = F.filter(
        part_spans,
        lambda part: part["type"].isNull() & (col("role") == template.trained_role),
    )
    turn = struct(
        "start",
        concat("header", "body", lit(template.turn_end)).alias("text"),
        transform(
            loss_parts, lambda part: part.dropFields("type", "uri", "n_tokens")
        ).alias("loss_spans"),
        F.filter(part_spans, lambda part: part["type"].isNotNull()).alias(
            "attachments"
        ),
    )
    chunks = (
        rendered.withColumn("start", start)
        .groupBy("conv_id", "piece")
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )

    chunk_counts = (
        flattened.select("conv_id", "piece")
        .distinct()
        .groupBy(_conversation_join_key())
        .agg(count("*").alias("n_rows"))
    )
    multi_chunk_counts = materialize_and_cleanup(
        turns.sparkSession, lambda: chunk_counts.filter("n_rows > 1")
    )
    attachments = flatten("turns.attachments")
    return salted_join(
        chunks.select("*", _conversation_join_key()),
        multi_chunk_counts,
        "conversation",
        col("piece"),
        "left",
    ).select(
        "conv_id",
        "piece",
        coalesce("n_rows", lit(1)).alias("n_pieces"),
        array_join("turns.text", "").alias("text"),
        flatten("turns.loss_spans").alias("loss_spans"),
        attachments.alias("attachments"),
        _array_sum(attachments["n_tokens"]).alias("attachment_tokens"),
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into an array of turns, each with its ``role`` and unescaped ``text``."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = split(replace(turn, lit(template.turn_start)), "\n", 2)
        role, body = (template.unescape(role_and_text[index]) for index in (0, 1))
        return struct(role.alias("role"), body.alias("text"))

    return transform(
        array_remove(split(text, rf"\Q{template.turn_end}\E"), ""), parse_turn
    )


def extract_trained_text(
    text: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by the loss spans, concatenated and unescaped."""
    span_texts = transform(
        loss_spans,
        lambda span: substring(text, span["start"].cast("int") + 1, span["length"]),
    )
    return template.unescape(array_join(span_texts, ""))


def _with_offsets(parts: Column, base_offset: Column) -> Column:
    """Replace each flattened part's text with its ``start`` offset and ``length``."""

    def append_part(acc: Column, part: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        start = coalesce(previous["start"] + previous["length"] + 1, base_offset)
        return array_append(
            acc,
            part.withField("start", start)
            .withField("length", F.length(part["text"]))
            .dropFields("text"),
        )

    initial = array().cast(
        "array<struct<type: string, uri: string, n_tokens: bigint, start: bigint, length: int>>"
    )
    return aggregate(parts, initial, append_part)


def _conversation_join_key() -> Column:
    """Return a null-safe join key for ``conv_id``."""
    return struct("conv_id").alias("conversation")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _size(raw_size: Column) -> Column:
    """Return the size as a double, defaulting to 1 if it is null, non-positive, NaN or implausibly large."""
    return when(
        (raw_size > 0) & (raw_size < 2**31), raw_size.cast("double")
    ).otherwise(1.0)


def _to_char_reference(char: str) -> str:
    return f"&#{ord(char)};"
