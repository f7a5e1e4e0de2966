"""Chat formatting for multimodal turns with text, image, audio and document parts.

A turn is rendered as ``<turn><role>user</role>What is in <image:1>?</turn>`` plus a newline. A
visitor flattens its parts: text is escaped, and every other part becomes a numbered placeholder
with an entry in the attachment list. Implemented entirely with column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from fleetlens.functions.columns import bind, floor_div, lookup, fill_null
from fleetlens.llm.columns import array_sum, text_or_empty, word_count

# ``text`` holds the content of a text part, or the original markup or caption of a media part.
PART_FIELDS = {
    "kind": "string",
    "text": "string",
    "ref": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
_ATTACHMENTS_SCHEMA = "array<struct<number: int, kind: string, ref: string, text: string, tokens: bigint>>"

_EXTENSIONS = {
    "image": ("png", "jpg", "jpeg", "gif", "webp"),
    "audio": ("wav", "mp3", "flac", "ogg"),
    "document": ("pdf", "docx", "pptx", "epub"),
}
_KIND_BY_EXTENSION = {ext: kind for kind, exts in _EXTENSIONS.items() for ext in exts}
_MEDIA_LINK = rf"!?\[[^\[\]\n]*+\]\(([^\s()]+\.(?i:{'|'.join(_KIND_BY_EXTENSION)}))\)"

_MEDIA_KINDS = "|".join(_EXTENSIONS)
_PLACEHOLDER = rf"<(?:{_MEDIA_KINDS}):(\d+)>"
_OPEN = "<turn><role>"
_BODY = "</role>"
_CLOSE = "</turn>\n"
_MARKER_TOKENS = 4
# The last alternative matches a trailing partial tag that the next part could complete.
_NEEDS_ESCAPE = rf"<(?=\\|/?(?:turn|role|{_MEDIA_KINDS})|/?[a-z]*+\z)"


def escape(text: Column) -> Column:
    """Insert a backslash after each ``<`` that could open a marker or precedes a backslash."""
    return regexp_replace(text, _NEEDS_ESCAPE, r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`. Also works on a concatenation of escaped strings."""
    return replace(text, lit("<\\"), lit("<"))


def part(**fields: Column) -> Column:
    """Build a part struct from a subset of :data:`PART_FIELDS`; omitted fields are null."""
    return struct(
        *[
            fields.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        ]
    )


def parse_markdown_parts(text: Column | str) -> Column:
    """Split text into parts at Markdown media links, preserving each link's markup."""

    def build_media_part(link: Column) -> Column:
        ref = regexp_extract(link, _MEDIA_LINK, 1)
        kind = lookup(_KIND_BY_EXTENSION, lower(substring_index(ref, ".", -1)))
        return part(kind=kind, text=link, ref=ref)

    text = text_or_empty(text)
    pairs = zip_with(
        split(text, _MEDIA_LINK),
        regexp_extract_all(text, lit(_MEDIA_LINK), 0),
        lambda chunk, link: array(
            part(kind=lit("text"), text=chunk), build_media_part(link)
        ),
    )
    return F.filter(F.flatten(pairs), lambda one: one["text"] != "")


@dataclass(frozen=True)
class PartVisitor:
    """Flattens parts. Each ``visit_*`` method returns the token count for one attachment kind."""

    count_tokens: Callable[[Column], Column] = word_count
    patch_pixels: int = 28
    usual_pixels: int = 448
    tokens_per_second: int = 25
    usual_seconds: float = 30.0
    tokens_per_page: int = 256

    def visit_image(self, image: Column) -> Column:
        """Return the token count of an image, at one token per square patch."""
        width, height = (
            fill_null(image[dim], self.usual_pixels) for dim in ("width", "height")
        )
        return ceil(width / self.patch_pixels) * ceil(height / self.patch_pixels)

    def visit_audio(self, audio: Column) -> Column:
        """Return the token count of an audio clip, based on its duration."""
        return ceil(
            fill_null(audio["seconds"], self.usual_seconds) * self.tokens_per_second
        )

    def visit_document(self, document: Column) -> Column:
        """Return the token count of a document, based on its page count."""
        return fill_null(document["pages"], 1).cast("bigint") * self.tokens_per_page

    def _attachment(self, one: Column, number: Column) -> Column:
        token_count = (
            when(one["kind"] == "image", self.visit_image(one))
            .when(one["kind"] == "audio", self.visit_audio(one))
            .otherwise(self.visit_document(one))
        )
        entry = struct(number, one["kind"], one["ref"], one["text"], token_count)
        return array(entry).cast(_ATTACHMENTS_SCHEMA)

    def flatten(self, parts: Column, attachment_offset: Column) -> Column:
        """Visit ``parts`` in order and return a struct of ``content`` and ``attachments``."""

        def build_state(content: Column, attachments: Column) -> Column:
            return struct(content.alias("content"), attachments.alias("attachments"))

        def visit(acc: Column, one: Column) -> Column:
            content = acc["content"]
            attachments = acc["attachments"]
            number = attachment_offset + size(attachments) + 1
            attachment_state = build_state(
                concat(content, format_string("<%s:%d>", one["kind"], number)),
                concat(attachments, self._attachment(one, number)),
            )
            text_state = build_state(
                concat(content, escape(text_or_empty(one["text"]))), attachments
            )
            return when(_is_attachment(one), attachment_state).otherwise(text_state)

        return aggregate(
            parts, build_state(lit(""), array().cast(_ATTACHMENTS_SCHEMA)), visit
        )


def _is_attachment(one: Column) -> Column:
    return one["kind"].isin(*_EXTENSIONS)


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int = 256,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` as training text.

    Conversations are split into one ``segment`` per ``turns_per_segment`` turn numbers, so a very
    long conversation cannot cause a skewed task or an oversized row. Each segment has its
    ``formatted`` text, the ``loss_spans`` (0-based ``start`` and ``length``, in code points)
    covering the content from ``trained_role``, its ``attachments`` in placeholder order, and
    ``n_tokens``, the token count with attachments expanded.

    Null turn numbers go in a final, null segment. Ties are broken by role and content, and
    duplicate rows are kept. A null role, text or parts array is treated as empty, a part of unknown
    kind is treated as text, and a null ``conv_id`` forms its own group. Other columns are ignored.
    Empty input produces no rows.
    """
    parts = coalesce("parts", array())
    segmented_df = turns.select(
        "conv_id",
        floor_div("turn", turns_per_segment).alias("segment"),
        "turn",
        text_or_empty("role").alias("role"),
        parts.alias("parts"),
    )
    preceding_window = (
        Window.partitionBy("conv_id", "segment")
        .orderBy("turn", "role", "parts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_preceding(count: Column) -> Column:
        return fill_null(F.sum(count).over(preceding_window), 0).cast("int")

    header = concat(lit(_OPEN), escape(col("role")), lit(_BODY))
    rendered_df = (
        segmented_df.withColumn(
            "numbered", sum_preceding(size(F.filter("parts", _is_attachment)))
        )
        .select("*", inline(array(visitor.flatten(col("parts"), col("numbered")))))
        .withColumn("text", concat(header, "content", lit(_CLOSE)))
        .withColumn("offset", sum_preceding(length("text")))
    )
    is_trained_role = col("role") == trained_role
    span = struct(
        (col("offset") + length(header)).alias("start"),
        length("content").alias("length"),
    )
    plain_text = unescape(regexp_replace("content", _PLACEHOLDER, " "))
    token_count = (
        _MARKER_TOKENS
        + visitor.count_tokens(plain_text)
        + array_sum(col("attachments.tokens"))
    )
    sorted_turns = sort_array(collect_list(struct("offset", "text", "attachments")))
    return rendered_df.groupBy("conv_id", "segment").agg(
        concat_ws("", sorted_turns["text"]).alias("formatted"),
        sort_array(collect_list(when(is_trained_role, span))).alias("loss_spans"),
        F.flatten(sorted_turns["attachments"]).alias("attachments"),
        F.sum(token_count).alias("n_tokens"),
    )


def _restore_original_text(content: Column, attachments: Column) -> Column:
    """Unescape ``content`` and replace each placeholder with its attachment's original text."""
    restored_chunks = zip_with(
        split(content, _PLACEHOLDER),
        regexp_extract_all(content, lit(_PLACEHOLDER), 1),
        lambda chunk, number: concat_ws(
            "", unescape(chunk), get(attachments, number.cast("int") - 1)["text"]
        ),
    )
    return concat_ws("", restored_chunks)


def parse_turns(formatted: Column, attachments: Column) -> Column:
    """Parse formatted text back into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, _BODY, 1), lit(len(_OPEN) + 1))
        content = substring_index(turn, _BODY, -1)
        return struct(
            unescape(role).alias("role"),
            _restore_original_text(content, attachments).alias("text"),
        )

    return transform(array_remove(split(formatted, _CLOSE), ""), parse_turn)


def extract_span_texts(formatted: Column, spans: Column, attachments: Column) -> Column:
    """Return the original text for each of the ``spans`` in the formatted text."""
    return transform(
        spans,
        lambda span: bind(
            substring(formatted, span["start"] + 1, span["length"]),
            lambda content: _restore_original_text(content, attachments),
        ),
    )
