"""Formatting conversations whose turns are lists of typed parts, with built-in functions only.

A turn becomes `<|im_start|>role<|im_sep|>content<|im_end|>`. In the content a text part stands
for itself. An image, audio clip or document becomes a numbered placeholder such as `<|image_2|>`,
and its reference and the tokens that it will expand to are recorded beside the text.

No text can forge a marker: the first character of every control string in it is written as a
numeric entity, so `</s>` becomes `&#60;/s>`. `unescape` undoes that exactly.
"""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddwood.functions.lists import let, record
from oddwood.llm.expressions import substrings, prefix_totals

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"

# How entities, markers and placeholders begin, and the markers of other common templates.
CONTROL_STRINGS = ("&#", "<|", "<s>", "</s>", "[INST]", "[/INST]")

ATTACHMENT_TYPES = ("image", "audio", "document")

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "milliseconds": "int",
    "pages": "int",
}

TURNS_PER_SEGMENT = 1024

_ESCAPED = tuple(dict.fromkeys(control[0] for control in CONTROL_STRINGS))


def part(kind: str, **fields: Column) -> Column:
    """A part of the type `kind`. The `PART_FIELDS` that are not given are null."""
    given = {"type": F.lit(kind), **fields}
    return F.struct(
        *(
            given.get(name, F.lit(None)).cast(to).alias(name)
            for name, to in PART_FIELDS.items()
        )
    )


def escape(text: Column) -> Column:
    """Defuse control strings, also unfinished ones at the end, which the next part might finish."""
    for first in _ESCAPED:
        rests = [control[1:] for control in CONTROL_STRINGS if control[0] == first]
        unfinished = {rest[:length] for rest in rests for length in range(len(rest))}
        ahead = [
            *map(re.escape, rests),
            *(rf"{re.escape(rest)}\z" for rest in sorted(unfinished)),
        ]
        text = F.regexp_replace(
            text, f"{re.escape(first)}(?={'|'.join(ahead)})", _to_html_entity(first)
        )
    return text


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    for first in reversed(_ESCAPED):
        text = F.replace(text, F.lit(_to_html_entity(first)), F.lit(first))
    return text


def _to_html_entity(character: str) -> str:
    return f"&#{ord(character)};"


class PartVisitor(ABC):
    """Builds one expression from a rule for each type of part. Unknown types count as text."""

    def visit(self, item: Column) -> Column:
        kind = item["type"]
        return (
            F.when(kind == "image", self.image(item))
            .when(kind == "audio", self.audio(item))
            .when(kind == "document", self.document(item))
            .otherwise(self.text(item))
        )

    @abstractmethod
    def text(self, item: Column) -> Column: ...

    @abstractmethod
    def image(self, item: Column) -> Column: ...

    @abstractmethod
    def audio(self, item: Column) -> Column: ...

    @abstractmethod
    def document(self, item: Column) -> Column: ...


@dataclass(frozen=True)
class TokenExpansion(PartVisitor):
    """How many tokens a model puts in the place of a part's placeholder.

    A measure that is missing or not positive is replaced by its default.
    """

    patch_pixels: int = 28
    milliseconds_per_token: int = 40
    tokens_per_page: int = 256
    default_pixels: int = 448
    default_milliseconds: int = 30_000

    def text(self, item: Column) -> Column:
        return F.lit(0)

    def image(self, item: Column) -> Column:
        across, down = (
            F.ceil(
                _positive_or_default(item[side], self.default_pixels)
                / self.patch_pixels
            )
            for side in ("width", "height")
        )
        return across * down

    def audio(self, item: Column) -> Column:
        length = _positive_or_default(item["milliseconds"], self.default_milliseconds)
        return F.ceil(length / self.milliseconds_per_token)

    def document(self, item: Column) -> Column:
        return _positive_or_default(item["pages"], 1) * self.tokens_per_page


def _positive_or_default(value: Column, default: int) -> Column:
    return F.when(value > 0, value).otherwise(default).cast("long")


class _ContentVisitor(PartVisitor):
    """What stands for a part in the formatted text, if it would be attachment `number`."""

    def __init__(self, number: Column):
        self._number = number

    def text(self, item: Column) -> Column:
        return escape(F.coalesce(item["text"], F.lit("")))

    def image(self, item: Column) -> Column:
        return F.format_string("<|image_%d|>", self._number)

    def audio(self, item: Column) -> Column:
        return F.format_string("<|audio_%d|>", self._number)

    def document(self, item: Column) -> Column:
        return F.format_string("<|document_%d|>", self._number)


def format_conversations(
    turns: DataFrame,
    expansion: TokenExpansion = TokenExpansion(),
    loss_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows `(conv_id, turn, role, parts)`, where `parts` is a list of `part` structs.

    A conversation is cut into segments of `turns_per_segment` turn numbers, so that a huge one is
    spread over many tasks. Where tied or null numbers put more turns than that into a segment, it
    goes on in a further `page`, counted from 0. Each gives a row with `conv_id`, `segment`,
    `page` and:

    - `formatted`: its turns in order.
    - `loss_spans`: the `(start, end)`, in code points, of the text parts of `loss_role`.
    - `attachments`: `(number, type, uri, turn, start, tokens)` for each placeholder, in order.
      A row is a training example of its own, so its numbers start from 1.
    - `attachment_tokens`: the sum of those tokens.

    A null role or text is empty, and so is a null list of parts. Rows with a null `conv_id` form
    one conversation. Null turn numbers come last, in a null segment. Every row is a turn, also a
    repeated one, and tied turns are ordered by role and then by parts. An empty table gives no
    rows. Other columns are ignored.
    """
    segment = F.floor(F.col("turn") / turns_per_segment).alias("segment")
    place = (
        F.row_number().over(Window.partitionBy("conv_id", "segment").orderBy("turn"))
        - 1
    )
    keys = ["conv_id", "segment", "page"]
    gathered = (
        turns.select(
            "conv_id", segment, F.struct("turn", "role", "parts").alias("turn")
        )
        .withColumn("page", F.floor(place / turns_per_segment))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    slots = F.flatten(F.transform("turns", lambda turn: _slots(turn, loss_role)))
    pieces = let(slots, lambda bound: _render_parts(bound, expansion))
    return gathered.select(*keys, F.inline(F.array(let(pieces, _assemble_segment))))


def _slots(turn: Column, loss_role: str) -> Column:
    """A turn as a list: its opening markers, each of its parts, and its closing marker."""

    def slot(marker: Column, item: Column) -> Column:
        learnt = turn["role"].eqNullSafe(loss_role)
        return record(marker=marker, part=item, turn=turn["turn"], learnt=learnt)

    role = escape(F.coalesce(turn["role"], F.lit("")))
    opening = slot(F.concat(F.lit(TURN_START), role, F.lit(ROLE_END)), F.lit(None))
    content = F.transform(turn["parts"], lambda item: slot(F.lit(None), item))
    closing = slot(F.lit(TURN_END), F.lit(None))
    return F.concat(F.array(opening), F.coalesce(content, F.array()), F.array(closing))


def _render_parts(slots: Column, expansion: TokenExpansion) -> Column:
    """Number the attachments, and visit every part for its content and its tokens."""

    def is_attached(slot: Column) -> Column:
        return F.coalesce(slot["part"]["type"].isin(*ATTACHMENT_TYPES), F.lit(False))

    def piece(slot: Column, earlier: Column) -> Column:
        item, number = slot["part"], earlier + 1
        return record(
            content=F.coalesce(slot["marker"], _ContentVisitor(number).visit(item)),
            under_loss=slot["learnt"] & slot["marker"].isNull() & ~is_attached(slot),
            number=F.when(is_attached(slot), number),
            type=item["type"],
            uri=item["uri"],
            turn=slot["turn"],
            tokens=expansion.visit(item),
        )

    attached = F.transform(slots, lambda slot: is_attached(slot).cast("int"))
    return F.zip_with(slots, prefix_totals(attached), piece)


def _assemble_segment(pieces: Column) -> Column:
    """Join the pieces, and note where the learnt texts and the placeholders came to lie."""

    def loss_span(piece: Column, start: Column) -> Column:
        end = start + F.length(piece["content"])
        return F.when(piece["under_loss"] & (end > start), record(start=start, end=end))

    def attachment(piece: Column, start: Column) -> Column:
        reference = {name: piece[name] for name in ("number", "type", "uri", "turn")}
        placed = record(**reference, start=start, tokens=piece["tokens"])
        return F.when(piece["number"].isNotNull(), placed)

    def row(starts: Column) -> Column:
        return record(
            formatted=F.array_join(pieces["content"], ""),
            loss_spans=F.array_compact(F.zip_with(pieces, starts, loss_span)),
            attachments=F.array_compact(F.zip_with(pieces, starts, attachment)),
            attachment_tokens=F.aggregate(
                pieces["tokens"],
                F.lit(0).cast("long"),
                lambda total, tokens: total + tokens,
            ),
        )

    return let(
        prefix_totals(F.transform(pieces["content"], lambda text: F.length(text))), row
    )


def parse_turns(formatted: Column) -> Column:
    """The `(role, text)` of each turn of a formatted text. Placeholders stay in the texts."""

    def parse(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, ROLE_END, 1), TURN_START, -1)
        return record(
            role=unescape(role), text=unescape(F.substring_index(turn, ROLE_END, -1))
        )

    turns = F.filter(F.split(formatted, re.escape(TURN_END)), lambda turn: turn != "")
    return F.transform(turns, parse)


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    return unescape(F.array_join(substrings(formatted, loss_spans), ""))


def audit_conversations(segments: DataFrame) -> DataFrame:
    """Read formatted segments back, and digest each conversation to check it against its source.

    `turns_sha256` covers role, line feed, text, line feed of every turn, and `loss_sha256` the
    `loss_text`. SHA-256 cannot be put together from parts, so this check, unlike the formatting,
    needs each conversation in one row.
    """

    def line(turn: Column) -> Column:
        return F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))

    def read_back(turns: Column) -> Column:
        return record(
            is_last=F.col("segment").isNull(),
            segment=F.col("segment"),
            page=F.col("page"),
            n_turns=F.size(turns),
            lines=F.array_join(F.transform(turns, line), ""),
            learnt=loss_text(F.col("formatted"), F.col("loss_spans")),
            chars=F.length("formatted"),
        )

    def total(counts: str) -> Column:
        return F.aggregate(
            counts, F.lit(0).cast("long"), lambda so_far, more: so_far + more
        )

    read = F.collect_list(let(parse_turns(F.col("formatted")), read_back))
    whole = segments.groupBy("conv_id").agg(F.sort_array(read).alias("read"))
    learnt = F.array_join("read.learnt", "")
    return whole.select(
        "conv_id",
        total("read.n_turns").alias("n_turns"),
        F.sha2(F.array_join("read.lines", ""), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        total("read.chars").alias("formatted_chars"),
    )


def audit_plain_conversations(turns: DataFrame) -> DataFrame:
    """Format and audit rows `(conv_id, turn, role, text)`, whose turns are one text part each."""
    parts = F.array(part("text", text=F.col("text")))
    # The audit needs whole conversations anyway, so one shuffle serves both steps.
    together = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return audit_conversations(
        format_conversations(together.withColumn("parts", parts))
    )
