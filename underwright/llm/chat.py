"""Format conversation turns as chat transcripts with a loss mask and parse them back, using native Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from underwright.llm.tables import column, string_column

_SPANS_PER_SLICE = 256


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums of a non-empty array, doubling the stride each pass to avoid quadratic per-element appends."""
    strides = F.transform(
        F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")),
        lambda n: F.pow(2, n).cast("int"),
    )
    return F.aggregate(
        strides,
        values,
        lambda acc, stride: F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - stride), F.lit(0))
        ),
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters and escaping rules for chat transcripts.

    A turn is rendered as ``turn_start``, the role, a newline, the text and ``turn_end``. ``part_break`` separates the
    texts of merged turns.

    In roles and texts, ``&`` is escaped as ``&amp;``, and the first character of a delimiter or ``reserved`` control
    string is escaped as a numeric character reference. This prevents turn injection and is fully reversible.
    """

    turn_start: str = "<s>"
    turn_end: str = "</s>"
    part_break: str = "<sep>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        tokens = self._controls
        first_chars = {token[:1] for token in tokens}
        if any(re.fullmatch(r"[\w&#;\n]?", char) for char in first_chars):
            raise ValueError(
                "a control string must begin with a sign other than &, # and ;"
            )
        if any((first_chars | set("&\n")) & set(token[1:]) for token in tokens):
            raise ValueError(
                "a control string must not hold &, a line feed or the first sign of any control string"
            )
        if sum(token.startswith(prefix) for token in tokens for prefix in tokens) > len(
            tokens
        ):
            raise ValueError("a control string must not begin with another")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, self.part_break, *self.reserved

    def escape(self, text: Column, extra_tokens: Sequence[str] = ()) -> Column:
        text = F.replace(text, F.lit("&"), F.lit("&amp;"))
        for token in (*self._controls, *extra_tokens):
            text = F.replace(
                text, F.lit(token), F.lit(f"&#{ord(token[0])};{token[1:]}")
            )
        return text

    def unescape(self, text: Column) -> Column:
        for char in sorted({"\n", *(token[0] for token in self._controls)}):
            text = F.replace(text, F.lit(f"&#{ord(char)};"), F.lit(char))
        return F.replace(text, F.lit("&amp;"), F.lit("&"))

    def parse(self, transcript: Column) -> Column:
        """Parse a transcript into its original, unmerged turns: an array of ``role`` and ``text`` structs."""

        def parse_turn(turn: Column) -> Column:
            role = self.unescape(F.substr(turn[0], F.lit(len(self.turn_start) + 1)))
            texts = F.split(turn[1], re.escape(self.part_break))
            return F.transform(
                texts,
                lambda text: F.struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        turns = F.array_remove(F.split(transcript, re.escape(self.turn_end)), "")
        return F.flatten(
            F.transform(
                turns, lambda turn: _evaluate_once(F.split(turn, "\n", 2), parse_turn)
            )
        )

    def masked_text(self, transcript: Column, spans: Column) -> Column:
        """Return the unescaped text covered by the loss mask, concatenating the spans without a separator."""

        # Character lookups scan from the start of the string, so split long transcripts into chunks first.
        def extract_spans(batch: Column) -> Column:
            start = batch[0]["start"]
            stop = F.element_at(batch, -1)["stop"]
            return _evaluate_once(
                F.substr(transcript, start + 1, stop - start),
                lambda chunk: F.transform(
                    batch,
                    lambda span: F.substr(
                        chunk, span["start"] - start + 1, span["stop"] - span["start"]
                    ),
                ),
            )

        offsets = F.filter(
            F.sequence(F.lit(0), F.size(spans), F.lit(_SPANS_PER_SLICE)),
            lambda i: i < F.size(spans),
        )
        texts = F.flatten(
            F.transform(
                offsets,
                lambda i: _evaluate_once(
                    F.slice(spans, i + 1, _SPANS_PER_SLICE), extract_spans
                ),
            )
        )
        return self.unescape(F.array_join(texts, ""))


def _merge_adjacent_turns(
    turns: Column, template: ChatTemplate, loss_roles: Sequence[str]
) -> Column:
    """Merge each run of consecutive turns with the same role into a struct of ``header``, ``parts`` and ``loss``."""
    num_turns = F.size(turns)
    boundaries = F.filter(
        F.sequence(F.lit(0), num_turns),
        lambda i: ~F.get(turns, i)["role"].eqNullSafe(F.get(turns, i - 1)["role"]),
    )

    def merge_run(start: Column, stop: Column) -> Column:
        role = F.get(turns, start)["role"]
        header = F.concat(
            F.lit(template.turn_start), template.escape(role, ["\n"]), F.lit("\n")
        )
        parts = F.transform(
            F.sequence(start, stop - 1),
            lambda i: template.escape(F.get(turns, i)["text"]),
        )
        return F.struct(
            header.alias("header"),
            parts.alias("parts"),
            role.isin(list(loss_roles)).alias("loss"),
        )

    return _evaluate_once(
        boundaries,
        lambda b: F.zip_with(
            F.slice(b, 1, F.size(b) - 1), F.slice(b, 2, F.size(b) - 1), merge_run
        ),
    )


def _loss_spans(runs: Column, template: ChatTemplate) -> Column:
    def measure_run(run: Column) -> Column:
        def measure_part(text: Column, i: Column) -> Column:
            turn_overhead = F.length(run["header"]) + len(template.turn_end)
            prefix_length = F.when(i == 0, turn_overhead).otherwise(
                len(template.part_break)
            )
            return F.struct(
                prefix_length.alias("lead"),
                F.length(text).alias("chars"),
                run["loss"].alias("loss"),
            )

        return F.transform(run["parts"], measure_part)

    def to_span(part: Column, cumulative_length: Column) -> Column:
        stop = cumulative_length - len(template.turn_end)
        return F.when(
            part["loss"],
            F.struct((stop - part["chars"]).alias("start"), stop.alias("stop")),
        )

    def compute_spans(parts: Column) -> Column:
        cumulative_lengths = _evaluate_once(
            F.transform(parts, lambda part: part["lead"] + part["chars"]), _prefix_sums
        )
        return F.array_compact(F.zip_with(parts, cumulative_lengths, to_span))

    return _evaluate_once(F.flatten(F.transform(runs, measure_run)), compute_spans)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per conversation with its id, ``transcript`` and ``loss_spans``.

    Consecutive turns with the same role are merged under one header. The spans cover exactly the texts of
    ``loss_roles``, as zero-based code point offsets with an exclusive ``stop``. Each transcript is a single value built
    by a single task. If a conversation may be too large for that, set ``segment_turns`` to split it by turn number,
    which adds a ``segment`` column.

    Null roles and texts are treated as empty, texts are never truncated, and rows with a null id form one conversation.
    Null turn numbers sort last, ties are broken by role and text, and duplicate rows are kept. Other columns are not
    read, and empty input returns no rows.
    """
    turn, empty = column(turn_column), F.lit("")
    keys = {"id": column(id_column)} | (
        {"segment": F.floor(turn / segment_turns)} if segment_turns else {}
    )
    role = F.coalesce(string_column(role_column), empty)
    text = F.coalesce(string_column(text_column), empty)
    entry = F.struct(
        turn.isNull().alias("unnumbered"),
        turn.alias("turn"),
        role.alias("role"),
        text.alias("text"),
    )
    entries = turns.select(
        *(key.alias(name) for name, key in keys.items()), entry.alias("entry")
    )
    ordered = entries.groupBy(*keys).agg(
        F.sort_array(F.collect_list("entry")).alias("turns")
    )
    merged = ordered.select(
        *keys, _merge_adjacent_turns(F.col("turns"), template, loss_roles).alias("runs")
    )

    def render(run: Column) -> Column:
        return F.concat(
            run["header"],
            F.array_join(run["parts"], template.part_break),
            F.lit(template.turn_end),
        )

    transcript = F.array_join(F.transform("runs", render), "").alias("transcript")
    formatted = merged.select(
        *keys, transcript, _loss_spans(F.col("runs"), template).alias("loss_spans")
    )
    return formatted.withColumnRenamed("id", id_column)
