"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskdesk.llm.chat_layouts import LAYOUTS, Layout, normalize_turns, make_turn
from riskdesk.llm.frames import temp_column_names

_ESCAPE_PREFIX = "&#"


def _escape_regex(text: str) -> str:
    """Return a Java regular expression that matches ``text`` literally."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``turn_start``, role, newline, text, ``turn_end``, newline.

    Special tokens inside a role or text are escaped by replacing their first character with a
    character reference, so ``</s>`` becomes ``&#60;/s>``. ``&#`` is escaped too, which makes
    escaping reversible. ``reserved`` lists the tokenizer's other special tokens.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    reserved: Sequence[str] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        for token in (self.turn_start, self.turn_end, *self.reserved):
            if not re.fullmatch(r"[^\d\s&#;][^\n&#;]*", token):
                raise ValueError(f"{token!r} could be confused with an escape")
        for marker in (self.turn_start, self.turn_end):
            if self.turn_start[0] in marker[1:] or self.turn_end[0] in marker[1:]:
                raise ValueError(f"{marker!r} could overlap with the text beside it")

    def _controls_by_initial(self) -> dict[str, list[str]]:
        suffixes_by_initial: dict[str, list[str]] = {}
        for token in (_ESCAPE_PREFIX, self.turn_start, self.turn_end, *self.reserved):
            suffixes_by_initial.setdefault(token[0], []).append(token[1:])
        return suffixes_by_initial

    def escape(self, text: Column) -> Column:
        for initial, suffixes in self._controls_by_initial().items():
            pattern = (
                f"{_escape_regex(initial)}(?={'|'.join(map(_escape_regex, suffixes))})"
            )
            text = F.regexp_replace(text, pattern, f"{_ESCAPE_PREFIX}{ord(initial)};")
        return text

    def unescape(self, text: Column) -> Column:
        for initial in ("\n", *reversed(self._controls_by_initial())):
            text = F.replace(
                text, F.lit(f"{_ESCAPE_PREFIX}{ord(initial)};"), F.lit(initial)
            )
        return text

    def render(self, chats_df: DataFrame) -> DataFrame:
        """Add ``formatted`` and ``loss_spans`` from ``turns``; both are null if ``turns`` is null.

        Each span is the zero-based (start, length), in code points, of a trained role's text.
        """
        (escaped_col,) = temp_column_names(chats_df, "escaped")
        suffix = f"{self.turn_end}\n"

        def escape_turn(turn: Column) -> Column:
            role = F.replace(
                self.escape(turn["role"]), F.lit("\n"), F.lit(f"{_ESCAPE_PREFIX}10;")
            )
            return F.struct(
                F.concat(F.lit(self.turn_start), role, F.lit("\n")).alias("head"),
                self.escape(turn["text"]).alias("text"),
                turn["role"].isin(*self.trained_roles).alias("trained"),
            )

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["at"] + F.length(turn["head"])
            length = F.length(turn["text"])
            span = F.struct(start.alias("start"), length.alias("length"))
            spans = F.when(turn["trained"], F.array_append(acc["spans"], span))
            next_offset = (start + length + len(suffix)).alias("at")
            return F.struct(next_offset, spans.otherwise(acc["spans"]).alias("spans"))

        empty_spans = F.array().cast("array<struct<start: int, length: int>>")
        initial_acc = F.struct(F.lit(0).alias("at"), empty_spans.alias("spans"))
        rendered_turns = F.transform(
            escaped_col,
            lambda turn: F.concat(turn["head"], turn["text"], F.lit(suffix)),
        )
        output_columns = {
            "formatted": F.array_join(rendered_turns, ""),
            "loss_spans": F.aggregate(
                escaped_col, initial_acc, accumulate_spans, lambda acc: acc["spans"]
            ),
        }
        escaped_df = chats_df.withColumn(escaped_col, F.transform("turns", escape_turn))
        return escaped_df.withColumns(output_columns).drop(escaped_col)

    def parse(self, formatted: Column | str) -> Column:
        """Parse rendered text back into canonical turns."""
        turn_pattern = f"(?s){_escape_regex(self.turn_start)}(.*?){_escape_regex(self.turn_end)}\\n"

        def parse_turn(raw_turn: Column) -> Column:
            role = F.substring_index(raw_turn, "\n", 1)
            text = F.substr(raw_turn, F.length(role) + 2)
            return make_turn(self.unescape(role), self.unescape(text))

        return F.transform(
            F.regexp_extract_all(formatted, F.lit(turn_pattern)), parse_turn
        )

    def texts_under_loss(
        self, formatted: Column | str, loss_spans: Column | str
    ) -> Column:
        """Return the unescaped text of each loss span."""
        return F.transform(
            loss_spans,
            lambda span: self.unescape(
                F.substr(formatted, span["start"] + 1, span["length"])
            ),
        )


def format_chats(
    records_df: DataFrame,
    column: str = "record",
    *,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Add the columns from ``normalize_turns`` and ``ChatTemplate.render`` to JSON records."""
    return template.render(normalize_turns(records_df, column, layouts))
