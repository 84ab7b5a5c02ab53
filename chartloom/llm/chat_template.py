"""A chat template that round-trips losslessly, regardless of message content."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from chartloom.llm.expressions import bind_once, prefix_scan, extract_substrings

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Roles and texts are escaped to prevent turn injection: backslashes are doubled, and a backslash
    is inserted after the first character of each of the three markers and the ``reserved`` strings.
    The loss mask covers the texts of the ``learned_roles``.
    """

    turn_start: str = "<s>[ROLE]"
    text_start: str = "[/ROLE]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[ROLE]", "[INST]", "[/INST]")
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for control in self._control_strings():
            if len(control) < 2 or _ESCAPE in control:
                raise ValueError(
                    f"{control!r} must have two characters or more and no backslash"
                )
        for marker in (self.text_start, self.turn_end):
            if any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} ends as it begins, so a text could shift it"
                )

    def render(self, turns: Column) -> Column:
        """Render an array of (role, text) as a struct of ``formatted`` and ``loss_spans``.

        The spans are half-open (start, end) code point ranges covering the texts to train on.
        """

        def render_turn(turn: Column) -> Column:
            role = self.escape(turn["role"])
            text = self.escape(turn["text"])
            header = concat(lit(self.turn_start), role, lit(self.text_start))
            return struct(
                concat(header, text, lit(self.turn_end)).alias("whole"),
                F.length(header).alias("head"),
                turn["role"].isin(*self.learned_roles).alias("learned"),
            )

        def get_loss_span(turn: Column, start: Column) -> Column:
            end = start + F.length(turn["whole"]) - len(self.turn_end)
            span = struct((start + turn["head"]).alias("start"), end.alias("end"))
            return when(turn["learned"], span)

        def concat_turns(rendered_turns: Column) -> Column:
            starts = prefix_scan(
                transform(rendered_turns, lambda turn: F.length(turn["whole"]))
            )
            return struct(
                array_join(rendered_turns["whole"], "").alias("formatted"),
                array_compact(zip_with(rendered_turns, starts, get_loss_span)).alias(
                    "loss_spans"
                ),
            )

        return bind_once(transform(turns, render_turn), concat_turns)

    def parse(self, formatted: Column) -> Column:
        """Parse ``formatted`` back into the original array of (role, text)."""

        def parse_turn(rendered_turn: Column) -> Column:
            body = substr(rendered_turn, lit(len(self.turn_start) + 1))
            return bind_once(
                split(body, _quote_regex(self.text_start), 2),
                lambda fields: struct(
                    self.unescape(fields[0]).alias("role"),
                    self.unescape(fields[1]).alias("text"),
                ),
            )

        return transform(
            array_remove(split(formatted, _quote_regex(self.turn_end)), ""), parse_turn
        )

    def learned_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return all text under the loss mask, unescaped and concatenated with no separator."""
        return array_join(
            transform(extract_substrings(formatted, loss_spans), self.unescape), ""
        )

    def escape(self, text: Column) -> Column:
        text = replace(text, lit(_ESCAPE), lit(2 * _ESCAPE))
        for control in self._control_strings():
            pattern = f"({_quote_regex(control[0])})(?={_quote_regex(control[1:])})"
            text = regexp_replace(text, pattern, r"$1\\")
        return text

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def _control_strings(self) -> tuple[str, ...]:
        return *self.reserved, self.turn_start, self.text_start, self.turn_end


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
