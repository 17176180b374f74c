"""Render turns as a single training text with a loss mask, and parse them back.

Only Spark built-in functions are used. Rendering and parsing are row-level operations.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.frames import evaluate_once, with_struct_fields
from orderhouse.runtime import materialize

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Renders each turn as ``start``, its role, a newline, its text, ``end`` and a newline.

    Within roles and texts, backslashes and the first character of a marker are hex-escaped, as in
    ``\x3c/turn>``. Newlines in roles are escaped too. This prevents text from injecting a turn and
    makes the round trip lossless.

    Attributes:
        trained_roles: The roles whose texts contribute to the training loss.
    """

    start: str = "<turn>"
    end: str = "</turn>"
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        markers = (self.start, self.end)
        first_chars = {marker[:1] for marker in markers}
        remaining_chars = "".join(m[1:] for m in markers)
        if (
            any(char.isalnum() or char in remaining_chars for char in first_chars)
            or any(char in marker for marker in markers for char in (_ESCAPE, "\n"))
            or self.start.startswith(self.end)
            or self.end.startswith(self.start)
        ):
            raise ValueError(
                "Markers must differ, begin with a sign that they do not repeat, "
                "and hold no backslash or line feed."
            )

    def render(self, turns: Column) -> Column:
        """Return a struct of the ``formatted`` text and its ``loss_spans``, in code points."""

        def escape_turn(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.start), self._escape(turn.role, "\n"), F.lit("\n")
            )
            is_trained = F.coalesce(turn.role.isin(*self.trained_roles), F.lit(False))
            body = self._escape(turn.text)
            return F.struct(
                header.alias("header"), body.alias("body"), is_trained.alias("trained")
            )

        return evaluate_once(F.transform(turns, escape_turn), self._lay_out)

    def parse(self, formatted: Column) -> Column:
        """Parse text produced by :meth:`render` back into turns."""

        def parse_turn(rendered_turn: Column) -> Column:
            role_end = F.instr(rendered_turn, "\n")
            role = F.substr(
                rendered_turn,
                F.lit(len(self.start) + 1),
                role_end - len(self.start) - 1,
            )
            text = self._unescape(F.substr(rendered_turn, role_end + 1))
            return F.struct(
                self._unescape(role, "\n").alias("role"), text.alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, rf"\Q{self.end}\E\n"), ""), parse_turn
        )

    def text_under_loss(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by ``loss_spans``, unescaped and concatenated."""

        def extract_span(span: Column) -> Column:
            return self._unescape(
                F.substr(formatted, span.start + 1, span.end - span.start)
            )

        return F.array_join(F.transform(loss_spans, extract_span), "")

    def _lay_out(self, turns: Column) -> Column:
        footer = f"{self.end}\n"

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc.length + F.length(turn.header)
            end = start + F.length(turn.body)
            span = F.struct(start.alias("start"), end.alias("end"))
            spans = F.when(turn.trained, F.array_append(acc.spans, span)).otherwise(
                acc.spans
            )
            return F.struct((end + len(footer)).alias("length"), spans.alias("spans"))

        empty_spans = F.array().cast("array<struct<start: int, end: int>>")
        initial_acc = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
        rendered_turns = F.transform(
            turns, lambda turn: F.concat(turn.header, turn.body, F.lit(footer))
        )
        return F.struct(
            F.array_join(rendered_turns, "").alias("formatted"),
            F.aggregate(turns, initial_acc, accumulate_spans).spans.alias("loss_spans"),
        )

    def _codes(self, *extra_tokens: str) -> list[tuple[Column, Column]]:
        reserved_tokens = (_ESCAPE, self.start, self.end, *extra_tokens)
        return [
            (F.lit(t), F.lit(f"{_ESCAPE}x{ord(t[0]):02x}{t[1:]}"))
            for t in reserved_tokens
        ]

    def _escape(self, text: Column, *extra_tokens: str) -> Column:
        text = F.coalesce(text, F.lit(""))
        for token, escaped in self._codes(*extra_tokens):
            text = F.replace(text, token, escaped)
        return text

    def _unescape(self, text: Column, *extra_tokens: str) -> Column:
        for token, escaped in reversed(self._codes(*extra_tokens)):
            text = F.replace(text, escaped, token)
        return text


def with_formatted_text(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add or replace ``formatted`` and ``loss_spans``, rendered from each row's ``turns``.

    Null roles and texts render as empty strings. An empty ``turns`` array yields an empty string,
    and a null one yields null. A trained turn with empty text gets a zero-length span.
    """
    return with_struct_fields(chats, template.render(F.col("turns")))


def round_trip_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute checksums of each conversation's training input, to validate it against its source.

    Only multi-part conversations are shuffled, and only because SHA-256 needs a single string.

    Args:
        chats: A DataFrame with ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    Returns:
        Per ``conv_id``: ``n_turns``; ``turns_sha256``, computed over the newline-terminated roles
        and texts; ``loss_chars`` and ``loss_sha256``, computed over the unescaped text in the loss
        spans; and ``formatted_chars``.
    """
    formatted = F.col("formatted")
    turns = template.parse(formatted)
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed_part = F.struct(
        "part",
        lines.alias("lines"),
        template.text_under_loss(formatted, F.col("loss_spans")).alias("trained"),
        F.length(formatted).alias("length"),
    )

    part_counts = chats.groupBy(F.col("conv_id").alias("long_id")).count()
    multi_part_ids = materialize(
        part_counts.filter("count > 1").select("long_id"), "long-chats"
    )
    parsed_df = chats.select("conv_id", parsed_part.alias("read"))
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    single_part_df, multi_part_df = (
        parsed_df.join(multi_part_ids, join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    merged_df = multi_part_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("read")).alias("parts")
    )
    conversations = single_part_df.select(
        "conv_id", F.array("read").alias("parts")
    ).union(merged_df)

    parts = F.col("parts")
    all_lines = F.flatten(parts.lines)
    loss_text = F.array_join(parts.trained, "")
    total_length = F.aggregate(
        parts["length"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return conversations.select(
        "conv_id",
        F.array_size(all_lines).cast("long").alias("n_turns"),
        F.sha2(F.array_join(all_lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        total_length.alias("formatted_chars"),
    )
