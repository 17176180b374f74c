"""Normalize chat records from various JSON layouts to canonical turns, using only Spark built-ins.

A record's *fingerprint* is the hash of its nested field paths, restricted to those that some layout
declares. Unrelated fields, such as ids and timestamps, therefore do not affect it. The fingerprint
selects a :class:`Layout`, which only declares the fields that hold roles and texts.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.frames import nested_literal, evaluate_once, with_struct_fields

_TURNS_TYPE = "array<struct<role: string, text: string>>"
_MAX_PATH_DEPTH = 3
_LAST_PART = 2**63 - 1


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed ``role`` and text read from the dotted paths in ``fields``.

    Non-empty fields are joined with blank lines. If all are empty, an ``optional`` turn is dropped
    and a required turn has empty text.
    """

    role: str
    fields: Sequence[str]
    optional: bool = False

    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.fields[0]]

    def paths(self) -> list[str]:
        return list(self.fields)

    def read(self, record: Column) -> Column:
        texts = F.array_remove(
            F.array(*(_extract_text(record, path) for path in self.fields)), ""
        )
        turns = F.array(_turn_struct(F.lit(self.role), F.array_join(texts, "\n\n")))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class Messages:
    """Maps each object in ``array`` to a turn, using its ``role`` and ``text`` fields.

    ``renamed`` maps the layout's role names to canonical ones. Unmapped roles are left unchanged.
    """

    array: str
    role: str
    text: str
    renamed: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        return [
            self.array,
            f"{self.array}[].{self.role}",
            f"{self.array}[].{self.text}",
        ]

    def paths(self) -> list[str]:
        return self.required_paths()

    def read(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            role = _extract_text(message, self.role)
            canonical_role = F.try_element_at(
                nested_literal(dict(self.renamed), "map<string, string>"), role
            )
            return _turn_struct(
                F.coalesce(canonical_role, role), _extract_text(message, self.text)
            )

        return F.transform(
            F.try_variant_get(record, f"$.{self.array}", "array<variant>"),
            parse_message,
        )


@dataclass(frozen=True)
class Layout:
    """A named conversation schema, defined by the ordered ``parts`` that produce its turns."""

    name: str
    parts: Sequence[Turn | Messages]

    def shapes(self) -> Iterator[tuple[str, ...]]:
        """Yield each valid combination of field paths for this layout, as a sorted tuple."""
        required = {path for part in self.parts for path in part.required_paths()}
        optional = sorted(
            {path for part in self.parts for path in part.paths()} - required
        )
        for size in range(len(optional) + 1):
            for subset in combinations(optional, size):
                yield tuple(sorted(required.union(subset)))


_SYSTEM_TURN = Turn("system", ["system"], optional=True)
_SPEAKER_ROLES = {"human": "user", "gpt": "assistant"}

LAYOUTS = (
    Layout("messages", [_SYSTEM_TURN, Messages("messages", "role", "content")]),
    Layout(
        "speakers",
        [_SYSTEM_TURN, Messages("conversations", "from", "value", _SPEAKER_ROLES)],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            Turn("user", ["instruction", "input"]),
            Turn("assistant", ["output"]),
        ],
    ),
    Layout(
        "instruction_with_context",
        [Turn("user", ["instruction", "context"]), Turn("assistant", ["response"])],
    ),
    Layout(
        "completion",
        [_SYSTEM_TURN, Turn("user", ["prompt"]), Turn("assistant", ["completion"])],
    ),
    Layout(
        "response",
        [_SYSTEM_TURN, Turn("user", ["prompt"]), Turn("assistant", ["response"])],
    ),
    Layout(
        "question",
        [_SYSTEM_TURN, Turn("user", ["question"]), Turn("assistant", ["answer"])],
    ),
)


def with_turns(
    records: DataFrame, column: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add or replace the ``fingerprint``, ``layout`` and canonical ``turns`` of each JSON record.

    Each turn has a ``role`` and a ``text``, with nulls replaced by empty strings. If a text is an
    array of parts, their ``text`` fields are concatenated. Records that are null, are invalid JSON,
    or do not match exactly one layout are kept, with null layout and turns. This does not shuffle
    or deduplicate.
    """
    shapes = [(shape, layout.name) for layout in layouts for shape in layout.shapes()]
    if len(dict(shapes)) < len(shapes):
        raise ValueError(
            "Two layouts have the same fields, so records could not be told apart."
        )
    known_paths = sorted({path for shape, _ in shapes for path in shape})
    depth = max(path.count(".") + path.count("[]") + 1 for path in known_paths)
    layout_by_fingerprint = F.map_from_arrays(
        F.array(*(F.xxhash64(F.lit(list(shape))) for shape, _ in shapes)),
        F.lit([name for _, name in shapes]),
    )

    def normalize_record(record: Column) -> Column:
        def apply_layout(fingerprint: Column) -> Column:
            layout_name = F.try_element_at(layout_by_fingerprint, fingerprint)
            turns = F.lit(None).cast(_TURNS_TYPE)
            for layout in layouts:
                layout_turns = F.concat(*(part.read(record) for part in layout.parts))
                turns = F.when(layout_name == layout.name, layout_turns).otherwise(
                    turns
                )
            return F.struct(
                fingerprint.alias("fingerprint"),
                layout_name.alias("layout"),
                turns.alias("turns"),
            )

        paths = F.array_intersect(field_paths(record, depth), F.lit(known_paths))
        return evaluate_once(F.xxhash64(F.sort_array(paths)), apply_layout)

    return with_struct_fields(
        records, evaluate_once(F.try_parse_json(column), normalize_record)
    )


def collect_turns(turns_df: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into canonical ``turns``.

    Long conversations are split into several rows, numbered by ``part``, to avoid task skew.
    Concatenating their formatted texts gives that of the full conversation. Null roles and texts
    become empty strings, null turn numbers sort last, ties are broken by role and then text, and
    duplicates are kept.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(_LAST_PART)).alias(
        "part"
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", role, text)))
    turns = F.transform(sorted_turns, lambda turn: turn.dropFields("turn"))
    return turns_df.groupBy("conv_id", part).agg(turns.alias("turns"))


def profile_layouts(
    records: DataFrame, column: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count ``records`` by ``layout`` and field ``paths`` to help identify unmapped schemas."""
    normalized_df = with_turns(
        records.select(F.col(column).alias("record")), layouts=layouts
    )
    paths = evaluate_once(
        F.try_parse_json("record"), lambda record: field_paths(record, _MAX_PATH_DEPTH)
    )
    return normalized_df.groupBy("layout", paths.alias("paths")).agg(
        F.count("*").alias("records")
    )


def field_paths(record: Column, depth: int) -> Column:
    """The sorted paths of a variant's fields, like ``messages[].role``, to the given depth."""
    dotted_paths = F.array_distinct(_nested_paths(record, F.lit(""), depth))
    return F.sort_array(
        F.transform(dotted_paths, lambda path: F.substr(path, F.lit(2)))
    )


def _nested_paths(value: Column, prefix: Column, depth: int) -> Column:
    empty_paths = F.array().cast("array<string>")
    if depth == 0:
        return empty_paths

    def expand_field(entry: Column) -> Column:
        path = F.concat(prefix, F.lit("."), entry.key)
        return F.array_prepend(_nested_paths(entry.value, path, depth - 1), path)

    def expand_element(element: Column) -> Column:
        return _nested_paths(element, F.concat(prefix, F.lit("[]")), depth - 1)

    object_paths = F.transform(
        F.map_entries(value.try_cast("map<string, variant>")), expand_field
    )
    array_paths = F.transform(value.try_cast("array<variant>"), expand_element)
    return F.coalesce(F.flatten(F.coalesce(object_paths, array_paths)), empty_paths)


def _extract_text(record: Column, path: str) -> Column:
    parts = F.try_variant_get(record, f"$.{path}", "array<struct<text: string>>")
    plain_text = F.try_variant_get(record, f"$.{path}", "string")
    return F.coalesce(F.array_join(parts.text, ""), plain_text, F.lit(""))


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
