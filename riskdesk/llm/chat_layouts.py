"""Normalize JSON records in various chat and instruction layouts into canonical turns.

A record's nested field paths, such as ``messages[].role``, are hashed into a schema fingerprint.
The fingerprint selects a ``Layout``, which declares the fields that hold roles and texts. Only
paths required by some layout are hashed, so metadata and optional fields have no effect.
Normalization uses only column expressions and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskdesk.llm.frames import temp_column_names


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    return F.try_variant_get(value, f"$.{path}", data_type)


def make_turn(role: Column, text: Column) -> Column:
    """Build a canonical turn struct, replacing a null role or text with an empty string."""
    role = F.coalesce(role, F.lit(""))
    text = F.coalesce(text, F.lit(""))
    return F.struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class FieldTurn:
    """Maps the field at ``path`` to a single turn with a fixed role.

    Text at ``addendum`` is appended after a blank line. An optional turn is omitted when empty.
    """

    role: str
    path: str
    addendum: str | None = None
    optional: bool = False

    def required_paths(self) -> set[str]:
        return set() if self.optional else {self.path}

    def turns(self, record: Column) -> Column:
        parts = [_get_variant_field(record, self.path)]
        if self.addendum is not None:
            parts.append(F.nullif(_get_variant_field(record, self.addendum), F.lit("")))
        turns = F.array(make_turn(F.lit(self.role), F.concat_ws("\n\n", *parts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class ListTurns:
    """Maps each element of the array at ``path`` to a turn using its ``role`` and ``text`` fields.

    ``roles`` maps source role names to canonical ones. If ``part`` is set, the text may also be an
    array of parts, in which case that field of each part is concatenated.
    """

    path: str
    role: str
    text: str
    part: str | None = None
    roles: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> set[str]:
        item_paths = [
            self.role,
            self.text,
            *([f"{self.text}[].{self.part}"] if self.part else []),
        ]
        return {f"{self.path}[].{name}" for name in item_paths}

    def turns(self, record: Column) -> Column:
        return F.transform(
            _get_variant_field(record, self.path, "array<variant>"),
            lambda item: self._turn(item),
        )

    def _turn(self, item: Column) -> Column:
        role = _get_variant_field(item, self.role)
        text = _get_variant_field(item, self.text)
        if self.roles:
            role_map = F.create_map(
                *map(F.lit, chain.from_iterable(self.roles.items()))
            )
            role = F.coalesce(F.try_element_at(role_map, role), role)
        if self.part is not None:
            parts = _get_variant_field(item, self.text, "array<variant>")
            joined_text = F.array_join(
                F.transform(parts, lambda part: _get_variant_field(part, self.part)), ""
            )
            text = F.coalesce(joined_text, text)
        return make_turn(role, text)


@dataclass(frozen=True)
class Layout:
    """Maps one record schema to an ordered sequence of turns.

    ``tolerated`` lists paths required by other layouts that may appear here and are ignored.
    """

    name: str
    sources: Sequence[FieldTurn | ListTurns]
    tolerated: Sequence[str] = ()

    def shapes(self) -> list[frozenset[str]]:
        """Return every set of identifying paths that matches this layout."""
        required = frozenset().union(
            *(source.required_paths() for source in self.sources)
        )
        sizes = range(len(self.tolerated) + 1)
        return [
            required.union(extra)
            for n in sizes
            for extra in combinations(self.tolerated, n)
        ]


_SYSTEM_TURN = FieldTurn("system", "system", optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

# Layouts commonly used by public instruction and chat datasets.
LAYOUTS = (
    Layout(
        "messages", [_SYSTEM_TURN, ListTurns("messages", "role", "content")], ["prompt"]
    ),
    Layout(
        "message_parts",
        [_SYSTEM_TURN, ListTurns("messages", "role", "content", part="text")],
    ),
    Layout(
        "speakers",
        [
            _SYSTEM_TURN,
            ListTurns("conversations", "from", "value", roles=_ROLE_ALIASES),
        ],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            FieldTurn("user", "instruction", "input"),
            FieldTurn("assistant", "output"),
        ],
    ),
    Layout(
        "instruction_with_context",
        [
            _SYSTEM_TURN,
            FieldTurn("user", "instruction", "context"),
            FieldTurn("assistant", "response"),
        ],
    ),
    Layout(
        "prompt",
        [
            _SYSTEM_TURN,
            FieldTurn("user", "prompt"),
            FieldTurn("assistant", "completion"),
        ],
    ),
    Layout(
        "question",
        [_SYSTEM_TURN, FieldTurn("user", "question"), FieldTurn("assistant", "answer")],
    ),
)


def extract_field_paths(record: Column, depth: int) -> Column:
    """Return a variant's distinct field paths, up to ``depth`` levels into objects and arrays."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = F.map_entries(value.try_cast("map<string, variant>"))
        items = value.try_cast("array<variant>")
        return F.coalesce(
            F.transform(
                fields,
                lambda f: make_node(F.concat_ws(".", path, f["key"]), f["value"]),
            ),
            F.transform(
                items, lambda item: make_node(F.concat_ws("", path, F.lit("[]")), item)
            ),
            F.array(),
        )

    def get_descendant_paths(parent: Column, levels: int) -> Column:
        def get_subtree_paths(child: Column) -> Column:
            child_path = F.array(child["path"])
            return (
                F.concat(child_path, get_descendant_paths(child, levels - 1))
                if levels > 1
                else child_path
            )

        return F.array_distinct(
            F.flatten(F.transform(get_children(parent), get_subtree_paths))
        )

    return get_descendant_paths(make_node(F.lit(None).cast("string"), record), depth)


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.sort_array(paths))


def _literal_path_array(paths: frozenset[str]) -> Column:
    return F.array(*map(F.lit, sorted(paths)))


def normalize_turns(
    records_df: DataFrame, column: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns``, an array of (role, text), to JSON records.

    ``layout`` and ``turns`` are null if a record is null, is invalid JSON or matches no layout;
    use ``summarize_unmapped_schemas`` to inspect those. Non-string values are read as JSON text.
    """
    named_schemas = [
        (schema, layout.name) for layout in layouts for schema in layout.shapes()
    ]
    if not named_schemas or len(dict(named_schemas)) < len(named_schemas):
        raise ValueError(
            "there must be a layout, and no two may require the same paths"
        )
    identifying_paths = frozenset().union(*dict(named_schemas))
    depth = max(1 + path.count(".") + path.count("[]") for path in identifying_paths)
    entries = (
        (_fingerprint(_literal_path_array(schema)), F.lit(name))
        for schema, name in named_schemas
    )
    layout_by_fingerprint = F.create_map(*chain.from_iterable(entries))

    (parsed_col,) = temp_column_names(records_df, "parsed")
    paths = F.array_intersect(
        extract_field_paths(F.col(parsed_col), depth),
        _literal_path_array(identifying_paths),
    )
    turn_exprs = [
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(source.turns(F.col(parsed_col)) for source in layout.sources)),
        )
        for layout in layouts
    ]
    return (
        records_df.withColumn(parsed_col, F.try_parse_json(column))
        .withColumn("fingerprint", _fingerprint(paths))
        .withColumn("layout", F.try_element_at(layout_by_fingerprint, "fingerprint"))
        .withColumn("turns", F.coalesce(*turn_exprs))
        .drop(parsed_col)
    )


def summarize_unmapped_schemas(
    normalized_df: DataFrame, column: str = "record", depth: int = 5
) -> DataFrame:
    """Count the ``records`` that ``normalize_turns`` could not map, grouped by field ``paths``."""
    unmapped_df = normalized_df.filter(F.isnull("layout")).select(
        F.try_parse_json(column).alias("parsed")
    )
    paths = F.sort_array(extract_field_paths(F.col("parsed"), depth)).alias("paths")
    return unmapped_df.select(paths).groupBy("paths").agg(F.count("*").alias("records"))


def group_turns(turns_df: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Group (conv_id, turn, role, text) rows into (conv_id, part, turns).

    Long conversations are split into parts by turn number, so no task has to hold one in full.
    Rows with the same turn number are all kept, sorted by role and text. Rows with a null turn
    number form a final part with a null ``part``; rows with a null conv_id form one conversation.
    """
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    numbered_turn = F.struct(
        "turn", make_turn(F.col("role"), F.col("text")).alias("said")
    )
    turns = F.sort_array(F.collect_list(numbered_turn))["said"]
    return turns_df.groupBy("conv_id", part).agg(turns.alias("turns"))
