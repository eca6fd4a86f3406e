"""Normalize chat records of different layouts into canonical turns using a schema fingerprint.

Each record is a JSON string. Its field paths are hashed, and the hash selects one of the declared
layouts, which specifies how to extract the turns. Implemented entirely with Spark SQL expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    lit,
    map_keys,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from tidegate.operators.frames import with_optimizer_barrier, typed_lit

_FIELDS_TYPE = "map<string, string>"
_UNLIMITED_JSON_OPTIONS = {"maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1)}


@dataclass(frozen=True)
class TurnSpec:
    """Spec for extracting one turn per object at the dotted path ``within`` (default: the root).

    The role is the constant ``role`` or the value of ``role_field``. The text is the non-empty
    values of ``text_fields``, joined by blank lines.
    """

    text_fields: tuple[str, ...]
    role: str | None = None
    role_field: str | None = None
    within: str = ""

    def paths(self) -> set[str]:
        names = {*self.text_fields, self.role_field} - {None}
        return {f"{self.within}.{name}".removeprefix(".") for name in names}


@dataclass(frozen=True)
class ChatLayout:
    """A chat record format, defined by an ordered sequence of turn specs.

    A record may omit the ``optional`` paths; a turn built only from those is dropped if it is empty.
    ``roles`` maps the layout's role names to canonical ones.
    """

    name: str
    turns: tuple[TurnSpec, ...]
    optional: frozenset[str] = frozenset()
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        return set().union(*(spec.paths() for spec in self.turns))

    def fingerprints(self) -> Iterator[str]:
        """Yield a fingerprint for each valid combination of this layout's field paths."""
        for count in range(len(self.optional) + 1):
            for missing_paths in combinations(self.optional, count):
                joined_paths = "\n".join(sorted(self.paths().difference(missing_paths)))
                yield hashlib.sha256(joined_paths.encode()).hexdigest()


def _make_layout(
    name: str, *turn_specs: TurnSpec, optional: Sequence[str] = (), **roles: str
) -> ChatLayout:
    system_spec = TurnSpec(("system",), role="system")
    return ChatLayout(
        name, (system_spec, *turn_specs), frozenset(["system", *optional]), roles
    )


LAYOUTS = (
    _make_layout(
        "messages", TurnSpec(("content",), role_field="role", within="messages")
    ),
    _make_layout(
        "conversations",
        TurnSpec(("value",), role_field="from", within="conversations"),
        human="user",
        gpt="assistant",
    ),
    _make_layout(
        "prompt_completion",
        TurnSpec(("prompt",), "user"),
        TurnSpec(("completion",), "assistant"),
    ),
    _make_layout(
        "question_answer",
        TurnSpec(("question",), "user"),
        TurnSpec(("answer",), "assistant"),
    ),
    _make_layout(
        "instruction",
        TurnSpec(("instruction", "input"), "user"),
        TurnSpec(("output",), "assistant"),
        optional=["input"],
    ),
)


def normalize_turns(
    records: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    key_columns: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Return ``key_columns``, field_paths, fingerprint, layout and turns for each ``record``.

    The fingerprint covers only paths used by some layout, so extra fields do not affect it. A record
    that is null, is not a JSON object or matches no layout is kept with a null layout and turns.
    Null roles and texts become empty strings. Duplicate rows are kept, and other columns are ignored.
    """
    fingerprint_pairs = [
        (digest, layout.name) for layout in layouts for digest in layout.fingerprints()
    ]
    if len(dict(fingerprint_pairs)) < len(fingerprint_pairs):
        raise ValueError("two layouts have the same field paths")
    known_paths = sorted(set().union(*(layout.paths() for layout in layouts)))

    fields = col("fields")
    parsed = with_optimizer_barrier(
        records.select(*key_columns, "record"),
        "fields",
        from_json("record", _FIELDS_TYPE, _UNLIMITED_JSON_OPTIONS),
    ).withColumn(
        "field_paths",
        sort_array(array_distinct(_extract_field_paths(fields, known_paths))),
    )
    matched_paths = sort_array(array_intersect("field_paths", lit(known_paths)))
    fingerprinted = with_optimizer_barrier(
        parsed, "fingerprint", sha2(array_join(matched_paths, "\n"), 256)
    )
    layout_name = try_element_at(
        typed_lit(dict(fingerprint_pairs), _FIELDS_TYPE), col("fingerprint")
    )
    turn_exprs = (
        when(col("layout") == layout.name, _extract_turns(layout, fields))
        for layout in layouts
    )
    return fingerprinted.withColumn("layout", layout_name).select(
        *key_columns,
        "field_paths",
        "fingerprint",
        "layout",
        coalesce(*turn_exprs).alias("turns"),
    )


def to_messages_record(turns: Column) -> Column:
    """Serialize turns as a JSON record in the ``messages`` layout."""
    return to_json(
        struct(
            turns.cast("array<struct<role: string, content: string>>").alias("messages")
        )
    )


def make_turn(role: Column, text: Column) -> Column:
    """Build a canonical turn struct."""
    return struct(role.alias("role"), text.alias("text"))


def _extract_field_paths(
    fields: Column, known_paths: list[str], prefix: str = ""
) -> Column:
    """Return an object's field paths, recursing into nested objects only along known paths."""
    relative_paths = (
        path.removeprefix(prefix) for path in known_paths if path.startswith(prefix)
    )

    def extract_nested_paths(name: str) -> Column:
        return _flat_map_objects(
            fields[name],
            lambda obj: _extract_field_paths(obj, known_paths, f"{prefix}{name}."),
        )

    return concat(
        transform(map_keys(fields), lambda name: concat(lit(prefix), name)),
        *map(
            extract_nested_paths,
            sorted({path.partition(".")[0] for path in relative_paths if "." in path}),
        ),
    )


def _flat_map_objects(json_text: Column, func: Callable[[Column], Column]) -> Column:
    """Parse a JSON object or array of objects, apply ``func`` to each and flatten the results."""
    wrapped = when(json_text.startswith("{"), concat(lit("["), json_text, lit("]")))
    parsed = from_json(
        wrapped.otherwise(json_text), f"array<{_FIELDS_TYPE}>", _UNLIMITED_JSON_OPTIONS
    )
    return flatten(transform(array_compact(coalesce(parsed, array())), func))


def _extract_turns(layout: ChatLayout, fields: Column) -> Column:
    def extract_at_path(spec: TurnSpec, path: str, obj: Column) -> Column:
        if path:
            name, _, rest = path.partition(".")
            return _flat_map_objects(
                obj[name], lambda child: extract_at_path(spec, rest, child)
            )
        raw_role = obj[spec.role_field] if spec.role_field else lit(spec.role)
        mapped_role = try_element_at(
            typed_lit(dict(layout.roles), _FIELDS_TYPE), raw_role
        )
        texts = array_remove(array(*(obj[name] for name in spec.text_fields)), "")
        turns = array(
            make_turn(
                coalesce(mapped_role, raw_role, lit("")), array_join(texts, "\n\n")
            )
        )
        if spec.paths() <= layout.optional:
            return F.filter(turns, lambda turn: turn["text"] != "")
        return turns

    return concat(
        *(extract_at_path(spec, spec.within, fields) for spec in layout.turns)
    )
