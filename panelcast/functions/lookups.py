"""Small lookup tables applied as map literals to avoid a join or shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, map_from_arrays, try_element_at


def lookup(mapping: Mapping[Any, Any], *key: Column) -> Column:
    """Return the mapped value for a key, or null. Composite keys are looked up as tuples."""
    if not mapping:
        return lit(None)
    map_keys = [list(map_key) if len(key) > 1 else map_key for map_key in mapping]
    map_literal = map_from_arrays(lit(map_keys), lit(list(mapping.values())))
    return try_element_at(map_literal, array(*key) if len(key) > 1 else key[0])


def relabel(mapping: Mapping[str, str], label: Column) -> Column:
    """Replace labels found in `mapping`, without chaining, and leave all others unchanged."""
    return coalesce(lookup(mapping, label), label)


def invert_groups(groups: Mapping[str, Iterable[str]]) -> dict[str, str]:
    """Invert label -> members into member -> label."""
    return {member: label for label, members in groups.items() for member in members}


def invert_scoped_groups(
    groups_by_scope: Mapping[str, Mapping[str, Iterable[str]]],
) -> dict[tuple[str, str], str]:
    """Invert scope -> label -> members into (scope, member) -> label."""
    return {
        (scope, member): label
        for scope, groups in groups_by_scope.items()
        for member, label in invert_groups(groups).items()
    }


def flatten_nested_mapping(
    nested: Mapping[str, Mapping[str, Any]],
) -> dict[tuple[str, str], Any]:
    """Flatten scope -> key -> value into (scope, key) -> value."""
    return {
        (scope, key): value
        for scope, mapping in nested.items()
        for key, value in mapping.items()
    }
