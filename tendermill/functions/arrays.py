"""Key-based lookup and deduplication within array columns.

References between parts of a notice never cross files, so they are resolved within the row, without a shuffle.
Spark scans maps and arrays linearly, so these helpers sort instead: runtime grows roughly linearly with the
number of lots in a notice, rather than quadratically.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

Key = Callable[[Column], Column]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it for each array element."""
    return transform(array(value), func)[0]


def _sorted_entries(items: Column, key_func: Key, value_func: Key) -> Column:
    """Return a key-value entry for each item, stably sorted by key."""

    def to_entry(item: Column, position: Column) -> Column:
        return struct(
            key_func(item).alias("key"),
            position.alias("position"),
            value_func(item).alias("value"),
        )

    return sort_array(transform(items, to_entry))


def deduplicate_by_fields(items: Column, *fields: str) -> Column:
    """Deduplicate an array of structs by ``fields``, keeping the first occurrence. Comparisons are null-safe."""
    keys = {f"key_{i}": field for i, field in enumerate(fields)}

    def to_entry(item: Column, position: Column) -> Column:
        # Flatten the key: Spark compares top-level fields much faster than nested structs.
        key_columns = (item[field].alias(name) for name, field in keys.items())
        return struct(*key_columns, position.alias("position"), item.alias("value"))

    def keep_first_per_key(entries: Column) -> Column:
        def is_first(entry: Column, i: Column) -> Column:
            return reduce(
                or_,
                (~entry[name].eqNullSafe(get(entries, i - 1)[name]) for name in keys),
                i == 0,
            )

        return F.filter(entries, is_first)["value"]

    return evaluate_once(sort_array(transform(items, to_entry)), keep_first_per_key)


def index_by(items: Column, key: str, value: str, skip_nulls: bool = True) -> Column:
    """Build a sorted index of an array of structs for :func:`last_value`, skipping null values by default."""

    def is_indexable(item: Column) -> Column:
        return (
            item[key].isNotNull() & item[value].isNotNull()
            if skip_nulls
            else item[key].isNotNull()
        )

    return _sorted_entries(
        F.filter(items, is_indexable), lambda item: item[key], lambda item: item[value]
    )


def last_value(index: Column, key: Column) -> Column:
    """Return the value of the last index entry matching ``key``, or null if there is no match or the key is null."""

    def binary_search(search_key: Column) -> Column:
        def advance(position: Column, bit: Column) -> Column:
            candidate = position + call_function("shiftleft", lit(1), bit)
            return when(
                get(index, candidate)["key"] <= search_key, candidate
            ).otherwise(position)

        def get_matching_value(position: Column) -> Column:
            entry = get(index, position)
            return when(entry["key"] == search_key, entry["value"])

        # Determine the position one bit at a time, starting with the most significant.
        bits = sequence(log2(size(index)).cast("int"), lit(0))
        return aggregate(bits, lit(0), advance, get_matching_value)

    return evaluate_once(key, binary_search)
