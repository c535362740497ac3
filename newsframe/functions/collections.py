"""Array, map and struct expressions that need more than one built-in call.

All are column expressions evaluated in the JVM. Spark's ``map_from_entries`` and
``map_concat`` reject duplicate keys under the default settings, so the map builders here
resolve duplicates explicitly instead of changing session settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def entries_to_map(entries, key: str = "key", value: str = "value") -> Column:
    """Map from an array of ``(key, value)`` structs; a repeated key takes its last value.

    Keys come out in ascending order.
    """
    e = _col(entries)
    keys = F.transform(e, lambda x: x[key])
    vals = F.transform(e, lambda x: x[value])
    rev_keys, rev_vals = F.reverse(keys), F.reverse(vals)
    distinct = F.array_sort(F.array_distinct(F.filter(keys, lambda k: k.isNotNull())))
    return F.map_from_arrays(
        distinct, F.transform(distinct, lambda k: F.element_at(rev_vals, F.array_position(rev_keys, k).cast("int")))
    )


def pairs_to_map(pairs) -> Column:
    """Map from an array of two-element arrays ``[key, value]``; the last duplicate wins."""
    structs = F.transform(_col(pairs), lambda p: F.struct(F.get(p, 0).alias("key"), F.get(p, 1).alias("value")))
    return entries_to_map(structs)


def merge_maps(left, right) -> Column:
    """Union of two maps; where both hold a key, the right map's value wins."""
    r = _col(right)
    kept = F.map_filter(_col(left), lambda k, v: ~F.coalesce(F.array_contains(F.map_keys(r), k), F.lit(False)))
    return F.map_concat(kept, r)


def map_keys_and_nth(m, n: int) -> tuple[Column, Column]:
    """The key list of a map, and the value at its ``n``-th key (zero-based), null past the end."""
    keys = F.map_keys(_col(m))
    return keys, F.try_element_at(_col(m), F.get(keys, n))


def array_to_columns(df: DataFrame, col: str, names: list[str]) -> DataFrame:
    """One column per leading position of an array column; null past its end."""
    return df.select("*", *[F.get(F.col(col), i).alias(n) for i, n in enumerate(names)])


def chunk_array(c, width: int = 2) -> Column:
    """Consecutive slices of ``width`` elements; the last may be shorter; [] for an empty array."""
    arr = _col(c)
    n = F.size(arr)
    return F.when(n <= 0, F.array_repeat(arr, 0)).otherwise(
        F.transform(F.sequence(F.lit(0), F.floor((n - 1) / width).cast("int")), lambda i: F.slice(arr, i * width + 1, width))
    )


def columns_to_map(names: list[str]) -> Column:
    """Column name to its value as text; null values keep their key."""
    return F.create_map(*[x for k in names for x in (F.lit(k), F.col(k).cast("string"))])
