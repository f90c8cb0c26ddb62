"""Helpers for a message's ``data`` column: an array of ``{id, v}`` maps, one per measurement."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def entry_ids(data_col: str) -> Column:
    """Return the array of entry ids, preserving order."""
    return F.transform(data_col, lambda entry: entry["id"])


def first_metric_value(data_col: str, ids_col: str, metric: str) -> Column:
    """Return ``v`` from a metric's first entry. ``ids_col`` names a column built by `entry_ids`."""
    return F.get(data_col, F.array_position(ids_col, metric).cast("int") - 1)["v"]


def normalize_entries(data: Column) -> Column:
    """Convert maps to sorted key-value arrays so Spark can compare them regardless of key order."""
    return F.transform(data, lambda entry: F.sort_array(F.map_entries(entry)))


def deduplicate_entry_keys(data: Column) -> Column:
    """Keep the last value per key in each entry, as JSON allows duplicate keys but maps do not."""

    def deduplicate_keys(entry: Column) -> Column:
        keys = F.reverse(F.map_keys(entry))
        values = F.reverse(F.map_values(entry))
        distinct_keys = F.array_distinct(F.map_keys(entry))
        last_values = F.transform(
            distinct_keys,
            lambda key: F.element_at(values, F.array_position(keys, key).cast("int")),
        )
        has_duplicates = F.size(distinct_keys) < F.size(entry)
        return F.when(
            has_duplicates, F.map_from_arrays(distinct_keys, last_values)
        ).otherwise(entry)

    return F.transform(data, deduplicate_keys)
