"""Null-safe helpers for nested FHIR arrays, where any field may be missing and any element may be null."""


def first(array: str) -> str:
    """Return the first element, or null if the array is null or empty."""
    return f"get({array}, 0)"


def first_where(array: str, condition: str) -> str:
    """Return the first element matching ``condition``, which refers to the element as ``it``."""
    return first(f"filter({array}, it -> {condition})")


def compact_array(array: str) -> str:
    """Remove null elements. A null array becomes an empty array."""
    return f"coalesce(filter({array}, it -> it IS NOT NULL), array())"


def transform_non_null(array: str, alias: str, expr: str) -> str:
    """Evaluate ``expr`` for each non-null element, bound to ``alias``. ``<alias>_index`` is its original index."""
    return compact_array(
        f"transform({array}, ({alias}, {alias}_index) -> if({alias} IS NULL, NULL, {expr}))"
    )


def flatten_non_null(arrays: str) -> str:
    """Flatten an array of arrays, dropping nulls. Plain ``flatten`` returns null if any inner array is null."""
    return compact_array(f"flatten({compact_array(arrays)})")


def length(array: str) -> str:
    """Return the number of elements, or 0 if the array is null."""
    return f"coalesce(array_size({array}), 0)"


def count_where(array: str, condition: str) -> str:
    """Count the elements matching ``condition``, which refers to the element as ``it``."""
    return length(f"filter({array}, it -> {condition})")


def extract_reference_id(reference: str) -> str:
    """Extract the resource ID (the text after the last slash) from a relative or absolute reference."""
    return f"substring_index({reference}, '/', -1)"
