"""SQL expressions for lists, which the catalogue stores as strings delimited by ``", "``."""

from marquee.functions.text import empty_to_null, strip


def join_list(items: str) -> str:
    """Join the non-null items; return an empty string if there are none."""
    return f"array_join({items}, ', ')"


def split_list(text: str) -> str:
    """Split a stored list on its exact delimiter, keeping empty items."""
    return f"split({text}, ', ')"


def split_stripped(text: str) -> str:
    """Split on commas and strip each item, keeping empty ones; null becomes an empty array."""
    return f"coalesce(transform(split({text}, ','), item -> {strip('item')}), array())"


def filter_non_empty(items: str) -> str:
    """Filter out null and empty items."""
    return f"filter({items}, item -> item != '')"


def join_names(names: str) -> str:
    """Join the names that are neither null nor empty; null if there are none."""
    return empty_to_null(join_list(f"array_remove({names}, '')"))


def non_empty_codes(codes: str) -> str:
    """Return the non-empty codes as an array; null if there are none."""
    return f"nullif({filter_non_empty(codes)}, array())"


def join_aligned(values: str) -> str:
    """Join values, replacing nulls with empty strings so that parallel lists stay aligned."""
    joined = f"array_join(CAST({values} AS ARRAY<STRING>), ', ', '')"
    return f"CASE WHEN size({values}) > 0 THEN {joined} END"


def find_first(items: str, predicate: str) -> str:
    """Return the first item that satisfies ``predicate``, an SQL lambda; null if none does."""
    return f"get(filter({items}, {predicate}), 0)"
