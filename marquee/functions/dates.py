"""SQL expressions for timestamps and for date strings, which may be partial or invalid."""

from datetime import date

from marquee.functions.sql import literal, string_array_literal
from marquee.functions.text import matches

# Portuguese month abbreviations, January to December.
MONTHS = (
    "Jan",
    "Fev",
    "Mar",
    "Abr",
    "Mai",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Out",
    "Nov",
    "Dez",
)
NEAR_DATE_THRESHOLD_DAYS = 90
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def parse_iso_date(date_str: str) -> str:
    """Parse a YYYY-MM-DD string as a date; null if invalid."""
    is_well_formed = matches(date_str, r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return f"CASE WHEN {is_well_formed} THEN try_cast({date_str} AS DATE) END"


def format_month_label(date_str: str) -> str:
    """Format a string's YYYY-MM prefix as a label like 'Mai de 2020'; null if invalid."""
    is_well_formed = matches(date_str, r"^[0-9]{4}-(0[1-9]|1[0-2])(-|\z)")
    month = f"get({string_array_literal(MONTHS)}, try_cast(substring({date_str}, 6, 2) AS INT) - 1)"
    return f"CASE WHEN {is_well_formed} THEN concat({month}, ' de ', left({date_str}, 4)) END"


def format_adaptive_date(date_str: str, today: date) -> str:
    """Format dates near ``today`` as DD/MM and others as a month label; null if invalid."""
    days_apart = f"abs(datediff({parse_iso_date(date_str)}, {literal(today)}))"
    day_and_month = (
        f"concat(substring({date_str}, 9, 2), '/', substring({date_str}, 6, 2))"
    )
    return (
        f"CASE {days_apart} <= {NEAR_DATE_THRESHOLD_DAYS} WHEN true THEN {day_and_month} "
        f"WHEN false THEN {format_month_label(date_str)} END"
    )


def format_upcoming_date(date_str: str, today: date) -> str:
    """Apply :func:`format_adaptive_date` to dates after ``today``; null otherwise."""
    return f"CASE WHEN {parse_iso_date(date_str)} > {literal(today)} THEN {format_adaptive_date(date_str, today)} END"


def epoch_micros(timestamp: str) -> str:
    """Convert a TIMESTAMP_NTZ to epoch microseconds, regardless of the session time zone."""
    return f"(({timestamp} - {_EPOCH}) DIV {_MICROSECOND})"


def from_epoch_micros(micros: str) -> str:
    """Convert epoch microseconds to a TIMESTAMP_NTZ."""
    return f"({_EPOCH} + {micros} * {_MICROSECOND})"
