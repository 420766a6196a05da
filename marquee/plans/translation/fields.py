"""Unpivot overview, tagline and keyword columns into rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from marquee.functions.sql import to_column_map, literal, record
from marquee.language.resolution import DETAIL_TEXTS, TextField
from marquee.plans.run import Run
from marquee.sources.schemas import LISTING_KEY, declare_table

UNTRANSLATED = declare_table(
    "audit/untranslated_texts",
    "media_type, year, id BIGINT, field, outcome, error, run_date DATE",
    ["run_date"],
)


def unpivot_text_fields(
    details: DataFrame,
    keys: Sequence[str],
    value_exprs: Callable[[TextField], Mapping[str, str]],
) -> DataFrame:
    """Unpivot each details row into three rows of ``keys``, ``field`` name and ``value_exprs``."""
    structs = (
        record(field=literal(field.name), **value_exprs(field))
        for field in DETAIL_TEXTS
    )
    return details.selectExpr(*keys, f"inline(array({', '.join(structs)}))")


def translation_state_exprs(field: TextField) -> dict[str, str]:
    """Return the SQL expressions for a field's translation state, keyed by output column."""
    return {
        "source_language": field.source_language,
        "target_language": field.target_language,
        "attempts": field.attempts,
    }


def report_untranslated(run: Run, details: DataFrame) -> None:
    """Append unsuccessful translations to the audit table.

    The outcome is 'failed', 'over_budget' or, when a cause was recorded, 'error'.
    """
    texts = unpivot_text_fields(
        details,
        LISTING_KEY,
        lambda field: {"outcome": field.outcome, "error": field.trace("error")},
    )
    audit_columns = to_column_map(
        outcome="if(error IS NULL, outcome, 'error')", run_date=literal(run.date)
    )
    untranslated = texts.filter("outcome IN ('failed', 'over_budget')").withColumns(
        audit_columns
    )
    run.warehouse.write_json(UNTRANSLATED, untranslated, append=True)
