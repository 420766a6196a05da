"""Translate text fields into Portuguese at minimal cost and track their translation status."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marquee.functions.sql import to_column_map, named
from marquee.functions.text import empty_to_null, has_text
from marquee.language.services import (
    FallbackService,
    TextService,
    translator_with_fallback,
)
from marquee.operators.ranking import first_per_key

# Names and very short texts are never detected as Portuguese, so retries must be capped.
MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class TextField:
    """A translatable field, with the names of its source column and state columns."""

    name: str
    source: str

    @property
    def target(self) -> str:
        return f"{self.name}_pt"

    @property
    def source_language(self) -> str:
        return f"{self.name}_detected_language_en"

    @property
    def target_language(self) -> str:
        return f"{self.name}_detected_language_pt"

    @property
    def attempts(self) -> str:
        return f"{self.name}_translation_attempts"

    @property
    def needs_translation(self) -> str:
        return f"{self.name}_needs_translation"

    @property
    def origin(self) -> str:
        """Column recording the Portuguese text's origin: native, cache, copy, translator or none."""
        return f"{self.name}_origin"

    def trace(self, suffix: str) -> str:
        """Return the column name for the last attempt's 'service', 'error' or 'remaining' budget."""
        return f"_{self.name}_answer_{suffix}"

    @property
    def outcome(self) -> str:
        """SQL for the origin, with 'translator' resolved to primary, fallback, over_budget or failed."""
        service = f"replace({self.trace('service')}, 'none', 'failed')"
        return f"if({self.origin} = 'translator', {service}, {self.origin})"

    @property
    def is_pending(self) -> str:
        """SQL predicate: the source is non-empty and the target is not known to be Portuguese."""
        return f"({has_text(self.source)} AND NOT {self.target_language} <=> 'pt')"

    @property
    def was_translated(self) -> str:
        """SQL predicate: the translator was called in this pass and changed the text."""
        return f"({self.origin} <=> 'translator' AND {self.target} != {self.source})"


OVERVIEW = TextField("overview", "overview_en")
TAGLINE = TextField("tagline", "tagline")
KEYWORDS = TextField("keywords", "keywords")
DETAIL_TEXTS = (OVERVIEW, TAGLINE, KEYWORDS)


def detect_languages(
    df: DataFrame,
    label_to_text: dict[str, str],
    detector: TextService,
    redetect: bool = False,
) -> DataFrame:
    """Fill each label column in ``label_to_text`` with the detected language of its text column.

    Unless ``redetect`` is set, labels that are neither null nor empty are preserved and their texts
    are not sent to the detector. Missing label columns are added.
    """
    df = _add_missing_columns(df, dict.fromkeys(label_to_text, "STRING"))
    existing = {
        label: "string(NULL)" if redetect else empty_to_null(label)
        for label in label_to_text
    }
    inputs = {
        f"_{label}": f"if({existing[label]} IS NULL, {label_to_text[label]}, NULL)"
        for label in label_to_text
    }
    updates = {
        label: f"coalesce({existing[label]}, _{label})" for label in label_to_text
    }
    return detector(df, inputs).withColumns(to_column_map(**updates)).drop(*inputs)


def reuse_translations(
    df: DataFrame,
    stored_df: DataFrame,
    join_keys: Sequence[str],
    fields: Sequence[TextField],
) -> DataFrame:
    """Fill missing Portuguese texts from stored translations whose source text is unchanged.

    Only the stored row with the highest ``row_id`` per key is used. A field whose columns are
    missing from ``stored_df`` is a cache miss. Also sets each field's origin.
    """
    text_cols = [column for field in fields for column in (field.source, field.target)]
    stored_df = _add_missing_columns(stored_df, dict.fromkeys(text_cols, "STRING"))
    cache_df = first_per_key(stored_df, join_keys, "row_id DESC")
    cache_df = cache_df.selectExpr(
        *join_keys, *named(**{f"_stored_{column}": column for column in text_cols})
    )

    def build_origin_expr(field: TextField) -> str:
        is_unchanged = f"{empty_to_null(field.source)} = _stored_{field.source}"
        return f"""CASE WHEN {field.target} != '' THEN 'native'
            WHEN {is_unchanged} AND _stored_{field.target} != '' THEN 'cache' ELSE 'none' END"""

    def fill_from_cache(field: TextField) -> dict[str, str]:
        target_expr = f"if({build_origin_expr(field)} = 'cache', _stored_{field.target}, {field.target})"
        return {field.origin: build_origin_expr(field), field.target: target_expr}

    df = _add_missing_columns(df, {field.target: "STRING" for field in fields})
    joined_df = df.join(cache_df, list(join_keys), "left")
    return _update_fields(joined_df, fields, fill_from_cache).drop(
        *(f"_stored_{column}" for column in text_cols)
    )


def resolve_translations(
    df: DataFrame,
    fields: Sequence[TextField],
    detector: TextService,
    translator: TextService,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Run one translation pass over the fields, adding any missing state columns.

    First detects unknown languages and copies source texts that are already Portuguese. Only texts
    that are still pending and below ``max_attempts`` are then sent to the translator. If translation
    fails, the source text is used as is. This counts as an attempt unless a service raised an error,
    so outages do not consume retries. A field needs translation as long as it is pending.
    """
    state_types, label_to_text = {}, {}
    for field in fields:
        state_types |= {
            field.target: "STRING",
            field.origin: "STRING",
            field.attempts: "INT",
        }
        label_to_text |= {
            field.source_language: field.source,
            field.target_language: field.target,
        }
    df = detect_languages(
        _add_missing_columns(df, state_types), label_to_text, detector
    )
    df = _update_fields(df, fields, _copy_portuguese_source)

    def build_translator_input(field: TextField) -> dict[str, str]:
        should_translate = f"{field.is_pending} AND {field.attempts} < {max_attempts}"
        return {f"_{field.name}_sent": f"if({should_translate}, {field.source}, NULL)"}

    df = _update_fields(df, fields, build_translator_input)
    if not isinstance(translator, FallbackService):
        translator = translator_with_fallback(translator, None)
    df = translator.traced(df, {f"_{f.name}_answer": f"_{f.name}_sent" for f in fields})
    df = detector(
        df,
        {f"_{field.name}_language": _translation_or_source(field) for field in fields},
    )
    df = _update_fields(df, fields, _record_attempt)
    df = _update_fields(
        df, fields, lambda field: {field.needs_translation: field.is_pending}
    )
    temp_suffixes = ("sent", "answer", "language")
    return df.drop(
        *(f"_{field.name}_{suffix}" for field in fields for suffix in temp_suffixes)
    )


def _copy_portuguese_source(field: TextField) -> dict[str, str]:
    should_copy = f"NOT {has_text(field.target)} AND {field.source_language} = 'pt'"
    return {
        field.target: f"if({should_copy}, {field.source}, {field.target})",
        field.target_language: f"if({should_copy}, 'pt', {field.target_language})",
        field.origin: f"if({should_copy}, 'copy', {field.origin})",
        field.attempts: f"coalesce({field.attempts}, 0)",
    }


def _translation_or_source(field: TextField) -> str:
    return f"coalesce(_{field.name}_answer, _{field.name}_sent)"


def _record_attempt(field: TextField) -> dict[str, str]:
    was_sent = f"_{field.name}_sent IS NOT NULL"
    has_response = (
        f"(_{field.name}_answer IS NOT NULL OR {field.trace('error')} IS NULL)"
    )
    return {
        field.target: f"if({was_sent}, {_translation_or_source(field)}, {field.target})",
        field.target_language: f"if({was_sent}, _{field.name}_language, {field.target_language})",
        field.origin: f"if({was_sent}, 'translator', {field.origin})",
        field.attempts: f"{field.attempts} + if({was_sent} AND {has_response}, 1, 0)",
    }


def _update_fields(
    df: DataFrame,
    fields: Sequence[TextField],
    build_updates: Callable[[TextField], dict[str, str]],
) -> DataFrame:
    """Update all fields in a single projection, so every expression sees the pre-update values."""
    updates = {
        name: sql for field in fields for name, sql in build_updates(field).items()
    }
    return df.withColumns(to_column_map(**updates))


def _add_missing_columns(df: DataFrame, col_types: dict[str, str]) -> DataFrame:
    existing_cols = set(df.columns)
    missing_cols = {
        name: f"CAST(NULL AS {col_types[name]})"
        for name in col_types
        if name not in existing_cols
    }
    return df.withColumns(to_column_map(**missing_cols)) if missing_cols else df
