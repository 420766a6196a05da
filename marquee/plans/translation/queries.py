"""Language detection and translation queries over the tables in an input directory.

The ``detector`` and ``translator`` arguments default to the directory's lexicon.
"""

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.sql import to_column_map, named, record
from marquee.functions.text import empty_to_null, has_letter, has_text
from marquee.language import resolution
from marquee.language.resolution import DETAIL_TEXTS
from marquee.language.services import (
    FALLBACK_BUDGET,
    CharacterBudget,
    ChunkedTranslator,
    DistinctTextService,
    TextService,
    detector_with_fallback,
    translator_with_fallback,
)
from marquee.operators.budget import apply_budget
from marquee.language.classifier import TextClassifier, is_holdout
from marquee.plans.details import sections
from marquee.plans.details.flatten import get_fetched_details
from marquee.plans.run import Run
from marquee.plans.translation.fields import (
    unpivot_text_fields,
    translation_state_exprs,
)
from marquee.sources.inputs import InputTables
from marquee.sources.schemas import (
    TITLE_KEY_ID_FIRST,
    DETAIL_RESPONSES,
    DETAILS,
    LISTING,
    PARTITION,
    TITLE_KEY,
)


def detect_missing_languages(
    spark: SparkSession,
    data_dir: str,
    detector: TextService | None = None,
    redetect: bool = False,
    fallback: TextService | None = None,
    budget: int = FALLBACK_BUDGET,
) -> DataFrame:
    """Return each listing overview's stored language, detecting it where missing.

    The ``fallback`` detector handles texts that remain undetected, up to ``budget`` characters.
    """
    run = Run.isolated(spark, data_dir, detector=detector)
    detector = detector_with_fallback(
        run.detector, fallback, CharacterBudget(budget, [], "row_id")
    )
    should_detect = (
        "true" if redetect else f"NOT {has_text('overview_detected_language')}"
    )
    overviews = run.inputs.read(LISTING).selectExpr(
        "row_id",
        *named(language="overview_detected_language", detected=should_detect),
        "overview",
    )
    column_map = {"language": "overview"}
    return resolution.detect_languages(overviews, column_map, detector, redetect).drop(
        "overview"
    )


def translate_texts(
    spark: SparkSession,
    data_dir: str,
    primary: TextService | None = None,
    fallback: TextService | None = None,
) -> DataFrame:
    """Translate all stored source texts, using the fallback for any the primary left unchanged."""
    run = Run.isolated(spark, data_dir, translator=primary)
    fallback = fallback or run.lexicon.translator("fallback_pt")
    translator = translator_with_fallback(run.translator, fallback)
    details = run.inputs.read(DETAILS)
    sources = unpivot_text_fields(
        details, ["row_id"], lambda field: {"source": field.source}
    )
    return translator.traced(
        sources.filter("source != ''"), {"answer": "source"}
    ).selectExpr(
        "row_id",
        "field",
        *named(text_pt="coalesce(answer, source)", service="answer_service"),
    )


def _read_with_cached_translations(inputs: InputTables) -> DataFrame:
    text_sections = (sections.BASICS, sections.KEYWORDS, sections.NATIVE_TEXTS)
    fetched = get_fetched_details(inputs.read(DETAIL_RESPONSES), text_sections)
    return resolution.reuse_translations(
        fetched, inputs.stored(DETAILS), TITLE_KEY_ID_FIRST, DETAIL_TEXTS
    )


def reuse_cached_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched text's native Portuguese version, or else a valid cached translation."""
    return unpivot_text_fields(
        _read_with_cached_translations(InputTables(spark, data_dir)),
        TITLE_KEY,
        lambda field: {
            "source_text": field.source,
            "text_pt": field.target,
            "origin": field.origin,
        },
    )


def resolve_new_translations(
    spark: SparkSession,
    data_dir: str,
    detector: TextService | None = None,
    translator: TextService | None = None,
) -> DataFrame:
    """Resolve the Portuguese version of each fetched text.

    The order of precedence is native text, cache, a copy of the source, then the translator.
    """
    run = Run.isolated(spark, data_dir, detector=detector, translator=translator)
    fetched = _read_with_cached_translations(run.inputs)
    return unpivot_text_fields(
        resolution.resolve_translations(
            fetched, DETAIL_TEXTS, run.detector, run.translator
        ),
        TITLE_KEY,
        lambda field: {
            "text_pt": field.target,
            "origin": field.origin,
            **translation_state_exprs(field),
            "needs_translation": field.needs_translation,
        },
    )


def retry_stored_translations(
    spark: SparkSession,
    data_dir: str,
    detector: TextService | None = None,
    translator: TextService | None = None,
) -> DataFrame:
    """Run another translation pass and return the resulting state of every stored text."""
    run = Run.isolated(spark, data_dir, detector=detector, translator=translator)
    field_prefixes = tuple(field.name for field in DETAIL_TEXTS)
    state_columns = [
        name for name in DETAILS.columns if name.startswith(field_prefixes)
    ]
    stored = run.inputs.read(DETAILS).selectExpr("row_id", *state_columns)
    return unpivot_text_fields(
        resolution.resolve_translations(
            stored, DETAIL_TEXTS, run.detector, run.translator
        ),
        ["row_id"],
        lambda field: {
            "text_pt": field.target,
            **translation_state_exprs(field),
            "translated": field.was_translated,
            "needs_translation": field.needs_translation,
        },
    )


def fallback_budget(
    spark: SparkSession, data_dir: str, budget: int = FALLBACK_BUDGET
) -> DataFrame:
    """Flag the pending texts that fit the paid service's budget for each media type and year.

    Budget is allocated to overviews first, then taglines, then keywords, each in storage order.
    """
    texts = unpivot_text_fields(
        InputTables(spark, data_dir).read(DETAILS),
        ["row_id", *PARTITION],
        lambda field: {
            "turn": record(field_order=str(DETAIL_TEXTS.index(field)), row_id="row_id"),
            "cost": f"if({field.is_pending}, length({field.source}), NULL)",
        },
    )
    return apply_budget(texts.filter("cost IS NOT NULL"), PARTITION, budget).selectExpr(
        "row_id", "field", *PARTITION, "cost AS chars", "admitted", "remaining"
    )


def _get_pending_texts(details: DataFrame) -> DataFrame:
    texts = unpivot_text_fields(
        details,
        ["row_id"],
        lambda field: {"source": field.source, "pending": field.is_pending},
    )
    return texts.filter("pending").drop("pending")


def translate_within_budget(
    spark: SparkSession, data_dir: str, budget: int = FALLBACK_BUDGET
) -> DataFrame:
    """Run one translation pass over the stored texts, simulating a backfill with a paid fallback.

    Each media type and year has its own budget. Returns one row per text that was copied or sent
    for translation, with its ``outcome``: copy, primary, fallback, over_budget or failed.
    """
    run = Run.isolated(spark, data_dir)
    run.use_lexicon_fallback(budget)
    services = run.services(PARTITION, "row_id")
    return unpivot_text_fields(
        resolution.resolve_translations(
            run.inputs.read(DETAILS), DETAIL_TEXTS, *services
        ),
        ["row_id", *PARTITION],
        lambda field: {
            "text_pt": field.target,
            "outcome": field.outcome,
            "attempts": field.attempts,
            "remaining": field.trace("remaining"),
        },
    ).filter("outcome IS NOT NULL")


def translate_with_model(
    spark: SparkSession, data_dir: str, model: TextService, max_chars: int | None = None
) -> DataFrame:
    """Translate the pending texts with the caller's translation model or service.

    Each distinct text is sent once, split into chunks if ``max_chars`` is set.
    """
    if max_chars:
        translator = ChunkedTranslator(model, max_chars)
    else:
        translator = DistinctTextService(lambda texts: model(texts, {"answer": "text"}))
    pending = _get_pending_texts(InputTables(spark, data_dir).read(DETAILS))
    return translator(pending, {"answer": "source"}).selectExpr(
        "row_id",
        "field",
        *named(
            source_text="source",
            text_pt="coalesce(answer, source)",
            translated_by="if(answer != source, 'model', 'none')",
        ),
    )


def split_overviews(listing: DataFrame) -> DataFrame:
    """Return each overview as ``text`` with its stored ``label`` and train/test ``split``.

    Titles are held out by id so that duplicates cannot leak between the train and test sets.
    """
    split = f"""CASE WHEN NOT {has_letter('text')} THEN 'none' WHEN label IS NULL THEN 'unlabelled'
        WHEN {is_holdout('id')} THEN 'test' ELSE 'train' END"""
    exprs = named(text="overview", label=empty_to_null("overview_detected_language"))
    return listing.selectExpr("row_id", "id", *exprs).withColumns(
        to_column_map(split=split)
    )


def train_language_detector(listing: DataFrame) -> TextClassifier:
    """Train a drop-in replacement for the lexicon's language detector on labelled overviews."""
    return TextClassifier(split_overviews(listing).filter("split = 'train'"))


def learn_language_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a detector on 80% of the labelled overviews and predict every overview's language."""
    listing = InputTables(spark, data_dir).read(LISTING)
    predictions = train_language_detector(listing)(
        split_overviews(listing), {"predicted": "text"}
    )
    return predictions.selectExpr("row_id", "split", "label", "predicted")
