"""Text services, such as language detectors and translators, and wrappers for composing them."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import from_arrow_type

from marquee.functions.sql import columns, to_column_map, literal, record
from marquee.operators.budget import apply_budget
from marquee.operators.lookups import join_stored_table
from marquee.operators.merging import null_safe_join
from marquee.session import shuffle_partitions
from marquee.sources.scratch import materialize

# Maximum number of characters sent to a paid fallback service per run.
FALLBACK_BUDGET = 6000
TEXTS_PER_CALL = 32

# Chunk boundaries in order of preference: end of text, end of sentence, end of word, anywhere.
_CHUNK_BOUNDARY_PATTERNS = (r"\z", r"(?<=[.!?])(?=\s)", r"(?=\s)", "")

_RESPONSE_TYPE = pa.struct([("answer", pa.string()), ("error", pa.string())])

Model = Callable[[Sequence[str]], Iterable[str | None]]


class TextService(Protocol):
    """Maps each text to a string response, such as a language code, translation or completion."""

    def __call__(self, rows: DataFrame, texts: Mapping[str, str]) -> DataFrame:
        """Add a response per ``column: SQL expression`` entry; null on null input or failure."""


class BatchTextService:
    """A service backed by a model that processes a batch of texts per call.

    ``load_model`` returns the inference function. It runs lazily in each task that has input, so
    weights are loaded on the executors. No shuffle is needed. Null and empty texts are skipped, and
    texts are deduplicated within each Arrow batch. If a call fails, its texts are retried
    individually so that one bad input does not fail the rest. Each task makes up to
    ``calls_at_once`` concurrent calls, which is useful for remote services.
    """

    def __init__(
        self,
        load_model: Callable[[], Model],
        texts_per_call: int = TEXTS_PER_CALL,
        calls_at_once: int = 1,
    ):
        model_cache: list[Model] = []

        def predict_batch(batch: pa.Array) -> pa.Array:
            texts, responses = batch.to_pylist(), {}
            # Sort by length to minimise padding, as models pad to the longest text in a call.
            distinct_texts = sorted(filter(None, set(texts)), key=len)
            if distinct_texts and not model_cache:
                model_cache.append(load_model())
            with ThreadPoolExecutor(calls_at_once) as pool:
                for results in pool.map(
                    partial(_call_model, *model_cache),
                    batched(distinct_texts, texts_per_call),
                ):
                    responses |= results
            return pa.array(
                [responses.get(text, (None, None)) for text in texts], _RESPONSE_TYPE
            )

        # Mark the UDF nondeterministic so that Spark does not duplicate potentially billable calls.
        self._reply = arrow_udf(
            predict_batch, from_arrow_type(_RESPONSE_TYPE)
        ).asNondeterministic()

    def __call__(self, rows: DataFrame, texts: Mapping[str, str]) -> DataFrame:
        return self.with_errors(rows, texts).drop(*(f"{name}_error" for name in texts))

    def with_errors(self, rows: DataFrame, texts: Mapping[str, str]) -> DataFrame:
        """Add each response column, plus ``<column>_error`` with any exception the call raised."""
        responses_df = rows.withColumns(
            {name: self._reply(expr(texts[name])) for name in texts}
        )
        error_cols = {f"{name}_error": col(name)["error"] for name in texts}
        return responses_df.withColumns(
            {name: col(name)["answer"] for name in texts} | error_cols
        )


def _call_model(
    model: Model, texts: Sequence[str]
) -> dict[str, tuple[str | None, str | None]]:
    try:
        return {
            text: (response, None)
            for text, response in zip(texts, model(texts), strict=True)
        }
    except Exception as error:
        if len(texts) == 1:
            return {texts[0]: (None, f"{type(error).__name__}: {error}")}
    return {text: _call_model(model, [text])[text] for text in texts}


class SingleTextService(BatchTextService):
    """A service backed by a Python function that takes one text per call, such as an API client."""

    def __init__(self, func: Callable[[str], str | None], calls_at_once: int = 1):
        super().__init__(lambda: partial(map, func), 1, calls_at_once)


def _call_with_error_columns(
    service: TextService, rows: DataFrame, texts: Mapping[str, str]
) -> DataFrame:
    if isinstance(service, BatchTextService):
        return service.with_errors(rows, texts)
    null_error_exprs = {f"{name}_error": "string(NULL)" for name in texts}
    return service(rows, texts).withColumns(to_column_map(**null_error_exprs))


class DistinctTextService:
    """A service that deduplicates texts before processing them with a Spark job.

    The job maps ``digest, text`` rows to ``digest, answer`` rows. Responses are joined back on the
    digest, with frequent and null texts kept distributed across tasks to avoid skew.
    """

    def __init__(self, job: Callable[[DataFrame], DataFrame]):
        self._job = job

    def __call__(self, rows: DataFrame, texts: Mapping[str, str]) -> DataFrame:
        rows = materialize(
            rows.selectExpr("*", "monotonically_increasing_id() AS _asker")
        )
        texts_df = rows.selectExpr(
            f"explode(array({', '.join(texts.values())})) AS text"
        )
        distinct_df = (
            texts_df.where("text != ''")
            .distinct()
            .withColumns(to_column_map(digest=_digest("text")))
        )
        # Pin the partition count, as processing costs far more than the input size suggests.
        partitioned_df = distinct_df.repartition(
            shuffle_partitions(rows.sparkSession), "digest"
        )
        responses_df = materialize(
            self._job(partitioned_df).selectExpr("digest AS _digest", "answer")
        )
        for name, text_expr in texts.items():
            rows = rows.withColumns(to_column_map(_digest=_digest(text_expr)))
            lookup_df = responses_df.withColumnRenamed("answer", name)
            rows = join_stored_table(rows, lookup_df, ["_digest"], ["_asker"])
        return rows.drop("_digest", "_asker")


def _digest(text_expr: str) -> str:
    return f"unhex(sha2({text_expr}, 256))"


class ChunkedTranslator(DistinctTextService):
    """Translates texts of any length by splitting them into chunks of at most ``max_chars``.

    Long texts are split at sentence boundaries, falling back to word boundaries, and the translated
    chunks are concatenated in order. If any chunk fails, the whole translation is null.
    """

    def __init__(self, translator: TextService, max_chars: int):
        super().__init__(self._translate)
        self._translator = translator
        length_pattern = f".{{1,{max_chars}}}"
        chunk_pattern = "|".join(
            length_pattern + boundary for boundary in _CHUNK_BOUNDARY_PATTERNS
        )
        self._passage_and_gap = rf"(?s)({chunk_pattern})(\s*)"

    def _translate(self, texts: DataFrame) -> DataFrame:
        pattern = literal(self._passage_and_gap)
        group_exprs = ", ".join(
            f"regexp_extract_all(text, {pattern}, {group})" for group in (1, 2)
        )
        chunks_expr = f"zip_with({group_exprs}, (passage, gap) -> struct(passage, gap))"
        chunks_df = texts.selectExpr(
            "digest", f"posexplode({chunks_expr}) AS (place, part)"
        )
        collect_expr = (
            "collect_list(struct(place, concat(translation, part.gap) AS piece))"
        )
        concat_expr = f"array_join(sort_array({collect_expr}).piece, '')"
        translation_expr = f"if(count(translation) = count(*), {concat_expr}, NULL)"
        translated_df = self._translator(chunks_df, {"translation": "part.passage"})
        return translated_df.groupBy("digest").agg(*columns(answer=translation_expr))


class CharacterBudget:
    """Limits each ``run_keys`` group to ``max_chars`` characters, accumulated across calls.

    Texts are evaluated one column at a time, sorted by the ``order`` column, which must be unique
    within a run. A rejected text consumes no budget, so a later, shorter one may still be admitted.
    """

    def __init__(self, max_chars: int, run_keys: Sequence[str], order: str):
        self._max_chars = max_chars
        self._runs = list(run_keys)
        self._order = order
        self._spent: DataFrame | None = None
        self._columns_offered = 0

    def decide(self, rows: DataFrame, texts: Mapping[str, str]) -> DataFrame:
        """Add (admitted, remaining) per ``column: SQL expression``; null for null or empty text."""
        rows = materialize(rows)
        keys = [*self._runs, self._order]
        column_indices = {
            name: index for index, name in enumerate(texts, self._columns_offered)
        }
        request_exprs = (
            record(
                turn=record(place=str(index), row=self._order),
                cost=f"length({texts[name]})",
            )
            for name, index in column_indices.items()
        )
        requests_df = rows.selectExpr(
            *keys, f"inline(array({', '.join(request_exprs)}))"
        ).where("cost > 0")
        if self._spent is not None:
            requests_df = requests_df.unionByName(self._spent)
        decisions_df = materialize(
            apply_budget(requests_df, self._runs, self._max_chars)
        )
        self._spent = decisions_df.where("admitted").select(requests_df.columns)
        self._columns_offered += len(texts)

        decision_exprs = {
            name: f"max(struct(admitted, remaining)) FILTER (WHERE turn.place = {index})"
            for name, index in column_indices.items()
        }
        pivoted_df = decisions_df.groupBy(*keys).agg(*columns(**decision_exprs))
        return null_safe_join(rows, pivoted_df, keys, "left")


class FallbackService:
    """Retries failed texts with a fallback service, subject to an optional budget.

    A null response counts as a failure. With ``echo_fails``, used for translators, so does a
    response identical to the input.
    """

    TRACES = ("service", "error", "remaining")

    def __init__(
        self,
        primary: TextService,
        fallback: TextService | None,
        echo_fails: bool,
        budget: CharacterBudget | None = None,
    ):
        self._primary = primary
        self._fallback = fallback or _add_null_responses
        self._echo_fails = echo_fails
        self._budget = budget if fallback else None

    def __call__(self, rows: DataFrame, texts: Mapping[str, str]) -> DataFrame:
        trace_cols = (f"{name}_{suffix}" for name in texts for suffix in self.TRACES)
        return self.traced(rows, texts).drop(*trace_cols)

    def traced(self, rows: DataFrame, texts: Mapping[str, str]) -> DataFrame:
        """Add each response column, plus ``<column>_service``, ``_error`` and ``_remaining``.

        These hold the service used, any exception raised and the remaining budget. The service is
        'primary' or 'fallback' on success, and 'over_budget' or 'none' otherwise.
        """

        def valid_response_expr(name: str, attempt: str) -> str:
            response_col = f"{name}_{attempt}"
            return (
                f"nullif({response_col}, {texts[name]})"
                if self._echo_fails
                else response_col
            )

        rows = _call_with_error_columns(
            self._primary, rows, {f"{name}_first": texts[name] for name in texts}
        )
        failed_texts = {
            name: f"nvl2({valid_response_expr(name, 'first')}, NULL, {texts[name]})"
            for name in texts
        }
        if self._budget:
            rows = self._budget.decide(
                rows, {f"{name}_offer": failed_texts[name] for name in texts}
            )
        else:
            unlimited = record(admitted="true", remaining="int(NULL)")
            rows = rows.withColumns(
                to_column_map(**{f"{name}_offer": unlimited for name in texts})
            )
        retry_texts = {
            name: f"if({name}_offer.admitted, {failed_texts[name]}, NULL)"
            for name in texts
        }
        rows = _call_with_error_columns(
            self._fallback,
            rows,
            {f"{name}_second": retry_texts[name] for name in texts},
        )

        output_exprs = {}
        for name in texts:
            primary_expr = valid_response_expr(name, "first")
            fallback_expr = valid_response_expr(name, "second")
            output_exprs |= {
                name: f"coalesce({primary_expr}, {fallback_expr})",
                f"{name}_service": f"""CASE WHEN {primary_expr} IS NOT NULL THEN 'primary'
                    WHEN {fallback_expr} IS NOT NULL THEN 'fallback'
                    WHEN NOT {name}_offer.admitted THEN 'over_budget' ELSE 'none' END""",
                f"{name}_error": f"coalesce({name}_second_error, {name}_first_error)",
                f"{name}_remaining": f"{name}_offer.remaining",
            }
        temp_suffixes = ("first", "first_error", "offer", "second", "second_error")
        temp_cols = (f"{name}_{suffix}" for name in texts for suffix in temp_suffixes)
        return rows.withColumns(to_column_map(**output_exprs)).drop(*temp_cols)


def _add_null_responses(rows: DataFrame, texts: Mapping[str, str]) -> DataFrame:
    return rows.withColumns(to_column_map(**dict.fromkeys(texts, "string(NULL)")))


def detector_with_fallback(
    primary: TextService,
    fallback: TextService | None,
    budget: CharacterBudget | None = None,
) -> TextService:
    """Return a detector that retries failed detections with the fallback, if provided."""
    return (
        FallbackService(primary, fallback, echo_fails=False, budget=budget)
        if fallback
        else primary
    )


def translator_with_fallback(
    primary: TextService,
    fallback: TextService | None,
    budget: CharacterBudget | None = None,
) -> FallbackService:
    """Return a translator that retries failed translations with the fallback, if provided."""
    return FallbackService(primary, fallback, echo_fails=True, budget=budget)
