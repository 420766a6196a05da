"""Jobs that reload the genre, language, country and provider reference tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from marquee.functions.sql import named
from marquee.language.resolution import (
    TextField,
    resolve_translations,
    reuse_translations,
)
from marquee.operators.execution import map_concurrently
from marquee.plans.quality.checks import WHOLE_TABLE, check_tables
from marquee.plans.run import Run
from marquee.sources.responses import parse_body_sql
from marquee.sources.schemas import COUNTRIES, GENRES, LANGUAGES, PROVIDERS, TableSpec

_NAME_FIELD = TextField("name", "english_name")


def _read_json_array(run: Run, path: str, element_schema: str) -> DataFrame:
    """Read a job file's JSON array as one row per element, with the array index as ``row_id``."""
    explode_expr = f"posexplode({parse_body_sql(f'ARRAY<STRUCT<{element_schema}>>')}) AS (row_id, element)"
    return (
        run.inputs.job_file(path)
        .selectExpr(explode_expr)
        .selectExpr("row_id", "element.*")
    )


def _read_genres(run: Run, media_type: str) -> DataFrame:
    genres = _read_json_array(run, f"genres/{media_type}.json", "id INT, name STRING")
    return genres.selectExpr("id", "string(id) AS code", "name")


def _read_and_translate_names(
    run: Run, table: TableSpec, path: str, code_col: str, native_name_col: str
) -> DataFrame:
    """Read and translate names to Portuguese, reusing stored translations of unchanged text."""
    names = _read_json_array(
        run, path, f"{code_col} STRING, english_name STRING, {native_name_col} STRING"
    )
    names = names.selectExpr(
        "row_id", "english_name", *named(code=code_col, name=native_name_col)
    )
    prefilled_names = reuse_translations(
        names, run.warehouse.read(table), ["code"], [_NAME_FIELD]
    )
    return resolve_translations(
        prefilled_names, [_NAME_FIELD], *run.services([], "row_id")
    )


_REFERENCE_READERS: dict[TableSpec, Callable[[Run], DataFrame]] = {
    GENRES["movie"]: lambda run: _read_genres(run, "movie"),
    GENRES["tv"]: lambda run: _read_genres(run, "tv"),
    LANGUAGES: lambda run: _read_and_translate_names(
        run, LANGUAGES, "configuration/languages.json", "iso_639_1", "name"
    ),
    COUNTRIES: lambda run: _read_and_translate_names(
        run, COUNTRIES, "configuration/countries.json", "iso_3166_1", "native_name"
    ),
    PROVIDERS["movie"]: lambda run: run.inputs.read(PROVIDERS["movie"]),
    PROVIDERS["tv"]: lambda run: run.inputs.read(PROVIDERS["tv"]),
}
REFERENCE_TABLES = tuple(_REFERENCE_READERS)


def load_references(
    run: Run, tables: Sequence[TableSpec] = REFERENCE_TABLES
) -> list[TableSpec]:
    """Overwrite reference tables from their source data and return the tables written.

    A table is left unchanged if its source is missing or empty.
    """

    def load_table(table: TableSpec) -> bool:
        return run.warehouse.table(table).overwrite(_REFERENCE_READERS[table](run))

    load_results = map_concurrently(run.spark, load_table, tables)
    return [table for table, was_loaded in zip(tables, load_results) if was_loaded]


def ingest_references(
    run: Run, tables: Sequence[TableSpec] = REFERENCE_TABLES
) -> list[TableSpec]:
    """Reload reference tables and run data quality checks on those written."""
    written_tables = load_references(run, tables)
    check_tables(run, dict.fromkeys(written_tables, WHOLE_TABLE))
    return written_tables
