"""Test helpers for building small inputs and comparing results regardless of row order."""

import io
import json
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.plans.run import Run
from marquee.sources import schemas
from marquee.sources.inputs import InputTables
from marquee.sources.schemas import TableSpec
from marquee.sources.warehouse import Warehouse

INPUT_TABLES = (
    schemas.LISTING_PAGES,
    schemas.DETAIL_RESPONSES,
    schemas.OFFER_RESPONSES,
    schemas.LISTING,
    schemas.DETAILS,
    schemas.OFFERS,
    schemas.NOW_PLAYING,
    schemas.APP_REQUESTS,
    schemas.PROVIDER_REFS,
    schemas.REFERENCE_NAMES,
    schemas.LEXICON,
    schemas.JOB_FILES,
)
NOON = datetime(2026, 3, 14, 12)

LEXICON_ROWS = [
    {"word": "the", "lang": "en", "primary_pt": "o", "fallback_pt": "o"},
    {"word": "cat", "lang": "en", "primary_pt": "gato", "fallback_pt": "felino"},
    {"word": "dog", "lang": "en", "fallback_pt": "cão"},
    {"word": "zebra", "lang": "en"},
    {"word": "hund", "lang": "de"},
    *({"word": word, "lang": "pt"} for word in ("o", "gato", "felino", "cão")),
]


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    rows = list(rows)
    assert {name for row in rows for name in row} <= set(spec.columns)
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(spec.ddl)))


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling omitted columns with nulls."""
    return spark.createDataFrame(
        make_arrow_table(spec, rows), StructType.fromDDL(spec.ddl)
    )


class Scenario:
    """An input directory for a test to populate, and a warehouse that persists across its runs."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.folder = str(root / "inputs")
        self.warehouse_path = root / "warehouse"
        self._numbers = count(1)
        for spec in INPUT_TABLES:
            self.add(spec, LEXICON_ROWS if spec is schemas.LEXICON else [])

    def add(self, spec: TableSpec, rows: Iterable[Mapping] | pa.Table) -> None:
        """Append rows to an input table as a new Parquet file."""
        table_dir = Path(self.folder, f"{spec.name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        table = rows if isinstance(rows, pa.Table) else make_arrow_table(spec, rows)
        pq.write_table(table, table_dir / f"part-{next(self._numbers):05d}.parquet")

    def store(self, spec: TableSpec, *rows: Mapping) -> None:
        """Seed a table with rows (2025 movies by default), auto-incrementing any row_id column."""
        has_row_id = "row_id" in spec.columns
        defaults = {"media_type": "movie", "year": "2025"}
        id_fields = (
            {"row_id": next(self._numbers)} if has_row_id else {} for _ in rows
        )
        self.add(
            spec,
            [defaults | id_field | dict(row) for id_field, row in zip(id_fields, rows)],
        )

    def respond(
        self, spec: TableSpec, body: dict | str | None, minute: int = 0, **fields
    ) -> None:
        """Add one API response, defaulting to a movie with HTTP status 200."""
        text = json.dumps(body, ensure_ascii=False) if isinstance(body, dict) else body
        response = {
            spec.columns[0]: next(self._numbers),
            "media_type": "movie",
            "status": 200,
            "fetched_at": NOON + timedelta(minutes=minute),
            "body": text,
        }
        self.add(spec, [response | fields])

    def list_page(
        self, *ids: int | None, year: str = "2025", page: int = 1, **fields
    ) -> None:
        """Add one listing page with a minimal record for each id."""
        body = {"results": [{"id": id, "title": f"Film {id}"} for id in ids]}
        self.respond(
            schemas.LISTING_PAGES, body, feed="discover", year=year, page=page, **fields
        )

    def offer(self, id: int, *provider_ids: int, **fields) -> None:
        """Add one offer response listing the given streaming providers for a title."""
        providers = [
            {"provider_id": pid, "provider_name": f"P{pid}"} for pid in provider_ids
        ]
        body = {"results": {"BR": {"flatrate": providers}}}
        self.respond(schemas.OFFER_RESPONSES, body, id=id, **fields)

    def job_file(self, path: str, content: object) -> None:
        self.add(
            schemas.JOB_FILES, [{"path": path, "body": json.dumps(content, indent=1)}]
        )

    def run(self, **options) -> Run:
        """Create a new Run dated 2026-03-15, simulating a process restart."""
        inputs = InputTables(self.spark, self.folder)
        warehouse = Warehouse(self.spark, str(self.warehouse_path), inputs)
        return Run(
            inputs,
            warehouse,
            started_at=datetime(2026, 3, 15, 11, tzinfo=UTC),
            **options,
        )


def list_data_files(directory: Path) -> set[str]:
    """List data files recursively. Spark uses unique file names, so a rewrite changes this set."""
    return {str(path.relative_to(directory)) for path in directory.rglob("part-*")}


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *expressions: str) -> list:
    """Collect the selected columns as sorted tuples, or as bare values for a single expression."""
    selected_df = df.selectExpr(*expressions) if expressions else df
    rows = [tuple(record.values()) for record in records(selected_df)]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(expressions) == 1 else rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including each scan's filters and columns."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def database(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the input directory."""
    connection = duckdb.connect()
    for spec in INPUT_TABLES:
        path = Path(input_dir, f"{spec.name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {spec.name} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def fetch_rows(connection: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    relation = connection.sql(sql)
    columns = relation.columns
    return [dict(zip(columns, row)) for row in relation.fetchall()]


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that the rows match, including duplicates, ignoring row and column order."""

    def count_occurrences(rows: Iterable[Mapping]) -> Counter:
        return Counter(
            json.dumps(row, sort_keys=True, default=str, ensure_ascii=False)
            for row in rows
        )

    actual_counts = count_occurrences(actual)
    expected_counts = count_occurrences(expected)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows, such as {sorted(unexpected)[:2]}\n"
        f"{missing.total()} missing rows, such as {sorted(missing)[:2]}"
    )
