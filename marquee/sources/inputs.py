"""Read-only access to a run's input directory."""

import json
from functools import cached_property
from typing import Any, Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marquee.functions.providers import canonical_name, regional_priority
from marquee.functions.sql import to_column_map, literal
from marquee.sources import schemas
from marquee.sources.schemas import TableSpec
from marquee.sources.tables import conform_to_schema, create_empty_df

_NAME_LOOKUP_TABLES = (*schemas.GENRES.values(), schemas.LANGUAGES, schemas.COUNTRIES)
_MEDIA_TYPE_BY_PROVIDER_SPEC = {
    spec: media for media, spec in schemas.PROVIDERS.items()
}

# Maintained tables whose state from previous runs is stored in the input directory.
STORED_TABLES = (
    schemas.LISTING,
    schemas.DETAILS,
    schemas.OFFERS,
    schemas.NOW_PLAYING,
    *_NAME_LOOKUP_TABLES,
    *_MEDIA_TYPE_BY_PROVIDER_SPEC,
)


class TableSource(Protocol):
    """Interface for reading tables from an input directory or a warehouse."""

    spark: SparkSession

    def read(self, spec: TableSpec) -> DataFrame: ...


class InputTables:
    """Reader for input tables, each stored as a ``<table>.parquet`` file or directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema.

        Name lookup and provider tables are filtered from two shared reference files.
        """
        if spec in _NAME_LOOKUP_TABLES:
            return conform_to_schema(
                self._names.filter(f"kind = {literal(spec.name)}"), spec
            )
        if spec in _MEDIA_TYPE_BY_PROVIDER_SPEC:
            media_type = literal(_MEDIA_TYPE_BY_PROVIDER_SPEC[spec])
            return conform_to_schema(
                self._providers.filter(f"media_type = {media_type}"), spec
            )
        return self.spark.read.schema(spec.ddl).parquet(
            f"{self.folder}/{spec.name}.parquet"
        )

    def stored(self, spec: TableSpec) -> DataFrame:
        """Read a table stored by previous runs, or return an empty DataFrame if it is missing."""
        try:
            return self.read(spec)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return create_empty_df(self.spark, spec)

    def stream(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        reader = self.spark.readStream.schema(spec.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a single-file path but accepts a glob that matches one.
        return reader.parquet(f"{self.folder}/{{{spec.name}.parquet}}")

    def job_file(self, path: str) -> DataFrame:
        """Return the row for a small job file, or an empty DataFrame if it is missing."""
        return self.stored(schemas.JOB_FILES).filter(f"path = {literal(path)}")

    def setting(self, path: str) -> Any:
        """Return the parsed contents of a small JSON file, or None if it is missing."""
        row = self.job_file(path).first()
        return json.loads(row.body) if row else None

    @cached_property
    def _names(self) -> DataFrame:
        return self.read(schemas.REFERENCE_NAMES).selectExpr(
            "*", "try_cast(code AS INT) AS id"
        )

    @cached_property
    def _providers(self) -> DataFrame:
        overrides = self.setting("providers/overrides.json") or {}
        return self.read(schemas.PROVIDER_REFS).withColumns(
            to_column_map(
                display_priority_br=regional_priority("display_priorities"),
                canonical_name=canonical_name("provider_name", overrides),
            )
        )
