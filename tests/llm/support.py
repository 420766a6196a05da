"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.scratch import create_literal_df
from tests.support import get_physical_plan, records

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
# Names that collide with the operators' internal columns and variables.
CONFLICTING_COLUMNS = (
    "result_0",
    "key_0",
    "words",
    "lines",
    "count",
    "size",
    "n",
    "a.b",
    "N_WORDS",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_literal_df(spark, enumerate(texts), DOCUMENT_SCHEMA).coalesce(3)


def make_edge_case_documents(spark: SparkSession, text: str) -> DataFrame:
    """Create documents with a null ID, duplicates, null and empty text, and conflicting columns."""
    rows = [(None, text), (1, text), (1, text), (2, text), (3, None), (4, "")]
    extra_columns = (f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        create_literal_df(spark, rows, DOCUMENT_SCHEMA)
        .coalesce(2)
        .selectExpr("*", *extra_columns)
    )


def preserves_conflicting_columns(result_df: DataFrame) -> bool:
    """Check that conflicting columns are unchanged, unless replaced by a same-named output."""
    columns = [
        name
        for name in CONFLICTING_COLUMNS
        if name != "N_WORDS" or "n_words" not in result_df.columns
    ]
    return all(row[name] == "mine" for row in records(result_df) for name in columns)


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate a reproducible sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeilnorstué", k=rng.randint(3, 11)))
        for _ in range(n_words)
    ]


def replace_words(words: list[str], *indices: int) -> list[str]:
    """Return a copy of ``words`` with a placeholder word at each of the given indices."""
    return [
        f"changed{index}" if index in indices else word
        for index, word in enumerate(words)
    ]


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in records(df)}


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Arrow|Pandas", get_physical_plan(df)))
