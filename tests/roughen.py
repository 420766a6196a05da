"""Create a copy of an input directory with synthetic data corruption for testing.

Injects nulls, blank or padded strings, missing JSON fields, null list elements and duplicate rows.
Also skews the data so that one title and one client account for about a third of their tables.
"""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INPUT_TABLES

_NON_NULLABLE_COLUMNS = {
    "listing_pages": {"page_id", "feed", "media_type", "page", "fetched_at", "status"},
    "detail_responses": {"response_id", "media_type", "id", "fetched_at", "status"},
    "offer_responses": {"response_id", "media_type", "id", "fetched_at", "status"},
    "discover_titles": {"row_id", "media_type", "year"},
    "title_details": {"row_id", "id", "media_type", "year"},
    "watch_offers": {"id", "media_type", "year"},
    "now_playing": set(),
    "app_requests": {"request_id", "client_ip", "ts", "kind"},
    "provider_refs": {"provider_id", "media_type", "provider_name"},
    "reference_names": {"row_id", "kind", "code"},
    "lexicon": {"word", "lang"},
    "job_files": {"path", "body"},
}
_UNIQUE_ROW_TABLES = {
    "discover_titles",
    "title_details",
    "reference_names",
    "lexicon",
    "job_files",
}
_NULLIFY_ONLY_COLUMNS = {"year", "primary_pt", "fallback_pt"}
_PADDING = " \t\n\N{NO-BREAK SPACE}\N{EM SPACE}"
_CORRUPTION_RATE = 0.04


def corrupt_inputs(source_dir: str, target_dir: Path) -> str:
    rng = random.Random(7)
    for spec in INPUT_TABLES:
        table = pq.read_table(f"{source_dir}/{spec.name}.parquet")
        distinct_rows = {repr(row): row for row in table.to_pylist()}.values()
        rows = [
            _corrupt_row(row, _NON_NULLABLE_COLUMNS[spec.name], rng)
            for row in distinct_rows
        ]
        hot_key = {
            name: rows[0][name] for name in ("id", "client_ip") if name in rows[0]
        }
        rows = [row | hot_key if rng.random() < 1 / 3 else row for row in rows]
        if spec.name not in _UNIQUE_ROW_TABLES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        table_dir = target_dir / f"{spec.name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(2):
            pq.write_table(
                pa.Table.from_pylist(rows[part::2], table.schema),
                table_dir / f"{part}.parquet",
            )
    return str(target_dir)


def _corrupt_row(row: dict, non_nullable_columns: set[str], rng: random.Random) -> dict:
    def corrupt_field(name: str, value: object) -> object:
        if name in non_nullable_columns:
            return value
        if name in _NULLIFY_ONLY_COLUMNS:
            return None if rng.random() < _CORRUPTION_RATE else value
        return (
            _corrupt_body(value, rng) if name == "body" else _corrupt_value(value, rng)
        )

    return {name: corrupt_field(name, value) for name, value in row.items()}


def _corrupt_body(body: str | None, rng: random.Random) -> str | None:
    try:
        text = json.dumps(
            _corrupt_value(json.loads(body or ""), rng), ensure_ascii=rng.random() < 0.5
        )
    except ValueError:
        return body
    if rng.random() < _CORRUPTION_RATE:
        return rng.choice(
            [f"{text} junk", f"{text}{text}", f"[{text}]", text[:-1], _PADDING]
        )
    return text


def _corrupt_value(value: object, rng: random.Random) -> object:
    if rng.random() < _CORRUPTION_RATE:
        return None
    if isinstance(value, dict):
        retained_keys = (name for name in value if rng.random() > _CORRUPTION_RATE)
        return {name: _corrupt_value(value[name], rng) for name in retained_keys}
    if isinstance(value, list):
        return (
            []
            if rng.random() < _CORRUPTION_RATE
            else [_corrupt_value(item, rng) for item in value]
        )
    if isinstance(value, str) and rng.random() < 2 * _CORRUPTION_RATE:
        return rng.choice(
            ["", "  ", f" {value} ", f"{_PADDING}{value}{_PADDING}", value.upper()]
        )
    return value
