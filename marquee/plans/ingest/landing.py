"""Raw layer that stores each listing page's results as a JSON file for replay and auditing."""

import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from marquee.functions.sql import columns, literal
from marquee.operators.ranking import first_per_key
from marquee.plans.ingest.pages import IS_LISTING_PAGE, PAGE_KEY
from marquee.sources.files import HadoopFileSystem
from marquee.sources.responses import IS_VALID_RESPONSE, parse_body_sql
from marquee.sources.schemas import PARTITION, declare_table
from marquee.sources.scratch import materialize
from marquee.sources.tables import create_empty_df
from marquee.sources.warehouse import Warehouse

RAW_PAGES = declare_table("raw/discover", "media_type, year, page INT, body", PARTITION)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def land_pages(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Save each page's latest valid response and return a summary per media type and year.

    A page with no valid response counts as failed without blocking other pages. A year fails if
    none of its pages are saved. Tasks write ``media_type=<type>/year=<year>/page_<n>.json``
    directly because Spark's writer cannot set file names. The path depends only on the page, so
    reruns and task retries overwrite the existing file.
    """
    results_expr = f"coalesce({parse_body_sql('results STRING')}.results, '[]')"
    responses = pages.filter(IS_LISTING_PAGE).selectExpr(
        *PAGE_KEY,
        "fetched_at",
        "page_id",
        f"if({IS_VALID_RESPONSE}, {results_expr}, NULL) AS results",
    )
    latest_responses = first_per_key(
        responses, PAGE_KEY, "results IS NULL, fetched_at DESC, page_id DESC"
    )
    write_results = latest_responses.selectExpr(
        *PAGE_KEY, "results", "json_array_length(results) AS records"
    ).mapInArrow(
        partial(_save_pages, f"{warehouse.root}/{RAW_PAGES.name}"),
        "media_type STRING, year STRING, records INT",
    )
    aggregations = columns(
        saved_pages="count(records)",
        failed_pages="count_if(records IS NULL)",
        records="coalesce(sum(records), 0)",
        outcome="if(count(records) > 0, 'landed', 'failed')",
    )
    return materialize(write_results.groupBy(*PARTITION).agg(*aggregations))


def _save_pages(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scheme, authority, path, *_ = urlsplit(root_uri)
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    fs, root = FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")
    created_dirs = set()
    for batch in batches:
        for page in batch.drop_null().to_pylist():
            partition_dir = "/".join(
                [root, *(f"{name}={quote(page[name], '')}" for name in PARTITION)]
            )
            if partition_dir not in created_dirs:
                fs.create_dir(partition_dir)
                created_dirs.add(partition_dir)
            temp_path = f"{partition_dir}/_{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(page["results"].encode())
            fs.move(temp_path, f"{partition_dir}/page_{page['page']:04d}.json")
        yield batch.select([*PARTITION, "records"])


def landed_pages(warehouse: Warehouse) -> DataFrame:
    """Read the landed files as one body per page, the format expected by the listing load."""
    spark = warehouse.spark
    raw_dir = f"{warehouse.root}/{RAW_PAGES.name}"
    if not HadoopFileSystem(spark, raw_dir).exists(raw_dir):
        return create_empty_df(spark, RAW_PAGES)
    reader = spark.read.schema("value STRING, media_type STRING, year STRING")
    page_number_pattern = literal(r"page_(-?\d+)\.json")
    return reader.text(
        raw_dir, wholetext=True, pathGlobFilter="page_*.json"
    ).selectExpr(
        *PARTITION,
        f"int(regexp_extract(_metadata.file_name, {page_number_pattern})) AS page",
        """concat('{"results":', value, '}') AS body""",
    )
