"""Command-line interface with one subcommand per job, all sharing a single warehouse."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from marquee.plans.backfill import changes, history, maintenance
from marquee.plans.catalog.unify import publish_catalog
from marquee.plans.enrichment import cycles, merge
from marquee.plans.enrichment.repair import repair_tables
from marquee.plans.ingest import landing, listing
from marquee.plans.quality.checks import check_table
from marquee.plans.refresh import schedule
from marquee.plans.run import FIRST_YEAR, Run
from marquee.plans.search.answers import run_wish_searches
from marquee.plans.search.conditions import InvalidFilter
from marquee.plans.search.pools import MAX_RESULTS
from marquee.plans.search.recommend import DEFAULT_SEED, recommend, run_recommendations
from marquee.plans.search.wishes import train_filter_writer
from marquee.session import build_session
from marquee.sources import schemas
from marquee.sources.inputs import InputTables
from marquee.sources.partitions import media_year_predicate
from marquee.sources.scratch import scratch_scope, create_literal_df
from marquee.sources.warehouse import Warehouse
from marquee.streaming import catalog, counters, requests, responses

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_BACKFILLS = {
    "listing": history.backfill_listing,
    "details": history.backfill_details,
    "translations": maintenance.retry_translations,
    "rename": maintenance.rename_columns,
    "quality": maintenance.recheck_quality,
}
_STREAMS = {
    "listing": (responses.follow_listing, schemas.LISTING_PAGES),
    "details": (responses.follow_details, schemas.DETAIL_RESPONSES),
    "offers": (responses.follow_offers, schemas.OFFER_RESPONSES),
    "catalog": (
        catalog.follow_catalog,
        schemas.DETAIL_RESPONSES,
        schemas.OFFER_RESPONSES,
    ),
    "weekly-changes": (counters.follow_weekly_changes, schemas.LISTING_PAGES),
    "offer-metrics": (counters.follow_offer_metrics, schemas.OFFERS),
    "rate-limits": (requests.follow_rate_limits, schemas.APP_REQUESTS),
}
_VERSIONED_TABLES = (
    responses.STREAMED_DETAILS,
    responses.STREAMED_OFFERS,
    requests.DECISIONS,
    requests.DAILY_TOTALS,
    requests.CLIENT_TOTALS,
)


def year_range(text: str) -> range:
    """Parse a string like ``2020`` or ``2016-2026`` into an inclusive range of years."""
    start, _, end = text.partition("-")
    years = range(int(start), int(end or start) + 1)
    if not years:
        raise ValueError(text)
    return years


_OPTIONS = {
    "--years": {"type": year_range, "help": "a year, or a range like 2016-2026"},
    "--media-types": {
        "nargs": "+",
        "choices": schemas.MEDIA_TYPES,
        "default": schemas.MEDIA_TYPES,
    },
    "--force": {
        "action": "store_true",
        "help": "refresh details however fresh they are",
    },
    "--mode": {"choices": schedule.MODES, "default": "current_year"},
    "--end-year": {
        "type": int,
        "help": "the year to repair; by default that of the run",
    },
    "--landed": {
        "action": "store_true",
        "help": "read the landed files instead of the responses",
    },
    "--units-per-step": {
        "type": int,
        "help": "save the checkpoint after this many units",
    },
    "--limit": {"type": int, "default": MAX_RESULTS},
    "--seed": {"type": int, "default": DEFAULT_SEED},
    "--live": {
        "action": "store_true",
        "help": "search the catalogue that the stream keeps",
    },
    "--files-per-batch": {"type": int},
    "table": {"help": "a name like details_tv or tb_catalog_details_tv_prod"},
    "filter": {"help": "an SQL condition on the catalogue's columns"},
    "wish": {"help": "what to watch, in Portuguese"},
    "what": {"choices": [*_BACKFILLS, "history", "changes"]},
    "stream": {"choices": list(_STREAMS)},
}


def _run_landing_command(run: Run, _: Arguments) -> bool:
    report_df = landing.land_pages(
        run.warehouse, run.inputs.read(schemas.LISTING_PAGES)
    )
    failed_units = report_df.filter("outcome = 'failed'").collect()
    for unit in failed_units:
        log.error("no page of %s %s could be saved", unit.media_type, unit.year)
    return not failed_units


def _run_listing_command(run: Run, given: Arguments) -> None:
    pages_df = landing.landed_pages(run.warehouse) if given.landed else None
    listing.ingest_listing(run, given.media_types, given.years, pages_df)


def _changes(run: Run, _: Arguments) -> None:
    listing.export_changed_titles(run)
    cycles.run_changes_cycle(run)


def _run_enrichment_command(run: Run, given: Arguments) -> None:
    cycles.run_enrichment_cycle(run, given.years, given.end_year, given.force)


def _run_backfill_command(run: Run, given: Arguments) -> bool:
    if given.what == "changes":
        return not changes.catch_up_changes(run).failures
    years = given.years or range(FIRST_YEAR, run.date.year + 1)
    if given.what in _BACKFILLS:
        return _BACKFILLS[given.what](run, years, given.units_per_step).succeeded
    stages = history.rebuild_history(run, years, given.units_per_step)
    return all(progress.succeeded for progress in stages.values())


def _run_search_command(run: Run, given: Arguments) -> bool:
    warehouse = run.warehouse
    catalog_df = (
        catalog.read_live_catalog(warehouse)
        if given.live
        else warehouse.read(schemas.CATALOG)
    )
    try:
        cards_df = recommend(
            catalog_df, given.filter, run.date, given.limit, given.seed
        )
    except InvalidFilter as error:
        log.error("%s", error)
        return False
    _print_cards(cards_df)
    return True


def _run_wish_command(run: Run, given: Arguments) -> None:
    request_df = create_literal_df(
        run.spark, [(0, given.wish)], "request_id BIGINT, wish STRING"
    )
    filter_writer = train_filter_writer(run.inputs.read(schemas.APP_REQUESTS))
    catalog_df = run.warehouse.read(schemas.CATALOG)
    _print_cards(
        run_wish_searches(
            run, request_df, catalog_df, filter_writer, seed=given.seed
        ).cards.sort("position")
    )


def _print_cards(cards_df: DataFrame) -> None:
    for (card,) in cards_df.selectExpr("to_json(struct(*))").collect():
        print(card)


def _run_recommend_command(run: Run, given: Arguments) -> None:
    run_recommendations(run, run.warehouse.read(schemas.CATALOG), given.seed)


def _run_stream_command(run: Run, given: Arguments) -> None:
    stream_job, *tables = _STREAMS[given.stream]
    stream_job(
        run, *(run.inputs.stream(table, given.files_per_batch) for table in tables)
    )


def _run_compact_command(run: Run, _: Arguments) -> None:
    for table in _VERSIONED_TABLES:
        table.compact(run.warehouse)
    if run.warehouse.table(catalog.LIVE_CATALOG.spec).exists():
        catalog.rebuild_live_catalog(run.warehouse)


# Maps each command to (summary, options, job). A job signals failure by returning False.
_COMMANDS: dict[str, tuple[str, list[str], Callable[[Run, Arguments], object]]] = {
    "weekly": (
        "relist, enrich, repair, publish and check",
        ["--mode", "--years"],
        lambda run, given: schedule.run_weekly(run, given.mode, given.years),
    ),
    "monthly": (
        "reload the reference lists, then refresh the previous year",
        [],
        lambda run, _: schedule.run_monthly(run),
    ),
    "changes": ("refresh the titles edited last week", [], _changes),
    "rotation": (
        "force-refresh the next old year",
        [],
        lambda run, _: cycles.run_rotation(run),
    ),
    "land": ("save listing pages as raw JSON files", [], _run_landing_command),
    "listing": (
        "load the listing",
        ["--media-types", "--years", "--landed"],
        _run_listing_command,
    ),
    "cinemas": (
        "load the cinema snapshot",
        [],
        lambda run, _: listing.ingest_cinema_snapshot(run),
    ),
    "references": (
        "reload the six reference tables and publish",
        [],
        lambda run, _: maintenance.reload_references(run),
    ),
    "details": (
        "upsert the details that are due",
        ["--media-types", "--years", "--force"],
        lambda run, given: merge.enrich(
            run, given.media_types, given.years, given.force
        ),
    ),
    "offers": (
        "replace stale offers",
        ["--media-types", "--years"],
        lambda run, given: merge.refresh_offers(run, given.media_types, given.years),
    ),
    "enrichment": (
        "details, offers, checks and repair",
        ["--years", "--end-year", "--force"],
        _run_enrichment_command,
    ),
    "repair": (
        "remove repeats from listing, details and offers",
        ["--media-types", "--years"],
        lambda run, given: repair_tables(
            run.warehouse, media_year_predicate(given.media_types, given.years)
        ),
    ),
    "publish": (
        "rebuild the served catalogue",
        [],
        lambda run, _: publish_catalog(run.warehouse),
    ),
    "check": (
        "evaluate one table's quality rules",
        ["table", "--years"],
        lambda run, given: check_table(run, given.table, given.years),
    ),
    "backfill": (
        "work through past years",
        ["what", "--years", "--units-per-step"],
        _run_backfill_command,
    ),
    "search": (
        "print one filter's cards",
        ["filter", "--limit", "--seed", "--live"],
        _run_search_command,
    ),
    "wish": (
        "print the cards for a free-text wish",
        ["wish", "--seed"],
        _run_wish_command,
    ),
    "recommend": (
        "write the cards for all logged searches",
        ["--seed"],
        _run_recommend_command,
    ),
    "follow": (
        "catch a streaming job up",
        ["stream", "--files-per-batch"],
        _run_stream_command,
    ),
    "compact": (
        "drop the superseded rows of the streamed tables",
        [],
        _run_compact_command,
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "marquee", description="Jobs of a film and series catalogue."
    )
    parser.add_argument(
        "--inputs", required=True, help="the read-only folder of input tables"
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that jobs write to"
    )
    parser.add_argument(
        "--run-date", type=date.fromisoformat, help="by default today, in UTC"
    )
    parser.add_argument("--environment", default="prod")
    parser.add_argument(
        "--fallback-budget",
        type=int,
        help="paid translator's characters per media type and year",
    )
    parser.add_argument(
        "--paid-first", action="store_true", help="ask the paid translator first"
    )
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (summary, options, job) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=summary)
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marquee").setLevel(logging.INFO)
    spark = build_session(args.cores)
    inputs = InputTables(spark, args.inputs)
    warehouse = Warehouse(spark, args.warehouse, snapshot=inputs)
    run = Run(inputs, warehouse, args.run_date, environment=args.environment)
    if args.fallback_budget or args.paid_first:
        run.use_lexicon_fallback(args.fallback_budget, args.paid_first)
    with scratch_scope(spark):
        return 1 if args.job(run, args) is False else 0
