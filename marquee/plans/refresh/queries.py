"""Scheduled refresh jobs, each reading an input directory and writing to an isolated warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.refresh.schedule import run_monthly, run_weekly
from marquee.plans.run import DEFAULT_RUN_DATE, Run
from marquee.sources.schemas import CATALOG, TITLE_KEY


def weekly_refresh(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the weekly pipeline and return the refreshed columns of the published catalog."""
    run = Run.isolated(spark, data_dir, run_date)
    run_weekly(run)
    return run.warehouse.read(CATALOG).selectExpr(
        *TITLE_KEY,
        "year",
        "title",
        "popularity",
        "runtime_minutes",
        "director",
        "streaming_providers",
        "in_theaters",
    )


def monthly_refresh(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the monthly pipeline and return the refreshed columns of the published catalog."""
    run = Run.isolated(spark, data_dir, run_date)
    run_monthly(run)
    return run.warehouse.read(CATALOG).selectExpr(
        *TITLE_KEY,
        "year",
        "title",
        "genre_names",
        "language_name",
        "origin_country_name",
        "runtime_minutes",
        "streaming_providers",
    )
