"""Search and recommendation queries over the catalog and request log in an input directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from marquee.functions.sql import columns, named
from marquee.language.classifier import TextClassifier, is_holdout
from marquee.language.services import TextService
from marquee.operators.ranking import top_n_per_key
from marquee.operators.sampling import sample_ranks
from marquee.plans.catalog.providers import build_provider_lookup, build_provider_lists
from marquee.plans.catalog.titles import get_latest_listing_rows
from marquee.plans.catalog.unify import build_catalog, build_catalog_lazily
from marquee.plans.run import DEFAULT_RUN_DATE, Run
from marquee.plans.search import pools, reasons, wishes
from marquee.plans.search.answers import run_wish_searches
from marquee.plans.search.pools import BY_POPULARITY, MAX_RESULTS
from marquee.plans.search.recommend import (
    DEFAULT_SEED,
    sample_titles,
    recommend,
    run_recommendations,
    prepare_searches,
)
from marquee.sources.inputs import InputTables
from marquee.sources.schemas import (
    APP_REQUESTS,
    TITLE_KEY_ID_FIRST,
    LISTING,
    OFFERS,
    PARTITION,
    TITLE_KEY,
)
from marquee.sources.scratch import materialize

HORROR_OF_THE_2010S = (
    "media_type = 'movie' AND lower(genre_names) LIKE '%terror%' "
    "AND year BETWEEN '2010' AND '2019' AND vote_average >= 6.0"
)


def search_top_titles(
    spark: SparkSession,
    data_dir: str,
    filter_text: str = HORROR_OF_THE_2010S,
    limit: int = MAX_RESULTS,
) -> DataFrame:
    """Return the candidate pool of the most popular titles matching a filter.

    Offers are aggregated only for the titles in the pool, unless the filter references providers.
    """
    inputs = InputTables(spark, data_dir)
    output_columns = [
        *TITLE_KEY,
        "title",
        "year",
        "genre_names",
        "vote_average",
        "popularity",
    ]
    pool = pools.search(
        build_catalog_lazily(inputs), filter_text, limit, output_columns
    )
    offers = inputs.read(OFFERS).join(broadcast(pool), TITLE_KEY_ID_FIRST, "left_semi")
    providers = build_provider_lists(offers, build_provider_lookup(inputs))
    return pool.join(providers, TITLE_KEY_ID_FIRST, "left").select(
        "rank", *output_columns, "streaming_providers"
    )


def search_cards(
    spark: SparkSession,
    data_dir: str,
    filter_text: str = HORROR_OF_THE_2010S,
    limit: int = MAX_RESULTS,
    today: date = DEFAULT_RUN_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return app cards, with labels and badges, sampled from a filter's candidate pool."""
    return recommend(
        build_catalog(InputTables(spark, data_dir)), filter_text, today, limit, seed
    )


def sample_search_pools(
    spark: SparkSession,
    data_dir: str,
    limit: int = MAX_RESULTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample from the most popular titles per media type and year, preserving popularity order."""
    titles = get_latest_listing_rows(InputTables(spark, data_dir).read(LISTING))
    ids_expr = "sort_array(collect_list(struct(rank, id))).id"
    candidate_pools = (
        top_n_per_key(titles, PARTITION, BY_POPULARITY, pools.pool_size(limit))
        .groupBy(*PARTITION)
        .agg(*columns(pool_size="int(count(*))", ids=ids_expr))
    )
    return sample_ranks(
        candidate_pools, PARTITION, str(pools.clamp_limit(limit)), seed
    ).selectExpr(
        *PARTITION, "position", "pool_size", "pool_rank", "ids[pool_rank - 1] AS id"
    )


def recommend_titles(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write the cards for every logged search and return each sampled title with its reason."""
    run = Run.isolated(spark, data_dir)
    return run_recommendations(
        run, materialize(build_catalog(run.inputs)), seed
    ).selectExpr(
        "request_id",
        "position",
        "pool_size",
        "pool_rank",
        *TITLE_KEY,
        "title",
        "duration",
        "reason",
    )


def filters_from_learned_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a screened filter for each logged wish, using phrase rules learned from the log."""
    requests = InputTables(spark, data_dir).read(APP_REQUESTS)
    writer = wishes.train_filter_writer(requests)
    return wishes.generate_filters(wishes.get_logged_wishes(requests), writer).drop(
        "where_clause"
    )


def wish_to_cards(
    spark: SparkSession,
    data_dir: str,
    filter_writer: TextService | None = None,
    reason_writer: TextService | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the filter, titles and reasons for each logged wish, searching by its text alone.

    The default filter writer is trained on 80% of the log; the rest is the 'test' split.
    """
    run = Run.isolated(spark, data_dir)
    requests = run.inputs.read(APP_REQUESTS)
    is_test = is_holdout("request_id")
    writer = filter_writer or wishes.train_filter_writer(
        requests.filter(f"NOT {is_test}")
    )
    logged_wishes = wishes.get_logged_wishes(requests)
    catalog = materialize(build_catalog(run.inputs))
    results = run_wish_searches(
        run, logged_wishes, catalog, writer, reason_writer, seed
    )
    card_expr = "struct(position, media_type, id, title, reason)"
    cards_by_request = results.cards.groupBy("request_id").agg(
        *columns(
            pool_size="max(pool_size)", cards=f"sort_array(collect_list({card_expr}))"
        )
    )
    array_columns = {
        f"{name}s": f"coalesce(cards.{name}, array())"
        for name in (*TITLE_KEY, "title", "reason")
    }
    return results.wishes.join(cards_by_request, "request_id", "left").selectExpr(
        "request_id",
        "wish",
        f"if({is_test}, 'test', 'train') AS split",
        "filter_text",
        *named(pool_size="coalesce(pool_size, 0)", **array_columns),
    )


def learn_request_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on 80% of the searches and predict the requested genre for all of them."""
    examples = materialize(
        wishes.build_genre_examples(InputTables(spark, data_dir).read(APP_REQUESTS))
    )
    classifier = TextClassifier(examples.filter("split = 'train'"), phrase_words=2)
    predictions = classifier(examples, {"predicted": "text"})
    return predictions.selectExpr("request_id", "split", "label", "predicted")
