"""Generate search filters from wishes (free-text user preferences), with or without an LLM."""

from pyspark.sql import DataFrame

from marquee.functions.sql import bind, columns, to_column_map, literal, named
from marquee.functions.text import has_letter, word_ngrams, add_prefix, strip
from marquee.language.classifier import is_holdout
from marquee.language.services import DistinctTextService, TextService
from marquee.plans.search.pools import build_candidate_pools
from marquee.plans.search.screening import HIGHLIGHTED_TERMS, screened, searches
from marquee.plans.usage.cache import NORMALIZED_WISH
from marquee.sources.schemas import CATALOG
from marquee.sources.scratch import materialize
from marquee.sources.tables import create_empty_df

DEFAULT_CONDITION = "vote_average >= 6.0"

FILTER_INSTRUCTION = f"""Write one SQL condition that finds the films and series a user wishes for.
The table's columns are: {CATALOG.ddl.replace("`", "")}.
media_type is 'movie' or 'tv'; leave it out unless the wish names only one of them. Names are in
Portuguese. Seek genres, providers and people like this: lower(genre_names) LIKE '%drama%'.
Add {DEFAULT_CONDITION} unless the wish asks for another rating. Answer with the condition alone.
Wish: """

# Minimum confidence of a phrase-to-condition rule, after smoothing with two extra misses.
_MIN_CONFIDENCE = 0.7
_CONFIDENCE_SMOOTHING = 2
_PHRASE_WORDS = 3

# A negation's scope ends at the next punctuation mark, conjunction or preposition.
_NEGATION = (
    r"(?U)\b(?:sem|nem|exceto|nada de|não quero)\s+"
    r"((?:(?!\b(?:e|mas|com|de|dos|em|na|no|nem|para|sem|sobre)\b)[^,.;])*+)"
)
_NEGATED_CONDITION = "replace(condition, ') LIKE ', ') NOT LIKE ')"
_BOUND = r"(?s)\A(\w+)\s*([<>])=?\s*'?([\d.]+)'?\z"
_LIKE = r"(?i)lower\s*\(\s*(\w+)\s*\)\s*(NOT\s+)?LIKE\s*"
# Matches up to the next AND outside quotes, parentheses and BETWEEN expressions.
_CONJUNCT = (
    r"(?is)(?:\sAND\s)?"
    r"((?:'[^']*'|\((?:[^()]|\([^()]*\))*+\)|BETWEEN\s+\S+\s+AND|(?!\sAND\s).)++)"
)


def build_genre_examples(requests: DataFrame) -> DataFrame:
    """Build one example per genre search: its wish as ``text``, its first genre as ``label``."""
    searches_df = searches(requests, "preference", "where_clause").filter(
        has_letter("preference")
    )
    return searches_df.selectExpr(
        "request_id",
        "preference AS text",
        f"if({is_holdout('request_id')}, 'test', 'train') AS split",
        f"explode(slice({HIGHLIGHTED_TERMS['genre_terms']}, 1, 1)) AS label",
    )


def build_llm_filter_writer(model: TextService) -> TextService:
    """Build a service that generates filters by prompting an LLM once per distinct wish."""
    prompt = add_prefix(FILTER_INSTRUCTION, "text")
    return DistinctTextService(lambda wishes: model(wishes, {"answer": prompt}))


def split_conjuncts(filter_text: str) -> str:
    """Return SQL that normalizes LIKE syntax and splits a filter into its distinct conjuncts."""
    normalized = f"regexp_replace({filter_text}, {literal(_LIKE)}, 'lower($1) $2LIKE ')"
    normalized = (
        f"regexp_replace({normalized}, {literal(r'(?i)[)] NOT\s+LIKE')}, ') NOT LIKE')"
    )
    conjuncts = f"regexp_extract_all({normalized}, {literal(_CONJUNCT)}, 1)"
    return f"array_distinct(transform({conjuncts}, part -> {strip('part')}))"


def _extract_wish_phrases(wish: str) -> str:
    return f"array_distinct({word_ngrams(wish, _PHRASE_WORDS, with_numbers=True)})"


def train_filter_writer(requests: DataFrame) -> TextService:
    """Train a rule-based filter writer on the model-generated filters in the request log.

    The writer learns phrase-to-condition rules and combines the conditions matching a new wish
    with AND. A negated phrase, such as "sem terror", negates its condition. Conflicts are resolved
    by highest confidence, so a filter never both requires and excludes a term. A lower and an
    upper bound on the same column do not conflict if some value lies between them.
    """
    rules = _learn_phrase_rules(requests)
    negated_words = (
        f"array_join(regexp_extract_all(lower(text), {literal(_NEGATION)}, 1), ' . ')"
    )

    def build_filters(wishes: DataFrame) -> DataFrame:
        def match_rules(text: str) -> DataFrame:
            ngrams = wishes.selectExpr(
                "digest", f"explode({_extract_wish_phrases(text)}) AS phrase"
            )
            return ngrams.join(rules, "phrase").select(
                "digest", "condition", "confidence"
            )

        excluded = match_rules(negated_words).filter("condition LIKE 'lower(%) LIKE %'")
        negated_columns = to_column_map(condition=_NEGATED_CONDITION, confidence="1D")
        default_exprs = named(condition=literal(DEFAULT_CONDITION), confidence="0D")
        candidates = (
            match_rules(_strip_negated_phrases("text"))
            .unionByName(excluded.withColumns(negated_columns))
            .unionByName(wishes.selectExpr("digest", *default_exprs))
        )
        filter_expr = "array_join(sort_array(collect_list(condition)), ' AND ')"
        return (
            _resolve_conflicting_conditions(candidates)
            .groupBy("digest")
            .agg(*columns(answer=filter_expr))
        )

    return DistinctTextService(build_filters)


def _strip_negated_phrases(wish: str) -> str:
    return f"regexp_replace(lower({wish}), {literal(_NEGATION)}, '')"


def _learn_phrase_rules(requests: DataFrame) -> DataFrame:
    """Return high-confidence (phrase, condition, confidence) rules whose conditions are valid."""
    keys = ["preference", "where_clause"]
    search_counts = (
        searches(requests, *keys).groupBy(*keys).agg(*columns(times="count(*)"))
    )
    text = _strip_negated_phrases("preference")
    exprs = named(
        phrases=_extract_wish_phrases(text), conditions=split_conjuncts("filter_text")
    )
    accepted = screened(search_counts).filter("filter_text IS NOT NULL")
    examples = materialize(accepted.selectExpr("times", *exprs))
    examples = examples.selectExpr("explode(phrases) AS phrase", "conditions", "times")
    phrase_counts = examples.groupBy("phrase").agg(*columns(uses="sum(times)"))
    rules = materialize(
        examples.selectExpr("phrase", "explode(conditions) AS condition", "times")
        .groupBy("phrase", "condition")
        .agg(*columns(hits="sum(times)"))
        .join(phrase_counts, "phrase")
        .selectExpr(
            "phrase",
            "condition",
            f"hits / (uses + {_CONFIDENCE_SMOOTHING}) AS confidence",
        )
        .filter(
            f"confidence >= {_MIN_CONFIDENCE} AND NOT contains(condition, 'NOT LIKE')"
        )
    )
    conditions = rules.selectExpr("condition AS filter_text").distinct()
    invalid = build_candidate_pools(
        create_empty_df(requests.sparkSession, CATALOG), conditions
    ).invalid
    return rules.join(
        invalid.selectExpr("filter_text AS condition"), "condition", "left_anti"
    )


def _resolve_conflicting_conditions(candidates: DataFrame) -> DataFrame:
    """Keep the highest-confidence condition per wish and subject.

    If it is a bound, also keep the highest-confidence opposite bound that forms a valid range.
    """
    side, value = (
        f"regexp_extract(condition, {literal(_BOUND)}, {group})" for group in (2, 3)
    )
    subject = """if(contains(condition, 'LIKE'), replace(condition, 'NOT LIKE', 'LIKE'),
        regexp_extract(condition, '[(]?[A-Za-z_]+', 0))"""
    entry = f"struct(-confidence, condition, {side} AS side, try_cast({value} AS DOUBLE) AS value)"
    forms_range = """CASE concat(best.side, other.side)
        WHEN '><' THEN best.value < other.value WHEN '<>' THEN other.value < best.value END"""
    selected = f"array_prepend(slice(filter(rivals, other -> {forms_range}), 1, 1), best).condition"
    return (
        candidates.groupBy("digest", "condition")
        .agg(*columns(confidence="max(confidence)"))
        .groupBy("digest", *columns(subject=subject))
        .agg(*columns(rivals=f"sort_array(collect_set({entry}))"))
        .selectExpr(
            "digest", f"explode({bind('best', 'rivals[0]', selected)}) AS condition"
        )
    )


def get_logged_wishes(requests: DataFrame) -> DataFrame:
    """Return (request_id, wish) for each search with a non-empty wish, normalized as in the app."""
    return searches(requests, f"{NORMALIZED_WISH} AS wish").filter("wish != ''")


def generate_filters(wishes: DataFrame, writer: TextService) -> DataFrame:
    """Generate and validate a filter for each ``wish``, processing duplicates only once."""
    distinct_writer = DistinctTextService(
        lambda texts: writer(texts, {"answer": "text"})
    )
    service = writer if isinstance(writer, DistinctTextService) else distinct_writer
    return screened(service(wishes, {"where_clause": "wish"}))
