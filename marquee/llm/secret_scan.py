"""Detect credentials in text using known patterns and a randomness score.

Two character-level Markov models, one for random strings and one for ordinary identifiers, are
trained on labelled samples. A long token is a secret if it is much more likely under the first.
Training and scanning use Spark SQL; the model is a literal in the plan, and no text is shuffled.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from marquee.functions.sql import typed_literal, literal, record, string_array_literal
from marquee.llm.expressions import let, matches, prefix_sums
from marquee.llm.frames import with_struct_fields

ALPHABET = string.ascii_letters + string.digits + "+/_-"

_TEXT_EXPR = "coalesce(text, '')"
_ASCII_SIZE = 128
_CANDIDATE_CHAR_PATTERN = "[A-Za-z0-9+/_-]"

# Common words in source code identifiers, which a prose corpus may not contain.
_CODE_WORDS = """
    abstract access account action adapter add api application array async attribute base buffer
    build button cache callback check child class click client column config connection content
    context controller count create current data database default delete document download element
    end error event exception export factory field file filter find format function get group
    handler header http id image index info input instance item java json key label length link
    list load local lock manager map max message method model module name network next node number
    object option output page parameter parse path post product project property provider public
    query queue read request resource response result row search service session set size source
    start state static status stream string system table task test text thread time type update
    url user util value version view widget window with worker write xml zone
""".split()


@dataclass(frozen=True)
class _SecretPattern:
    """A regex whose capture ``group`` ends the match and holds a secret of at least ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


_KNOWN_PATTERNS = (
    _SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        "([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    _SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    _SecretPattern("hex", "[0-9a-f]{32,}"),
)
KNOWN_KINDS = tuple(rule.kind for rule in _KNOWN_PATTERNS)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random versus ordinary) for each ASCII character transition."""

    log_ratios: tuple[float, ...]

    def score(self, token: str) -> str:
        """Return SQL for the mean log-likelihood ratio, in nats per bigram, of an ``ALPHABET`` token."""
        ratio = f"{typed_literal(self.log_ratios, 'ARRAY<DOUBLE>')}[step]"
        return let(
            f"try_divide(aggregate(steps, 0D, (so_far, step) -> so_far + {ratio}), size(steps))",
            steps=_bigram_indices(token),
        )


def _bigram_indices(token: str) -> str:
    return let(
        f"transform(slice(codes, 2, size(codes)), (code, n) -> codes[n] * {_ASCII_SIZE} + code)",
        codes=f"transform(split({token}, ''), letter -> ascii(letter))",
    )


def train_randomness_model(samples_df: DataFrame) -> RandomnessModel:
    """Fit both models, with add-one smoothing, to rows of (``sample``, ``is_random``).

    Characters outside the alphabet and rows with a null are ignored. With no samples, no token
    scores as random. Only one count per label and bigram is collected to the driver.
    """
    runs_df = samples_df.filter("is_random IS NOT NULL").selectExpr(
        "is_random",
        f"explode({matches('sample', _CANDIDATE_CHAR_PATTERN + '+')}) AS run",
    )
    bigrams_df = runs_df.selectExpr(
        "is_random", f"explode({_bigram_indices('run')}) AS step"
    )
    counts = {
        row[:2]: row[2]
        for row in bigrams_df.groupBy("is_random", "step").count().collect()
    }

    log_ratios = [0.0] * _ASCII_SIZE**2
    for prev_char in ALPHABET:
        bigrams = [
            ord(prev_char) * _ASCII_SIZE + ord(next_char) for next_char in ALPHABET
        ]
        for is_random, sign in ((True, 1), (False, -1)):
            smoothed_counts = [
                counts.get((is_random, bigram), 0) + 1 for bigram in bigrams
            ]
            for bigram, count in zip(bigrams, smoothed_counts):
                log_ratios[bigram] += sign * math.log(count / sum(smoothed_counts))
    return RandomnessModel(tuple(round(ratio, 2) for ratio in log_ratios))


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = 2000, samples_per_document: int = 8
) -> DataFrame:
    """Generate synthetic training samples for a corpus without hand-labelled data.

    Ordinary samples combine corpus words, source code words and numbers in common naming styles,
    or are separator lines and placeholders. Random samples are hashes in common key encodings. The
    ``max_documents`` documents with the lowest id hashes each yield ``samples_per_document``
    samples of each class.
    """
    hashed_df = docs.selectExpr("xxhash64(doc_id) AS lot", "text")
    hash_cutoff = (
        hashed_df.select("lot")
        .orderBy("lot")
        .limit(max_documents)
        .agg(F.max("lot"))
        .first()[0]
    )
    sampled_df = (
        hashed_df.filter(col("lot") <= hash_cutoff)
        .orderBy("lot", "text")
        .limit(max_documents)
    )

    def choose_by_hash(choices: str, salt: int) -> str:
        index = f"int(pmod(xxhash64(seed, {salt}), size(choices)))"
        return let(f"choices[{index}]", choices=choices)

    code_words = string_array_literal(_CODE_WORDS)
    vocabulary = f"if(n % 2 = 0 AND size(prose) > 0, prose, {code_words})"
    number = "string(pmod(xxhash64(seed), bigint(pow(10, 1 + pmod(hash(seed), 8)))))"
    styles = (
        "concat_ws('', parts)",
        "concat_ws('_', parts)",
        "upper(concat_ws('_', parts))",
        "concat_ws('', transform(parts, part -> initcap(part)))",
        f"concat_ws('-', parts, {number})",
        f"concat_ws('/', {number}, parts)",
        f"repeat({choose_by_hash(string_array_literal('-_+/0xXA'), 5)}, 12)",
    )
    encodings = (
        "left(seed, 32)",
        "upper(left(seed, 32))",
        "base64(unhex(seed))",
        "translate(base64(unhex(seed)), '+/', '-_')",
        "upper(translate(base64(unhex(seed)), '+/', ''))",
        "lower(translate(base64(unhex(seed)), '+/', ''))",
    )
    sample_pair = let(
        record(
            ordinary=choose_by_hash(f"array({', '.join(styles)})", 0),
            random=choose_by_hash(f"array({', '.join(encodings)})", 0),
        ),
        seed="sha2(concat_ws(':', lot, n), 256)",
        parts=f"array({', '.join(choose_by_hash(vocabulary, salt) for salt in range(1, 5))})",
    )
    sample_pairs = let(
        f"transform(sequence(1, {samples_per_document}), n -> {sample_pair})",
        prose=matches(f"lower({_TEXT_EXPR})", "[a-z]{3,}"),
    )
    return sampled_df.selectExpr(f"inline({sample_pairs})").selectExpr(
        "stack(2, ordinary, false, random, true) AS (sample, is_random)"
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 20,
    min_log_ratio: float = 0.7,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``, an array of (start, end, kind) spans in code points, ordered by start.

    The kinds are ``assign`` (a value assigned to a credential name), ``access`` (an access key id),
    ``hex`` (a long hex string) and ``random`` (a token of at least ``min_length`` characters that
    scores at least ``min_log_ratio``). Spans of different kinds may overlap, and ties are broken in
    that order. A random token is omitted if a known pattern finds exactly the same secret. With
    ``whole_matches``, an assignment's span starts at the credential name instead of its value.

    Rows are processed independently, so null ids and duplicates are preserved. Null text has no
    secrets.
    """
    random_rule = _SecretPattern(
        "random",
        f"(?<!{_CANDIDATE_CHAR_PATTERN}){_CANDIDATE_CHAR_PATTERN}{{{min_length},}}",
    )
    known_spans = [
        _find_match_spans(rule, priority, "true", whole_matches)
        for priority, rule in enumerate(_KNOWN_PATTERNS)
    ]
    as_random_span = _span_struct(
        random_rule,
        len(known_spans),
        "span.end",
        "span.secret_size",
        "span.secret_size",
    )
    all_spans = f"concat(known, array_except(random, transform(known, span -> {as_random_span})))"
    output_struct = record(start="span.start", end="span.end", kind="span.kind")
    secrets = let(
        f"transform(sort_array({all_spans}), span -> {output_struct})",
        known=f"concat({', '.join(known_spans)})",
        random=_find_match_spans(
            random_rule, len(known_spans), f"{model.score('secret')} >= {min_log_ratio}"
        ),
    )
    return with_struct_fields(docs, expr(record(secrets=secrets)))


def _span_struct(
    rule: _SecretPattern, priority: int, end: str, size: str, secret_size: str
) -> str:
    start = f"{end} - {size}"
    kind = literal(rule.kind)
    return record(
        start=start, order=str(priority), end=end, kind=kind, secret_size=secret_size
    )


def _find_match_spans(
    rule: _SecretPattern, priority: int, condition: str, whole_matches: bool = False
) -> str:
    """Return a SQL expression for the spans of matches whose ``secret`` satisfies ``condition``.

    A match's offset is the cumulative length of the matches and gaps up to it.
    """
    sizes = "transform(found, (whole, n) -> length(gaps[n]) + length(whole))"
    size = "length(whole)" if whole_matches else "length(secret)"
    span = _span_struct(rule, priority, "ends[n + 1]", size, "length(secret)")
    span_or_null = let(
        f"if(length(secret) >= {rule.min_length} AND {condition}, {span}, NULL)",
        secret=f"regexp_extract(whole, {literal(rule.pattern)}, {rule.group})",
    )
    valid_spans = let(
        f"filter(transform(found, (whole, n) -> {span_or_null}), span -> span IS NOT NULL)",
        gaps=f"split({_TEXT_EXPR}, {literal(rule.pattern)})",
        ends=prefix_sums(sizes),
    )
    return let(
        f"if(size(found) = 0, array(), {valid_spans})",
        found=matches(_TEXT_EXPR, rule.pattern),
    )


def redact_text(placeholder: str = "[SECRET]") -> Column:
    """Return ``text`` with each group of overlapping ``secrets`` replaced by ``placeholder``."""
    end_events = "transform(secrets, span -> struct(span.end AS at, 1 AS closes))"
    start_events = "transform(secrets, span -> struct(span.start AS at, -1 AS closes))"
    merged_bounds = "filter(steps.at, (at, n) -> depths[n] = 0 OR depths[n + 1] = 0)"
    segment = "concat_ws('', slice(letters, cuts[n] + 1, cuts[n + 1] - cuts[n]))"
    retained_segments = f"transform(sequence(0, size(cuts) - 2, 2), n -> {segment})"
    redacted = let(
        f"concat_ws({literal(placeholder)}, {retained_segments})",
        steps=f"sort_array(concat({start_events}, {end_events}))",
        depths=prefix_sums("steps.closes"),
        cuts=f"concat(array(0L), {merged_bounds}, array(length(text)))",
        letters="split(text, '')",
    )
    return expr(f"if(size(secrets) > 0, {redacted}, text)")
