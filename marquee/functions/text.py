"""SQL expressions for free text."""

from marquee.functions.sql import bind, literal

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WORD = r"\p{L}+"


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def empty_to_null(text: str) -> str:
    """Convert an empty string to null."""
    return f"nullif({text}, '')"


def has_text(text: str) -> str:
    """Check whether the text is neither null nor empty. The result is never null."""
    return f"coalesce({text} != '', false)"


def trim_or_default(text: str, *fallbacks: str) -> str:
    """Trim spaces, using the first non-null fallback if the result is null or empty."""
    return f"coalesce({', '.join([empty_to_null(f'trim({text})'), *fallbacks])})"


def add_prefix(prefix: str, text: str) -> str:
    """Prepend a literal prefix to the text; null if the text is null."""
    return f"concat({literal(prefix)}, {text})"


def matches(text: str, pattern: str) -> str:
    """Check whether the text contains a match for a Java regular expression."""
    return f"({text} RLIKE {literal(pattern)})"


def words(text: str) -> str:
    """Tokenize the text into lowercase words (maximal runs of Unicode letters)."""
    return f"transform(regexp_extract_all({text}, {literal(WORD)}, 0), word -> lower(word))"


def word_ngrams(text: str, max_words: int, with_numbers: bool = False) -> str:
    """Return all n-grams of 1 to ``max_words`` words, lowercased and space-separated."""
    token_pattern = r"[\p{L}0-9]+" if with_numbers else WORD
    unigrams = f"regexp_extract_all(lower({text}), {literal(token_pattern)}, 0)"
    if max_words == 1:
        return unigrams
    concat_args = (
        ", ' ', ".join(f"get(found, place + {offset})" for offset in range(length))
        for length in range(2, max_words + 1)
    )
    ngrams = ", ".join(
        f"transform(found, (word, place) -> concat({args}))" for args in concat_args
    )
    return bind("found", unigrams, f"array_compact(concat(found, {ngrams}))")


def has_letter(text: str) -> str:
    """Check whether the text contains a Unicode letter. The result is never null."""
    return f"coalesce({matches(text, WORD)}, false)"


def digits_to_number(text: str) -> str:
    """Cast a digits-only string to BIGINT; null for any other string."""
    all_digits = matches(text, r"^[0-9]+\z")
    return f"CASE WHEN {all_digits} THEN try_cast({text} AS BIGINT) END"
