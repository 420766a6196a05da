"""Test the grouped prefix-filter join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from marquee.llm.jaccard import JaccardJoin
from marquee.llm.queries import near_duplicate_components
from tests import brute_force
from tests.llm.support import (
    documents,
    replace_words,
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_words,
    split_words,
)
from tests.support import values


def shingles(text: str | None, size: int) -> frozenset:
    words = split_words(text)
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(" ".join(words[start : start + size]) for start in starts)


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold: Fraction
) -> list[tuple[int, int]]:
    numerator, denominator = threshold.as_integer_ratio()
    return [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            sorted(shingle_sets.items()), 2
        )
        if min(len(left), len(right)) * denominator
        >= numerator * max(len(left), len(right))
        > 0
        if len(left & right) * (denominator + numerator)
        >= numerator * (len(left) + len(right))
    ]


def expected_components(shingle_sets: dict[int, frozenset], edges: list) -> list[tuple]:
    components = brute_force.components(edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components.get(doc_id, [doc_id])))
        for doc_id in sorted(shingle_sets)
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Generate near-duplicate clusters, a transitive chain, shared boilerplate and short texts."""
    rng = random.Random(3)
    base = generate_words(0, 70)
    chain_words = generate_words(1, 200)
    footer = generate_words(2, 50)
    texts = [
        replace_words(base, *rng.sample(range(70), rng.randrange(4)))
        for _ in range(150)
    ]
    texts += [chain_words[start : start + 60] for start in range(0, 120, 4)]
    texts += [generate_words(seed, seed % 13) + footer for seed in range(10, 60)]
    texts += [rng.choices("ab", k=rng.randrange(1, 40)) for _ in range(60)]
    texts += [generate_words(3, 50_000), replace_words(generate_words(3, 50_000), 7)]
    rng.shuffle(texts)
    return [*map(" ".join, texts), None, "", " \n", "One  two", "one TWO", "É", "é"]


@pytest.mark.parametrize(("size", "similarity"), [(4, "0.85"), (2, "0.6")])
def test_links_and_components_match_brute_force(spark, size, similarity):
    texts = make_near_duplicate_texts()
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in enumerate(texts)}
    edges = brute_force_similar_pairs(shingle_sets, Fraction(similarity))
    canonical_ids = set(
        {
            shingle_set: doc_id
            for doc_id, shingle_set in reversed(shingle_sets.items())
        }.values()
    )
    join = JaccardJoin(documents(spark, texts), size, float(similarity))
    assert values(join.links(), "set_id", "other_id") == [
        edge for edge in edges if canonical_ids.issuperset(edge)
    ]
    actual = values(join.components(), "doc_id", "n_shingles", "component_id")
    assert actual == expected_components(shingle_sets, edges)


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    shingle_sets = {doc_id: shingles(text, 4) for doc_id, text in sample_texts.items()}
    expected = expected_components(
        shingle_sets, brute_force_similar_pairs(shingle_sets, Fraction("0.85"))
    )
    assert values(near_duplicate_components(spark, sample_dir)) == expected


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        generate_words(0, 20),
        generate_words(0, 17),
        generate_words(1, 19),
        generate_words(1, 16),
    ]
    join = JaccardJoin(documents(spark, map(" ".join, texts)), 1, 0.85)
    assert values(join.links()) == [(0, 1, 0.85)]


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = JaccardJoin(
        make_edge_case_documents(spark, "just three words")
    ).components()
    expected = [
        (None, None, None),
        (1, 1, 1),
        (1, 1, 1),
        (2, 1, 1),
        (3, 0, 3),
        (4, 0, 4),
    ]
    assert values(result_df, "doc_id", "n_shingles", "component_id") == expected
    assert preserves_conflicting_columns(result_df)
    assert JaccardJoin(documents(spark, [])).components().isEmpty()
