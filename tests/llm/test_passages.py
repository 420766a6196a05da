"""Passage deduplication finds exact word boundaries and leaves other text unchanged."""

from collections.abc import Iterable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import passages
from marquee.llm.arrays import sizes_to_offsets
from marquee.llm.passages import (
    PassageDedupConfig,
    cartesian_tree_nodes,
    remove_duplicate_passages,
)
from marquee.llm.queries import deduplicated_passages
from marquee.llm.rare_shingles import build_passage_keys
from marquee.sources.scratch import get_scratch_dir, scratch_scope
from tests.llm.support import (
    index_by_id,
    documents,
    replace_words,
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_words,
    split_words,
)
from tests.support import values


def recursive_nodes(
    numbers: list[int], left: int, right: int, min_width: int
) -> list[tuple]:
    if right - left < min_width:
        return []
    centre = min(range(left, right), key=numbers.__getitem__)
    return [
        *recursive_nodes(numbers, left, centre, min_width),
        (left, centre, right),
        *recursive_nodes(numbers, centre + 1, right, min_width),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 99), unique=True), max_size=4), st.integers(1, 6)
)
def test_cartesian_tree_nodes_match_recursive_reference(sequences, min_width):
    numbers = sum(sequences, [])
    offsets = sizes_to_offsets([len(seq) for seq in sequences])
    spans = zip(offsets, offsets[1:])
    expected = [
        node for span in spans for node in recursive_nodes(numbers, *span, min_width)
    ]
    assert (
        list(
            zip(*cartesian_tree_nodes(np.array(numbers, np.uint64), offsets, min_width))
        )
        == expected
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), min_size=20, max_size=60), st.integers(1, 12))
def test_each_long_span_has_one_window_centred_on_its_minimum_despite_ties(
    numbers, min_width
):
    nodes = cartesian_tree_nodes(
        np.array(numbers, np.uint64), sizes_to_offsets([len(numbers)]), min_width
    )
    for start in range(len(numbers)):
        for end in range(start + min_width, len(numbers) + 1):
            centres = [
                c for left, c, right in zip(*nodes) if left <= start <= c < end <= right
            ]
            assert [numbers[centre] for centre in centres] == [min(numbers[start:end])]


def test_removes_exact_and_near_duplicates_but_keeps_short_or_dissimilar_passages(
    spark,
):
    passage = generate_words(0, 200)
    texts = [
        generate_words(1, 30) + passage + generate_words(2, 30),
        generate_words(3, 70) + passage[20:70] + generate_words(4, 10),
        generate_words(5, 5) + replace_words(passage, 60, 130),
        passage[:100] + ["inserted"] + passage[100:] + generate_words(6, 60),
        generate_words(7, 60) + passage[:49] + generate_words(8, 60),
        replace_words(passage, *range(0, 200, 12)),
        generate_words(9, 80) * 2,
        generate_words(10, 100_000) + [word.replace("a", "A") for word in passage],
        ["ha"] * 3000,
        ["ha"] * 3000,
    ]
    rows_by_id = index_by_id(
        remove_duplicate_passages(documents(spark, map(" ".join, texts)))
    )
    removed = {
        id: [tuple(span.values()) for span in row["removed"]]
        for id, row in rows_by_id.items()
    }
    assert {id: spans for id, spans in removed.items() if spans} == {
        1: [(70, 120, 0)],
        2: [(5, 205, 0)],
        3: [(0, 201, 0)],
        7: [(100_000, 100_200, 0)],
        9: [(0, 3000, 8)],
    }
    assert rows_by_id[1]["text"].split() == generate_words(3, 70) + generate_words(
        4, 10
    )
    assert rows_by_id[4]["text"] == " ".join(texts[4])
    assert {id for id, row in rows_by_id.items() if not row["shares_passage"]} == {
        4,
        5,
        6,
    }


def test_keeps_only_first_copy_of_common_passage(spark):
    texts = [
        generate_words(n + 1, n % 40)
        + generate_words(0, 51)
        + generate_words(-n - 1000, 5)
        for n in range(300)
    ]
    result = remove_duplicate_passages(documents(spark, map(" ".join, texts)))
    assert values(result, "doc_id", "n_removed_words") == [
        (n, 51 * (n > 0)) for n in range(300)
    ]


def test_sample_removals_agree_with_brute_force_ngram_matching(
    spark, sample_dir, sample_texts
):
    rows_by_id = index_by_id(deduplicated_passages(spark, sample_dir))
    first_doc_by_hash = {}
    duplicated = set()
    shared = set()
    removed = set()
    for id, text in sorted(sample_texts.items()):
        words = split_words(text)
        for size, positions in ((50, duplicated), (5, shared)):
            for start in range(len(words) - size + 1):
                if (
                    first_doc_by_hash.setdefault(
                        hash(tuple(words[start : start + size])), id
                    )
                    != id
                ):
                    positions.update((id, pos) for pos in range(start, start + size))
        for span in rows_by_id[id]["removed"]:
            removed.update((id, pos) for pos in range(span["first"], span["end"]))
    assert len(duplicated & removed) == len(duplicated) > 0
    assert len(shared & removed) > 0.98 * len(removed)


def test_handles_edge_case_rows_and_empty_input(spark):
    text = " ".join(generate_words(0, 60))
    result = remove_duplicate_passages(make_edge_case_documents(spark, text))
    expected = [(None, text), (1, text), (1, text), (2, ""), (3, None), (4, "")]
    assert values(result, "doc_id", "text") == expected
    assert preserves_conflicting_columns(result)
    assert remove_duplicate_passages(documents(spark, [])).isEmpty()


def make_quoting_texts(passage: list[str], seed: int) -> list[list[str]]:
    """Build synthetic texts that each quote 20 words and together cover the passage's shingles."""
    return [
        generate_words(seed + start, 60)
        + passage[start : start + 20]
        + generate_words(seed + start + 1, 60)
        for start in range(0, len(passage) - 19, 2)
    ]


def test_removes_duplicates_when_older_documents_contain_all_their_shingles(spark):
    short = generate_words(0, 50)
    long = generate_words(1, 200)
    older_texts = make_quoting_texts(short, 1000) + make_quoting_texts(long, 2000)
    texts = [
        generate_words(2, 30) + short + generate_words(3, 30),
        generate_words(4, 7) + short + generate_words(5, 70),
        short,
        generate_words(6, 40) + short[:49] + generate_words(7, 40),
        long + generate_words(8, 10),
        generate_words(9, 3) + long,
        generate_words(10, 5) + replace_words(long, 60, 130),
    ]
    rows_by_id = index_by_id(
        remove_duplicate_passages(documents(spark, map(" ".join, older_texts + texts)))
    )
    removed = {
        id: [tuple(span.values()) for span in row["removed"]]
        for id, row in rows_by_id.items()
    }
    n = len(older_texts)
    assert {id - n: spans for id, spans in removed.items() if spans} == {
        1: [(7, 57, n)],
        2: [(0, 50, n)],
        5: [(3, 203, n + 4)],
        6: [(5, 205, n + 4)],
    }
    assert {id - n for id, row in rows_by_id.items() if row["shares_passage"]} == {
        0,
        1,
        2,
        4,
        5,
        6,
    }


def test_removes_near_duplicates_when_older_documents_contain_all_shared_shingles(
    spark, monkeypatch
):
    monkeypatch.setattr("marquee.llm.rare_shingles._GROUP_BYTES", 2**15)
    short = generate_words(0, 50)
    long = generate_words(1, 200)
    chained = generate_words(2, 50)
    older_texts = (
        make_quoting_texts(short, 1000)
        + make_quoting_texts(long, 2000)
        + make_quoting_texts(chained, 3000)
    )
    texts = [
        generate_words(3, 30) + short + generate_words(4, 30),
        long,
        generate_words(5, 5) + replace_words(long, 25, 75, 125, 175),
        replace_words(long, *range(0, 200, 12)),
        replace_words(chained, 15),
        replace_words(chained, 35),
        chained,
        *(
            generate_words(100 + pos, pos) + replace_words(short, pos)
            for pos in range(5, 45)
        ),
    ]
    rows_by_id = index_by_id(
        remove_duplicate_passages(documents(spark, map(" ".join, older_texts + texts)))
    )
    removed = {
        id: [tuple(span.values()) for span in row["removed"]]
        for id, row in rows_by_id.items()
    }
    n = len(older_texts)
    expected = {2: [(5, 205, n + 1)], 6: [(0, 50, n + 4)]}
    expected |= {pos + 2: [(pos, pos + 50, n)] for pos in range(5, 45)}
    assert {id - n: spans for id, spans in removed.items() if spans} == expected
    flagged_ids = {id - n for id, row in rows_by_id.items() if row["shares_passage"]}
    assert flagged_ids == {0, 1, 4, 5, *expected}


def test_candidate_pairs_scale_linearly_for_shared_passage_below_min_length(
    spark, monkeypatch
):
    monkeypatch.setattr("marquee.llm.rare_shingles._GROUP_BYTES", 2**14)
    original_aligned = passages._aligned
    pair_counts = []

    def aligned_spy(pairs, rules):
        pair_counts[-1] += pairs.count()
        return original_aligned(pairs, rules)

    monkeypatch.setattr(passages, "_aligned", aligned_spy)
    for n_docs in (150, 450):
        pair_counts.append(0)
        texts = [
            generate_words(n + 1, 9 + n % 46)
            + generate_words(0, 47)
            + generate_words(n + 1000, 9)
            for n in range(n_docs)
        ]
        assert passages.find_duplicate_passages(
            documents(spark, map(" ".join, texts))
        ).isEmpty()
    assert 0 < pair_counts[1] < 4 * pair_counts[0]


def test_key_context_is_independent_of_group_and_rarer_shingles(spark, monkeypatch):
    monkeypatch.setattr("marquee.llm.rare_shingles._GROUP_BYTES", 2**12)
    texts = [
        [f"opening{n // 2}"] + generate_words(0, 49) + generate_words(n + 1, 20 + n)
        for n in range(40)
    ]
    null_settled_expr = (
        "CAST(NULL AS ARRAY<STRUCT<opens BIGINT, closes BIGINT>>) AS settled"
    )
    docs = documents(spark, map(" ".join, texts)).selectExpr("*", null_settled_expr)
    doc_ids_by_key, contexts_by_key = {}, {}
    for row in build_passage_keys(docs, 5, 46, 0.8).collect():
        doc_ids_by_key.setdefault(row.key, set()).add(row.doc_id)
        contexts_by_key.setdefault(row.key, set()).add(row.context)
    assert {
        len(contexts_by_key[key])
        for key in doc_ids_by_key
        if len(doc_ids_by_key[key]) == len(texts)
    } == {1}


def test_windows_are_not_left_in_scratch_dir(spark):
    texts = [" ".join(generate_words(n, 20_000)) for n in range(10)]
    with scratch_scope(spark):
        assert passages.find_duplicate_passages(documents(spark, texts)).isEmpty()
        scratch_bytes = sum(
            file.stat().st_size
            for file in Path(get_scratch_dir(spark)).rglob("*.parquet")
        )
    assert 0 < scratch_bytes < sum(map(len, texts)) / 20


def test_hot_key_handling_does_not_change_window_pairs(spark, monkeypatch):
    texts = [
        generate_words(n + 1, n % 40)
        + generate_words(0, 60) * 2
        + generate_words(n // 2 + 1000, 60)
        for n in range(300)
    ]
    docs = documents(spark, map(" ".join, texts))
    window_columns = ["centre", "before", "after"]
    columns = [
        "doc_id",
        "source_id",
        *window_columns,
        *(f"source_{column}" for column in window_columns),
    ]
    baseline_pairs = passages._pair_windows_by_signature(docs, PassageDedupConfig())
    monkeypatch.setattr(
        passages, "hot_keys", partial(passages.hot_keys, hot_key_rows=1)
    )
    hot_key_pairs = passages._pair_windows_by_signature(docs, PassageDedupConfig())
    assert (
        baseline_pairs.filter("hot IS NOT NULL").isEmpty()
        and not hot_key_pairs.filter("hot IS NOT NULL").isEmpty()
    )
    assert values(hot_key_pairs, *columns) == values(baseline_pairs, *columns)


def test_removes_duplicate_when_first_and_last_matching_documents_have_too_few_shingles(
    spark, monkeypatch
):
    monkeypatch.setattr(passages, "_LOTS", (1,))
    monkeypatch.setattr(passages, "_SHARE_ROWS", 2)
    duplicated = [generate_words(seed, 50) for seed in range(8)]
    # Synthetic texts with a passage fragment next to a long run of one repeated word.
    halves = [
        text
        for p in duplicated
        for text in (["la"] * 60 + p[:30], p[26:] + ["lo"] * 60)
    ]
    edges = [
        text for p in duplicated for text in (["la"] * 60 + p[:4], p[46:] + ["lo"] * 60)
    ]
    texts = halves + duplicated * 2 + halves + edges * 6
    no_voting_config = PassageDedupConfig(min_votes=7)
    rows_by_id = index_by_id(
        remove_duplicate_passages(
            documents(spark, map(" ".join, texts)), no_voting_config
        )
    )
    for source_id in range(len(halves), len(halves) + len(duplicated)):
        assert rows_by_id[source_id]["removed"] == []
        spans = rows_by_id[source_id + len(duplicated)]["removed"]
        assert [tuple(span.values()) for span in spans] == [(0, 50, source_id)]


def test_verification_is_independent_of_adjacent_candidate():
    shingles = np.arange(46, dtype=np.uint32)
    sources = [np.where(shingles < 43, shingles, shingles + 100), shingles + 43]
    candidates = pa.record_batch(
        {
            "doc_id": [2, 3],
            "source_id": [0, 1],
            "first": [0, 0],
            "own": [shingles.tobytes(), (shingles + 200).tobytes()],
            "source": [source.tobytes() for source in sources],
        }
    )
    assert passages._verified(candidates[:1], PassageDedupConfig()).to_pylist() == []
    assert passages._verified(candidates, PassageDedupConfig()).to_pylist() == []


def test_aligned_row_count_does_not_exceed_pair_count_for_repetitive_passages(
    spark, monkeypatch
):
    original_aligned, counts = passages._aligned, []

    def aligned_spy(pairs, rules):
        aligned_df = original_aligned(pairs, rules)
        counts.append((pairs.count(), aligned_df.count()))
        return aligned_df

    monkeypatch.setattr(passages, "_aligned", aligned_spy)
    # Synthetic texts with a long run of one repeated word or phrase.
    runs = [
        ["la"] * (100 + 7 * n) if n % 2 else generate_words(0, 30) * (4 + n)
        for n in range(12)
    ]
    texts = [
        generate_words(n + 1, 3 * n) + run + generate_words(n + 100, 20)
        for n, run in enumerate(runs)
    ]
    docs = documents(spark, map(" ".join, texts))
    rows_by_id = index_by_id(
        remove_duplicate_passages(docs, PassageDedupConfig(min_votes=7))
    )
    removed = {
        id: [tuple(span.values()) for span in row["removed"]]
        for id, row in rows_by_id.items()
    }
    expected = {n: [(3 * n, 3 * n + len(runs[n]), n % 2)] for n in range(2, 12)}
    assert removed == {0: [], 1: []} | expected
    assert counts and all(n_rows <= n_pairs for n_pairs, n_rows in counts)


def make_bundle_batch(
    cases: list[tuple[list[int], list[int], list[tuple]]],
) -> pa.RecordBatch:
    """Build one bundle per (doc shingles, source shingles, bands), with its index as doc_id."""
    fields = ("first", "end", "source_first", "source_end", "shift", "last_shift")
    return pa.RecordBatch.from_pylist(
        [
            {
                "doc_id": doc_id,
                "source_id": -1,
                "members": [dict(zip(fields, band)) for band in bands],
                "own": {
                    "start": 0,
                    "part": np.array(doc_shingles, np.uint32).tobytes(),
                },
                "source": {
                    "start": 0,
                    "part": np.array(source_shingles, np.uint32).tobytes(),
                },
            }
            for doc_id, (doc_shingles, source_shingles, bands) in enumerate(cases)
        ]
    )


def get_word_and_start_positions(batches: Iterable[pa.RecordBatch]) -> list[set]:
    rows = [row for batch in batches for row in batch.to_pylist()]
    return [
        {
            (row["doc_id"], pos)
            for row in rows
            for pos in range(row[start_col], row[end_col])
        }
        for start_col, end_col in (("first", "end"), ("opens", "closes"))
    ]


REPEATED_SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(0, 7), min_size=1, max_size=6), st.integers(1, 6)),
    min_size=1,
    max_size=4,
).map(
    lambda runs: [
        shingle for pattern, n_repeats in runs for shingle in pattern * n_repeats
    ]
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(REPEATED_SEQUENCES, REPEATED_SEQUENCES), min_size=1, max_size=3),
    st.integers(3, 9),
    st.sampled_from([0.5, 0.8, 1.0]),
)
def test_band_search_matches_brute_force_over_all_shifts(pairs, min_words, similarity):
    config = PassageDedupConfig(min_words, 2, similarity)
    all_shifts = [
        {
            "doc_id": doc_id,
            "first": max(-shift, 0),
            "own": np.array(doc_shingles[max(-shift, 0) :], np.uint32).tobytes(),
            "source": np.array(source_shingles[max(shift, 0) :], np.uint32).tobytes(),
        }
        for doc_id, (doc_shingles, source_shingles) in enumerate(pairs)
        for shift in range(1 - len(doc_shingles), len(source_shingles))
    ]
    expected = passages._verified(pa.RecordBatch.from_pylist(all_shifts), config)
    cases = [(a, b, [(0, len(a), 0, len(b), 1 - len(a), len(b) - 1)]) for a, b in pairs]
    actual = passages._search_bundles(make_bundle_batch(cases), config)
    assert get_word_and_start_positions(actual) == get_word_and_start_positions(
        [expected]
    )


def test_verifies_few_shifts_for_long_repeated_run(monkeypatch):
    original_verified = passages._verified
    candidate_counts = []

    def verified_spy(candidates, rules):
        candidate_counts.append(len(candidates))
        return original_verified(candidates, rules)

    monkeypatch.setattr(passages, "_verified", verified_spy)
    doc_shingles = [1, 2] + [0] * 1000 + [3, 4]
    source_shingles = [5] + [0] * 100 + [6]
    bundles = make_bundle_batch(
        [
            (
                doc_shingles,
                source_shingles,
                [(0, len(doc_shingles), 0, len(source_shingles), -1000, 100)],
            )
        ]
    )
    word_positions, start_positions = get_word_and_start_positions(
        passages._search_bundles(bundles, PassageDedupConfig())
    )
    assert word_positions == {(0, pos) for pos in range(2, 1006)}
    assert start_positions == {(0, pos) for pos in range(2, 957)}
    assert sum(candidate_counts) < 50
