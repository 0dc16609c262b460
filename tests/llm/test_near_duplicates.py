import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tillhouse.llm import near_duplicates
from tillhouse.llm.arrays import RaggedArray, mix64
from tillhouse.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillhouse.llm.setsketch import SetSketch


def shingle_set(text):
    words = split_on_whitespace(lowercase_ascii(text))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(rows):
    shingle_sets = [shingle_set(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            for member in (merged_group := groups[left] | groups[right]):
                groups[member] = merged_group
    min_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return Counter(
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


def make_range_sketches(*bounds):
    """For each ``(start, end)`` in ``bounds``, build sketches of that slice of 400 disjoint element ranges."""
    elements = mix64(np.arange(400_000, dtype=np.uint64)).reshape(400, -1)
    subsets = (
        RaggedArray.of_lengths(elements[:, start:end].ravel(), [end - start] * 400)
        for start, end in bounds
    )
    return [SetSketch().of_sets(subset) for subset in subsets]


def test_merged_sketches_equal_sketch_of_union():
    left, right, singleton, empty, union = make_range_sketches(
        (0, 300), (200, 699), (699, 700), (0, 0), (0, 700)
    )
    assert (
        SetSketch.merge(SetSketch.merge(left, right), SetSketch.merge(singleton, empty))
        == union
    ).all()


@pytest.mark.parametrize(
    ("left", "right"),
    [((0, 700), (100, 800)), ((0, 3), (0, 4)), ((0, 300), (150, 500))],
)
def test_similarity_estimates_are_unbiased_with_no_false_negatives_at_threshold(
    left, right
):
    similarity = (left[1] - right[0]) / right[1]
    args = (
        *make_range_sketches(left, right),
        np.full(400, left[1]),
        np.full(400, right[1] - right[0]),
    )
    estimates = SetSketch().similarity(*args)
    assert (
        estimates.mean() == pytest.approx(similarity, abs=0.006)
        and estimates.std() < 0.035
    )
    assert (SetSketch().may_reach(0.75, *args) == (similarity >= 0.75)).all()


def generate_near_duplicates(count, first_id, seed):
    rng = random.Random(seed)
    base = generate_text(120, seed)
    return [
        (
            first_id + n,
            replace_words(base, rng.sample(range(120), rng.randint(0, 7)), n % 3),
        )
        for n in range(count)
    ]


def test_groups_match_brute_force_on_edge_cases_chains_and_large_cluster(spark):
    words = generate_text(400, 7).split()
    rows = make_edge_case_rows() + generate_near_duplicates(150, 1000, seed=8)
    rows += [
        (200 - step, " ".join(words[10 * step : 10 * step + 100])) for step in range(25)
    ]
    rows += [
        (300, "Only three WORDS"),
        (301, "only\tthree  words"),
        (302, "only three"),
        (None, "only three"),
    ]
    rows += [
        (310, "a b c d e f g h"),
        (311, "a b c d e f g"),
        (312, "a b c d e f"),
        (320, "É"),
        (321, "é"),
    ]
    docs_df = make_documents_df(
        spark, rows, clashing=["node", "row", "component_id", "kept", "digest"]
    )
    assert Counter(
        map(tuple, find_near_duplicate_groups(docs_df).collect())
    ) == brute_force_groups(rows)


def test_small_blocks_find_edges_missed_by_pivots(spark, monkeypatch):
    original_shared_buckets = near_duplicates._shared_buckets

    def shared_buckets_without_pivots(nodes, similarity):
        return original_shared_buckets(nodes, similarity).selectExpr(
            "bucket", "node", "-1 - pivot AS pivot"
        )

    monkeypatch.setattr(
        near_duplicates, "_shared_buckets", shared_buckets_without_pivots
    )
    rows = generate_near_duplicates(60, 0, seed=1) + generate_near_duplicates(
        20, 100, seed=2
    )
    actual = find_near_duplicate_groups(
        make_documents_df(spark, rows), SimilaritySettings(block_nodes=4)
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_groups(rows)


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text(100, 1)
    other_text = generate_text(100, 2)
    rows = [
        (3, text),
        (3, text),
        (5, replace_words(text, [9])),
        (None, text),
        (5, other_text),
        (7, None),
        (8, ""),
    ]
    docs_df = make_documents_df(spark, rows, clashing=["row", "document"])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(tuple(row[:2]) for row in deduped_df.collect()) == [
        (3, text),
        (5, other_text),
        (7, None),
        (8, ""),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0
