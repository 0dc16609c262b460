import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tillhouse.llm import passages, queries
from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.compact_windows import find_compact_windows, find_similar_spans
from tillhouse.llm.passages import (
    _partition_records_by_key,
    remove_repeated_passages,
    find_repeated_passages,
)


def cartesian_tree_nodes(values, left, right, min_width):
    if right - left + 1 < min_width:
        return []
    root = min(range(left, right + 1), key=values.__getitem__)
    left_nodes = cartesian_tree_nodes(values, left, root - 1, min_width)
    right_nodes = cartesian_tree_nodes(values, root + 1, right, min_width)
    return [*left_nodes, (left, root, right), *right_nodes]


@given(
    st.lists(st.lists(st.integers(1, 9), max_size=40), min_size=1, max_size=4),
    st.integers(1, 7),
)
@settings(deadline=None, database=None)
def test_compact_windows_match_cartesian_tree_nodes_of_at_least_min_width(
    rows, min_width
):
    trees = [
        cartesian_tree_nodes(values, 0, len(values) - 1, min_width) for values in rows
    ]
    expected = [(row, *node) for row, tree in enumerate(trees) for node in tree]
    assert (
        list(
            zip(*find_compact_windows(RaggedArray.of_rows(rows, np.uint32), min_width))
        )
        == expected
    )


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), max_size=20),
        min_size=1,
        max_size=3,
    )
)
@settings(deadline=None, database=None)
def test_returns_one_span_per_run_of_similar_passages(rows):
    def is_similar(pairs, start):
        left, right = map(set, zip(*pairs[start : start + 6]))
        return 100 * len(left & right) >= 75 * len(left | right)

    expected_rows = [
        row
        for row, pairs in enumerate(rows)
        for start in range(len(pairs) - 5)
        if is_similar(pairs, start) and not (start and is_similar(pairs, start - 1))
    ]
    sides = (
        RaggedArray.of_rows(
            [[pair[side] for pair in pairs] for pairs in rows], np.uint32
        )
        for side in (0, 1)
    )
    assert find_similar_spans(*sides, 6, 75)[0].tolist() == expected_rows


def make_unique_words(count, prefix):
    return " ".join(f"{prefix}w{i}" for i in range(count))


FIFTY = make_unique_words(50, "fifty")
SHORT = make_unique_words(49, "short")
LONG = make_unique_words(700, "long")
TEXTS_WITH_REPEATS = {
    100: f"{FIFTY} {make_unique_words(9, 'a')} {SHORT} {make_unique_words(230, 'b')} {LONG}",
    101: f"  {make_unique_words(250, 'c')}\n{FIFTY.upper()}\n\n{make_unique_words(5, 'd')} ",
    102: f"{make_unique_words(60, 'e')} {SHORT} {make_unique_words(60, 'f')}",
    103: f"{make_unique_words(33, 'g')} {replace_words(LONG, range(80, 700, 80))} {make_unique_words(20, 'h')}",
    104: LONG.replace("longw300 ", "longw300 put in ").replace("longw500 ", ""),
    105: f"{make_unique_words(80, 'i')} {make_unique_words(80, 'i')}",
    106: "spam " * 400,
    107: f"{make_unique_words(3, 'j')} {'spam ' * 90}{make_unique_words(3, 'k')}",
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [
        *make_edge_case_rows(),
        *TEXTS_WITH_REPEATS.items(),
        (101, TEXTS_WITH_REPEATS[101]),
        (None, LONG),
    ]
    return find_repeated_passages(
        make_documents_df(
            spark, rows, clashing=["spans", "edition", "document", "start"]
        )
    ).collect()


def test_removes_exact_edited_and_shifted_repeats_at_exact_word_offsets(found):
    assert Counter((row.doc_id, *span) for row in found for span in row.spans) == {
        (101, 250, 300, 100): 2,
        (103, 33, 733, 100): 1,
        (104, 0, 701, 100): 1,
        (107, 3, 93, 106): 1,
    }
    assert {(row.removed_words, row.text) for row in found if row.doc_id == 101} == {
        (50, f"  {make_unique_words(250, 'c')}\n{make_unique_words(5, 'd')} ")
    }


def test_rows_without_removed_passages_are_unchanged(found):
    unchanged_rows = [
        *make_edge_case_rows(),
        *((doc_id, TEXTS_WITH_REPEATS[doc_id]) for doc_id in (100, 102, 105, 106)),
        (None, LONG),
    ]
    assert Counter(
        (row.doc_id, row.text) for row in found if row.removed_words == 0
    ) == Counter(unchanged_rows)


def test_detects_exact_repeats_despite_earlier_partial_matches(spark):
    rng = random.Random(0)
    lines = [generate_text(rng.randint(6, 14), seed) for seed in range(4)]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=3 + doc_id // 20)))
        for doc_id in range(160)
    ]
    spans = {
        row.doc_id: row.spans
        for row in find_repeated_passages(make_documents_df(spark, rows)).collect()
    }

    first_doc_by_passage, repeat_count = {}, 0
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        for start in range(len(words) - 49):
            if (
                first_doc_by_passage.setdefault(
                    tuple(words[start : start + 50]), doc_id
                )
                < doc_id
            ):
                repeat_count += 1
                assert any(
                    span.start <= start and start + 50 <= span.end
                    for span in spans[doc_id]
                )
    assert repeat_count > 100


def get_shingles(words):
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def test_detects_near_duplicates_despite_earlier_partial_matches(spark):
    def make_fragments(text, prefix):
        return " ".join(
            f"{' '.join(shingle)} {prefix}x{i}"
            for i, shingle in enumerate(get_shingles(text.split()))
        )

    # Synthetic texts whose fragments appear either in 20 other documents or earlier in the source document.
    cross_doc_text = make_unique_words(300, "apart")
    same_doc_text = make_unique_words(150, "inside")
    rows = [(doc_id, make_fragments(cross_doc_text, doc_id)) for doc_id in range(20)]
    rows += [
        (20, cross_doc_text),
        (21, replace_words(cross_doc_text, range(25, 300, 50))),
    ]
    rows += [
        (22, f"{make_fragments(same_doc_text, 22)} {same_doc_text}"),
        (23, replace_words(same_doc_text, range(25, 150, 50))),
    ]
    actual = find_repeated_passages(make_documents_df(spark, rows)).collect()
    assert sorted((row.doc_id, *span) for row in actual for span in row.spans) == [
        (21, 0, 300, 20),
        (23, 0, 150, 22),
    ]


def test_spans_for_edited_copies_of_frequent_lines_match_brute_force(spark):
    rng = random.Random(1)
    lines = [make_unique_words(rng.randint(8, 14), f"line{i}") for i in range(40)]
    originals = [" ".join(rng.sample(lines, 12)) for _ in range(15)]
    copies = [
        replace_words(text, range(20, len(text.split()), 50), seed)
        for seed, text in enumerate(originals)
    ]
    rows = list(enumerate([*lines, *originals, *copies]))
    spans = {
        row.doc_id: row.spans
        for row in find_repeated_passages(make_documents_df(spark, rows)).collect()
    }

    seen_passages, docs_with_repeats = [], 0
    for doc_id, text in rows:
        shingles, matched_positions = get_shingles(text.split()), set()
        doc_passages = [
            set(shingles[start : start + 46]) for start in range(len(shingles) - 45)
        ]
        for start, passage in enumerate(doc_passages):
            for other in (
                other
                for other in seen_passages
                if 100 * len(passage & other) >= 75 * (92 - len(passage & other))
            ):
                shared_positions = [
                    pos for pos in range(start, start + 46) if shingles[pos] in other
                ]
                matched_positions.update(
                    range(shared_positions[0], shared_positions[-1] + 5)
                )
        starts = [
            start
            for start in matched_positions
            if matched_positions.issuperset(range(start, start + 50))
        ]
        removed_positions = {
            pos for span in spans[doc_id] for pos in range(span.start, span.end)
        }
        assert removed_positions == {
            pos for start in starts for pos in range(start, start + 50)
        }
        seen_passages, docs_with_repeats = (
            seen_passages + doc_passages,
            docs_with_repeats + bool(starts),
        )
    assert docs_with_repeats >= 15


def test_removed_passage_remains_the_source_of_its_exact_copies(spark):
    # The synthetic edits are placed so that each quotation contains two and is less than 75% similar to the original.
    near_duplicate = replace_words(
        LONG, [pos + gap for pos in range(100, 600, 120) for gap in (0, 40)]
    )
    quotations = [
        " ".join(near_duplicate.split()[pos - 5 : pos + 45])
        for pos in range(100, 600, 120)
    ]
    actual = find_repeated_passages(
        make_documents_df(spark, list(enumerate([LONG, near_duplicate, *quotations])))
    ).collect()
    assert sorted((row.doc_id, *span) for row in actual for span in row.spans) == [
        (1, 0, 700, 0),
        *((doc_id, 0, 50, 1) for doc_id in range(2, 7)),
    ]


def test_query_removes_all_exact_repeats_in_sample_without_false_positives(
    spark, sample_dir, sample_texts
):
    def get_ngrams(words, n):
        return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]

    spans = dict(
        queries.repeated_passages(spark, sample_dir).select("doc_id", "spans").collect()
    )
    seen_hashes, seen_shingles = set(), set()
    for doc_id, text in sorted(sample_texts.items()):
        words = split_on_whitespace(lowercase_ascii(text))
        passage_hashes = list(map(hash, get_ngrams(words, 50)))
        for start in (
            start
            for start, passage_hash in enumerate(passage_hashes)
            if passage_hash in seen_hashes
        ):
            assert any(
                span.start <= start and start + 50 <= span.end for span in spans[doc_id]
            )
        for span in spans[doc_id]:
            assert (
                np.mean(
                    [
                        shingle in seen_shingles
                        for shingle in get_ngrams(words[span.start : span.end], 5)
                    ]
                )
                >= 0.75
            )
        seen_hashes.update(passage_hashes)
        seen_shingles.update(get_ngrams(words, 5))
    assert any(spans.values())


def test_removal_preserves_schema_and_drops_fully_duplicated_documents(spark):
    rows = [(1, LONG), (2, f" {LONG}\n"), (3, f"é {LONG} end"), (4, None), (5, " ")]
    documents_df = make_documents_df(
        spark, rows, clashing=["spans", "rest", "document"]
    )
    deduplicated_df = remove_repeated_passages(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert sorted(
        (row.doc_id, row.text, row.n_chars, row.spans)
        for row in deduplicated_df.collect()
    ) == [
        (1, LONG, len(LONG), "extra"),
        (3, "é end", 5, "extra"),
        (4, None, 0, "extra"),
        (5, " ", 1, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_partitioning_is_balanced_and_colocates_equal_keys(spark):
    def extract_keys(batch):
        return {"key": batch["id"].to_numpy() // 2}

    partitions = _partition_records_by_key(
        spark.range(-300, 300), extract_keys, "key long"
    )
    counts = [
        Counter(row.key for row in partition_df.collect())
        for partition_df in partitions
    ]
    assert sum(counts, Counter()) == dict.fromkeys(range(-150, 150), 2)
    assert len(counts) > 1 and {len(key_counts) for key_counts in counts} == {
        300 // len(counts)
    }


def test_common_passage_does_not_generate_quadratic_candidate_pairs(spark, monkeypatch):
    # Synthetic texts. Each line precedes the common passage in two documents, with different words in between.
    common_passage = make_unique_words(60, "common")
    candidate_counts = []
    original_verified = passages._verified

    def verified_spy(df, *args):
        candidate_counts.append(df.count())
        return original_verified(df, *args)

    rows = [(0, f"{'spam ' * 60}{common_passage}"), (1, "spam " * 60)]
    rows += [
        (
            n,
            f"{make_unique_words(12, f'line{n // 2}')} {make_unique_words(4, f'own{n}')} {common_passage}",
        )
        for n in range(2, 202)
    ]
    # The last source has one extra word, so it only matches when aligned on a shingle of the common passage.
    opening = make_unique_words(9, "opening")
    rows += [
        (300, f"{opening} x y {common_passage}"),
        (301, f"{opening} z {common_passage}"),
    ]
    monkeypatch.setattr(passages, "_verified", verified_spy)
    actual = find_repeated_passages(make_documents_df(spark, rows)).collect()
    assert sorted((row.doc_id, *span) for row in actual for span in row.spans) == [
        (1, 0, 60, 0),
        *((doc_id, 16, 76, 0) for doc_id in range(2, 202)),
        (300, 11, 71, 0),
        (301, 0, 70, 0),
    ]
    assert max(candidate_counts) < 20 * len(rows)


@given(
    st.lists(
        st.lists(st.integers(0, 5), min_size=4, max_size=20), min_size=1, max_size=3
    )
)
@settings(deadline=None, database=None)
def test_shingle_count_bounds_match_distinct_counts_of_enclosing_passages(rows):
    distinct_counts = [
        [
            len(set(row[start : start + 4]))
            for start in range(max(pos - 3, 0), min(pos, len(row) - 4) + 1)
        ]
        for row in rows
        for pos in range(len(row))
    ]
    min_counts, max_counts = passages.shingle_count_bounds(
        RaggedArray.of_rows(rows, np.uint32), 4
    )
    assert (min_counts.tolist(), max_counts.tolist()) == (
        list(map(min, distinct_counts)),
        list(map(max, distinct_counts)),
    )


def test_finds_all_anchors_in_a_full_batch_with_bounded_memory():
    rng = np.random.default_rng(0)
    rule = passages.PassageRule()

    def make_span_row(doc_id):
        hash_halves = {
            name: rng.bytes(4 * 301) for name in ("shingles", "upper_halves")
        }
        shingle_stats = {
            "holders": rng.integers(2, 99, 301).tobytes(),
            "fewest": np.full(301, 46, np.int16).tobytes(),
        }
        removed_spans = (
            [{"start": doc_id % 200, "end": doc_id % 200 + 60}] if doc_id % 3 else None
        )
        return (
            {
                "doc_id": doc_id,
                "edition": 0,
                "first": 0,
                "last": 255,
                "cut": removed_spans,
            }
            | hash_halves
            | shingle_stats
        )

    batch = pa.RecordBatch.from_pylist(list(map(make_span_row, range(380))))
    tracemalloc.start()
    try:
        anchors = pa.record_batch(passages._find_anchors(batch, rule))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    per_row_anchors = [
        pa.record_batch(passages._find_anchors(batch.take([row]), rule))
        for row in range(len(batch))
    ]
    assert all(map(len, per_row_anchors)) and anchors.equals(
        pa.concat_batches(per_row_anchors)
    )
    assert peak_bytes < 16 * batch.nbytes
