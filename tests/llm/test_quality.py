import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tillhouse.llm import queries
from tillhouse.llm.quality import score_document_quality, filter_by_quality
from tillhouse.llm.robust_scatter import chi_square_quantile, fit_scatter


def compute_expected_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def test_metrics_for_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_rows() + [
        (60, "a " * 8),
        (61, "a " * 9),
        (62, "x\n \n \nx\nx\r\n#|\n#|"),
    ]
    rows += [
        (63, f"{generate_text(9, 1)} {generate_text(80, 2)} {generate_text(9, 1)}"),
        (64, generate_text(40, 9), None, None),
    ]
    scored_df = score_document_quality(
        make_documents_df(
            spark, rows, clashing=["words", "group", "x", "row", "kept", "n_words"]
        )
    )
    actual = scored_df.collect()
    assert Counter(tuple(row[:7]) for row in actual) == Counter(
        (row[0], *compute_expected_metrics(row[1])) for row in rows
    )
    assert not any(row.kept for row in actual if row.base_failed)
    assert [row.kept for row in actual if row.doc_id == 64] == [True]
    assert not re.search(
        "Python|Arrow|Pandas", scored_df._jdf.queryExecution().executedPlan().toString()
    )


def test_scatter_estimates_are_robust_to_20_percent_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8, 0.0], [0.8, 1.0, -0.3], [0.0, -0.3, 2.0]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 4000)
    rows = np.concatenate(
        [
            inliers,
            rng.normal([6, -3, 3], 0.1, (1000, 3)),
            inliers + 100,
            np.ones((5, 3)),
        ]
    )
    groups = ["dirty"] * 5000 + ["moved"] * 4000 + ["flat"] * 5
    points_df = spark.createDataFrame(pa.table({"group": groups, "x": rows.tolist()}))
    models = {row.group: row for row in fit_scatter(points_df, [0.01] * 3).collect()}

    expected_precision = np.linalg.inv(np.cov(inliers.T))[np.triu_indices(3)].tolist()
    for group, offset in [("dirty", 0), ("moved", 100)]:
        assert models[group].centre == pytest.approx(np.add([1, 2, 3], offset), abs=0.1)
        assert models[group].precision == pytest.approx(expected_precision, rel=0.15)
    assert models["flat"].precision == pytest.approx([1e4, 0, 0, 1e4, 0, 1e4])


def test_group_fit_is_unaffected_by_slowly_converging_and_nan_groups(spark):
    rng = np.random.default_rng(1)
    groups = {
        "plain": rng.normal(size=(300, 2)),
        "slow": rng.standard_cauchy((300, 2)),
        "void": [[np.nan, 1.0]] * 3,
    }

    def fit_precision(*other_groups):
        rows = [
            {"group": name, "x": list(x)}
            for name in ("plain", *other_groups)
            for x in groups[name]
        ]
        models_df = fit_scatter(
            spark.createDataFrame(pa.Table.from_pylist(rows)),
            [0.01] * 2,
            tolerance=0.05,
        )
        return models_df.where("group = 'plain'").first().precision

    assert fit_precision("slow", "void") == pytest.approx(fit_precision(), rel=1e-9)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_outliers_are_detected_per_source(spark):
    def generate_markup(seed):
        return generate_text(150, seed).replace(" ", "<> ")

    rows = [
        (doc_id, generate_text(100 + doc_id, doc_id), "en", "news")
        for doc_id in range(40)
    ]
    rows += [
        (doc_id, generate_markup(doc_id), "en", "code") for doc_id in range(40, 80)
    ]
    outliers = [
        (80, generate_markup(80), "en", "news"),
        (81, generate_text(150, 81).upper(), "en", "news"),
        (0, "short", "en", "news"),
    ]
    documents_df = make_documents_df(
        spark, rows + outliers, clashing=["row", "document"]
    )
    filtered_df = filter_by_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert sorted(tuple(row[:4]) for row in filtered_df.collect()) == rows


def test_handles_input_with_no_valid_documents(spark):
    assert filter_by_quality(make_documents_df(spark, [])).count() == 0
    assert [
        row.kept
        for row in score_document_quality(
            make_documents_df(spark, [(1, None)])
        ).collect()
    ] == [False]


def test_quality_predictions_agree_with_held_out_labels(spark, sample_dir):
    predictions = dict(
        queries.quality_verdicts(spark, sample_dir)
        .where("n_words >= 20")
        .select("doc_id", "kept")
        .collect()
    )
    labels = [
        row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
        if row["doc_id"] in predictions
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]] == quality
                    for row in labels
                    if row["quality"] == quality
                ]
            )
            > 0.95
        )
