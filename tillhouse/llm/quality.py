"""Quality filtering of documents whose text statistics are outliers for their language and source.

Implemented entirely in Spark SQL; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    expr,
    length,
    lit,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.robust_scatter import (
    chi_square_quantile,
    fit_scatter,
    with_distances,
)
from tillhouse.llm.rows import with_row_identity, row_identity
from tillhouse.llm.words import WHITE_SPACE
from tillhouse.operators.lookup import lookup
from tillhouse.scratch import materialize

MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
_REPEAT_WINDOW = 8
_CONTENT_COLUMNS = ("text", "lang", "source")
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each variance-stabilised feature to its minimum standard deviation on that scale. Most documents have no
# symbols or repeats at all, so without these floors a single occurrence would make a document an outlier.
FEATURES = {
    "ln(word_chars / n_words)": 0.07,
    "ln(n_distinct_words) / ln(n_words)": 0.03,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.18,
    "asin(sqrt(n_repeat_words / n_words))": 0.18,
}


def score_document_quality(documents: DataFrame, coverage: float = 0.9999) -> DataFrame:
    """Return each document's counts (see ``text_statistics``), ``base_failed``, ``kept`` and ``distance``.

    Documents with fewer than 20 words, or over 30% repeated words, fail the base rules and get a null distance. A model
    is fitted to the rest per language and source, and they are kept if they lie within the Mahalanobis distance that
    contains the fraction ``coverage`` of a normal distribution.

    Null text has no words, and a null language or source is an ordinary grouping value. A document alone in its group
    is never an outlier. Duplicate rows are each counted, null ids are passed through, and other columns are ignored.
    """
    return _evaluate_quality(documents, coverage).select(
        "row.doc_id", *_COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def filter_by_quality(documents: DataFrame, coverage: float = 0.9999) -> DataFrame:
    """Return the rows that ``score_document_quality`` marks as ``kept``, with all their original columns."""
    rejected_df = (
        _evaluate_quality(documents, coverage)
        .where("NOT kept")
        .select("row")
        .distinct()
    )
    return lookup(
        with_row_identity(documents, *_CONTENT_COLUMNS),
        rejected_df,
        "row",
        how="left_anti",
    ).select("document.*")


def text_statistics(texts_df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with counts computed over the full text.

    ``word_chars`` counts the code points in words, and ``n_symbols`` those among ``#*$%&|<>``. ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated 8-gram.
    """
    text, lines = col("text"), col("lines")

    def count_chars(char_class: str) -> Column:
        return length(text) - length(regexp_replace(text, f"[{char_class}]+", ""))

    df = texts_df.withColumn("text", coalesce(text, lit(""))).withColumns(
        {
            "words": array_remove(split(text, f"[{WHITE_SPACE}]+"), ""),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
            ),
        }
    )
    df = df.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
    counts = {
        "n_words": size("words"),
        "n_distinct_words": size(array_distinct("hashes")),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": col("n_repeat_words"),
    }
    other_cols = texts_df.drop("text").columns
    return _with_repeat_count(df).select(
        *other_cols, *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _with_repeat_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``. Each step is a separate column so it is evaluated once per row, not per array element."""
    df = df.withColumn("runs", col("hashes"))
    width = 1
    while width < _REPEAT_WINDOW:
        ngram_hashes = f"zip_with(runs, slice(runs, {width + 1}, size(runs)), (head, tail) -> xxhash64(head, tail))"
        df = df.withColumn(
            "runs", expr(f"slice({ngram_hashes}, 1, greatest(size(runs) - {width}, 0))")
        )
        width *= 2
    sorted_ngrams = "sort_array(transform(runs, (run, start) -> named_struct('run', run, 'start', start)))"
    is_duplicate = "(this, place) -> this.run = get(placed, place - 1).run OR this.run = get(placed, place + 1).run"
    covered = f"zip_with(starts, slice(starts, 2, size(starts)), (this, next) -> least(next - this, {_REPEAT_WINDOW}))"
    return (
        df.withColumn(
            "placed",
            expr(
                f"if(size(array_distinct(runs)) < size(runs), {sorted_ngrams}, array())"
            ),
        )
        .withColumn("starts", expr(f"sort_array(filter(placed, {is_duplicate}).start)"))
        .withColumn(
            "n_repeat_words",
            expr(f"aggregate({covered}, 0L, (total, count) -> total + count)"),
        )
    )


def _evaluate_quality(documents: DataFrame, coverage: float) -> DataFrame:
    texts_df = documents.select(
        row_identity(*_CONTENT_COLUMNS), struct("lang", "source").alias("group"), "text"
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    features = when(~base_failed, array(*map(expr, FEATURES)))
    features_df = materialize(
        text_statistics(texts_df).withColumns(
            {"base_failed": base_failed, "x": features}
        )
    )
    models = fit_scatter(
        features_df.where("NOT base_failed").select("group", "x"),
        list(FEATURES.values()),
    )
    is_inlier = col("squared_distance") <= chi_square_quantile(coverage, len(FEATURES))
    result_cols = {
        "kept": ~col("base_failed") & is_inlier,
        "distance": sqrt("squared_distance"),
    }
    return with_distances(features_df, models, len(FEATURES)).withColumns(result_cols)
