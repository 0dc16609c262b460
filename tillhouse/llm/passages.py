"""Remove passages that are exact or near duplicates of a passage in a document with a lower id.

1. For each of several hash functions, group a text's passages by min-hash into compact windows.
2. Pair each window with the earliest window that has the same min-hash. This keeps the number of pairs linear, rather
   than quadratic, in the number of documents that share a passage.
3. Run an interval join over the paired windows to find passages that match the same position in the same earlier
   document under enough hash functions. Verify these candidates by comparing their shingles.
4. The earliest window may belong to a document that shares only a fragment, so match passages whose min-hashes all
   occur elsewhere again, by their full content. A passage already marked for removal still counts as a source.
5. Shared fragments can also mask near duplicates, so build a shingle index of the passages with enough min-hashes that
   occur elsewhere. Compare each remaining passage with all earlier occurrences of its rarest shingles (its anchors),
   using enough anchors that any similar passage must contain one (prefix filtering). After the first few occurrences,
   skip sources that cannot remove more words or have too many or too few distinct shingles to be similar.

Between the first step and the final removal, texts are processed in blocks of passages, so that long or frequently
quoted documents do not cause task skew. A passage is identified by the position of its first word. Windows, passages
and shingles stay packed in their block rows and are matched by key through a ``KeyedAggregation``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.arrays import (
    Batches,
    RaggedArray,
    map_batches,
    map_partitions,
    mix64,
    columns_to_numpy,
    is_run_start,
    concat_ranges,
    run_bounds,
)
from tillhouse.llm.compact_windows import (
    find_compact_windows,
    count_interval_coverage,
    count_distinct_shingles,
    shingle_count_bounds,
    find_similar_spans,
)
from tillhouse.llm.tallies import (
    Records,
    KeyedAggregation,
    bucket_count,
    with_bundle_id,
)
from tillhouse.llm.words import WHITE_SPACE, ngram_hashes, word_hashes
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.operators.numbering import top_n_per_group
from tillhouse.scratch import Materializer, work_tables, materialize

_BLOCK_SIZE = 256
# Shuffled windows and shingles are larger than the texts, so they are joined in parts, with one on disk at a time.
_JOIN_PARTS = 3
# Sources to try per shingle before trying all of them. This avoids most pairs in a large cluster of near duplicates.
_INITIAL_SOURCE_LIMIT = 16
# Approximate number of rows on each side of a tile when pairing the occurrences of a shingle.
_TILE_SIZE = 512
# Passages processed at once during anchor selection, which needs a few hundred times the memory of its input.
_ANCHOR_BATCH_PASSAGES = 4096
# ``edition`` is a hash of the text, which distinguishes different texts with the same id.
_TEXT_KEY = ("doc_id", "edition")
_TEXT_BLOCK_KEY = (*_TEXT_KEY, "block")
_TEXT_KEY_EXPRS = ("bigint(doc_id) AS doc_id", "hash(text) AS edition")
_WINDOWS_SCHEMA = "doc_id long, edition int, block int, keys binary, centres binary, firsts binary, lasts binary"
_CANDIDATES_SCHEMA = (
    "doc_id long, edition int, block int, first int, last int, source_id long, source_edition int, shift int, "
    "partly boolean"
)
_SPANS_SCHEMA = "doc_id long, edition int, source_id long, start long, end long"
_TARGETS_SCHEMA = (
    "doc_id long, edition int, block int, first int, last int, shingles binary, upper_halves binary, holders binary, "
    "fewest binary"
)
_ANCHORS_SCHEMA = "doc_id long, edition int, key long, place int, first int, last int, start long, end long, least long, most long"

# Sentinel ``seeker_id`` for source-only records. No document id is lower.
_NO_QUERY_DOC_ID = np.iinfo(np.int64).min
_EARLIEST_WINDOW_AGG = KeyedAggregation(
    {
        "key": np.int64,
        "source_id": np.int64,
        "source_edition": np.int32,
        "centre": np.int32,
        "latest_id": np.int64,
    },
    {"latest_id": np.maximum},
    lambda local, merged: merged["source_id"] < merged["latest_id"],
    earliest=("source_id", "source_edition", "centre"),
)
_EARLIEST_PASSAGE_AGG = KeyedAggregation(
    {
        "key": np.int64,
        "rest_of_key": np.int64,
        "source_id": np.int64,
        "seeker_id": np.int64,
    },
    {"source_id": np.minimum, "seeker_id": np.maximum},
    lambda local, merged: merged["source_id"] < local["seeker_id"],
    keys=("key", "rest_of_key"),
)
_SHINGLE_FREQUENCY_AGG = KeyedAggregation(
    {
        "key": np.int64,
        "source_id": np.int64,
        "seeker_id": np.int64,
        "holders": np.int64,
        "fewest": np.int16,
    },
    {
        "source_id": np.minimum,
        "seeker_id": np.maximum,
        "holders": np.add,
        "fewest": np.minimum,
    },
    lambda local, merged: merged["source_id"] < local["seeker_id"],
)
_ANCHOR_SHINGLES_AGG = KeyedAggregation(
    {"key": np.int64, "wanted": np.int8},
    {"wanted": np.maximum},
    lambda local, merged: merged["wanted"] > local["wanted"],
)


@dataclass(frozen=True)
class PassageRule:
    """Two passages of ``min_words`` words are duplicates if their shingles reach a Jaccard similarity of ``percent``.

    Passages are aligned on a shared shingle and compared if ``min_hashes`` of their ``hashes`` min-hashes match, which
    has a probability of 99.5% at 75% similarity. Inserted or deleted words may offset them by up to ``drift`` positions.
    """

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 75
    hashes: int = 6
    min_hashes: int = 2
    drift: int = 8

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1

    def shingles(self, texts: pa.Array) -> RaggedArray:
        return ngram_hashes(word_hashes(texts), self.shingle_words)


def find_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return ``doc_id``, ``removed_words``, the removed ``spans`` and the remaining ``text`` for each row.

    A span covers the zero-based word range [``start``, ``end``) and records the lowest ``source_id`` it duplicates.
    Each word is removed with its trailing whitespace. Matching is case-insensitive for ASCII letters.

    Duplicates within a document, or between rows with the same id, are kept. Rows with a null id or null text are
    excluded from matching and returned unchanged. Other columns are ignored.
    """
    return _with_spans(documents.select("doc_id", "text"), rule).select(
        "doc_id",
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS removed_words"
        ),
        "spans",
        _remove_spans(col("document.text"), col("spans")).alias("text"),
    )


def remove_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Deduplicate ``text``, update ``n_chars`` if present, and drop rows that become blank. Other columns are kept."""
    has_spans = F.size("spans") > 0
    rows = _with_spans(documents, rule).withColumn(
        "rest", _remove_spans(col("document.text"), col("spans"))
    )
    deduplicated = col("document").withField("text", col("rest"))
    if "n_chars" in documents.columns:
        deduplicated = deduplicated.withField(
            "n_chars", length("rest").cast(documents.schema["n_chars"].dataType)
        )
    retained = when(~has_spans, array("document")).when(
        col("rest").rlike(f"[^{WHITE_SPACE}]"), array(deduplicated)
    )
    return rows.select(inline(retained))


def _with_spans(documents: DataFrame, rule: PassageRule) -> DataFrame:
    spans = _find_spans(
        documents.selectExpr(*_TEXT_KEY_EXPRS, "text").where("doc_id IS NOT NULL"), rule
    )
    rows = lookup(
        documents.selectExpr(*_TEXT_KEY_EXPRS, "struct(*) AS document"),
        spans,
        *_TEXT_KEY,
        how="left",
    )
    return rows.withColumn("spans", coalesce("spans", array()))


def _find_spans(texts: DataFrame, rule: PassageRule) -> DataFrame:
    with work_tables(texts.sparkSession) as persist:
        matches = _match_windows(texts, rule, persist)
        candidates = matches.where("source_id < doc_id")
        suspects = matches.where("source_id = doc_id AND NOT partly")

        full_hash_blocks = persist(_shingle_blocks(texts, matches, rule))
        blocks = full_hash_blocks.drop("upper_halves")
        near_spans = persist(_merge_spans(_verified(candidates, blocks, rule), rule))
        exact_spans = _find_exact_duplicates(
            suspects, near_spans, blocks, rule, persist
        )
        all_spans = persist(_merge_spans(near_spans.unionByName(exact_spans), rule))
        segments = persist(
            with_bundle_id(
                _with_overlapping_spans(
                    _extract_segments(matches.where("partly"), full_hash_blocks, rule),
                    all_spans,
                    rule,
                )
            )
        )
        all_spans = _add_near_duplicate_spans(
            all_spans, segments, blocks, rule, persist
        )
        sorted_spans = sort_array(
            collect_list(struct("start", "end", "source_id"))
        ).alias("spans")
        return materialize(all_spans.groupBy(*_TEXT_KEY).agg(sorted_spans))


def _match_windows(
    texts: DataFrame, rule: PassageRule, persist: Materializer
) -> DataFrame:
    """Run ``_join_intervals`` on all blocks, dropping the intermediate window tables as soon as it finishes."""
    with work_tables(texts.sparkSession) as persist_temp:
        blocks = persist_temp(
            with_bundle_id(map_batches(texts, _windows, _WINDOWS_SCHEMA, rule=rule))
        )
        aggregates = _run_aggregation(
            _EARLIEST_WINDOW_AGG,
            blocks,
            _window_records,
            length("firsts"),
            persist_temp,
        )
        join_fn = partial(_join_intervals, rule=rule)
        return persist(
            _EARLIEST_WINDOW_AGG.informed(
                blocks, aggregates, _window_records, join_fn, _CANDIDATES_SCHEMA
            ).distinct()
        )


def _run_aggregation(
    aggregation: KeyedAggregation,
    rows: DataFrame,
    to_records: Callable[[pa.RecordBatch], dict],
    size: Column,
    persist: Materializer,
) -> DataFrame:
    """Materialize the aggregation results for each bundle of ``rows``. ``size`` is the number of records per row."""
    records_per_part = (rows.agg(F.sum(size)).first()[0] or 0) // _JOIN_PARTS
    # Give each task two buckets of data: starting Python for each small file costs as much as processing it.
    num_buckets = bucket_count(rows, records_per_part)
    coalesced = rows.coalesce(bucket_count(rows, records_per_part // 2))
    parts = _partition_records_by_key(
        coalesced,
        to_records,
        aggregation.schema,
        partial(aggregation.packed, buckets=num_buckets),
    )
    return union_by_name(
        *(persist(aggregation.replies(part, num_buckets)) for part in parts)
    )


def _partition_records_by_key(
    rows: DataFrame,
    to_records: Callable[[pa.RecordBatch], dict],
    schema: str,
    pack: Callable[[pa.RecordBatch], Batches] = lambda records: [records],
) -> list[DataFrame]:
    """Partition the output of ``to_records`` by ``key`` and pack it. Each part is recomputed, not materialized."""

    def select_part(batches: Batches, part: int) -> Iterator[pa.RecordBatch]:
        for records in map(to_records, batches):
            indices = np.flatnonzero(records["key"] % _JOIN_PARTS == part)
            yield from pack(
                pa.record_batch(
                    {name: values[indices] for name, values in records.items()}
                )
            )

    return [
        map_partitions(rows, select_part, schema, part=part)
        for part in range(_JOIN_PARTS)
    ]


def _take_rows(batch: pa.RecordBatch, names: tuple[str, ...], rows: np.ndarray) -> dict:
    return {name: batch[name].take(rows) for name in names}


def _windows(batch: pa.RecordBatch, rule: PassageRule) -> dict:
    """Return each block's window ``keys``, with their ``centres`` and first and last passages as block offsets.

    A min-hash can recur many times in a repetitive text. Such windows are merged within each block.
    """
    shingles = rule.shingles(batch["text"])
    windows = []
    for multiplier in mix64(np.arange(1, rule.hashes + 1, dtype=np.uint64)) | np.uint64(
        1
    ):
        hashes = shingles.values * multiplier
        ranks = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        row, left, centre, right = find_compact_windows(
            RaggedArray(ranks, shingles.offsets), rule.width
        )
        key = hashes[shingles.offsets[row] + centre].view(np.int64)
        first, last = np.maximum(left, centre - rule.width + 1), np.minimum(
            centre, right - rule.width + 1
        )
        bounds = run_bounds(row, key, centre // _BLOCK_SIZE)
        windows.append(
            (
                *(column[bounds[:-1]] for column in (row, key, centre, first)),
                last[bounds[1:] - 1],
            )
        )
    row, key, centre, first, last = map(np.concatenate, zip(*windows, strict=True))
    block_counts = last // _BLOCK_SIZE - first // _BLOCK_SIZE + 1
    window = np.repeat(np.arange(len(row)), block_counts)
    block = concat_ranges(first // _BLOCK_SIZE, block_counts)
    order = np.argsort(row[window] << 32 | block, kind="stable")
    window, block = window[order], block[order]
    bounds, block_start = run_bounds(row[window], block), block * _BLOCK_SIZE
    columns = {
        "keys": mix64(key.view(np.uint64))[window],
        "centres": (centre[window] - block_start).astype(np.int16),
        "firsts": np.maximum(first[window] - block_start, 0).astype(np.uint8),
        "lasts": np.minimum(last[window] - block_start, _BLOCK_SIZE - 1).astype(
            np.uint8
        ),
    }
    blocks = _take_rows(batch, _TEXT_KEY, row[window[bounds[:-1]]]) | {
        "block": block[bounds[:-1]].astype(np.int32)
    }
    return blocks | {
        name: RaggedArray(values, bounds).to_binary()
        for name, values in columns.items()
    }


def _window_records(batch: pa.RecordBatch) -> dict:
    keys = RaggedArray.from_binary(batch["keys"], np.int64)
    centres = RaggedArray.from_binary(batch["centres"], np.int16)
    bundle, doc_id, edition, block = (
        np.repeat(column, keys.lengths)
        for column in columns_to_numpy(batch, "bundle", *_TEXT_BLOCK_KEY)
    )
    source = {
        "source_id": doc_id,
        "source_edition": edition,
        "centre": block * _BLOCK_SIZE + centres.values,
    }
    return {"bundle": bundle, "key": keys.values, "latest_id": doc_id, **source}


def _split_intervals_by_block(
    intervals: DataFrame, name: str = "block", shift: str = "0"
) -> DataFrame:
    """Split [``first``, ``last``] intervals so that each, offset by ``shift``, fits one block, stored in ``name``."""
    block_range = f"sequence(int(greatest(first + {shift}, 0) DIV {_BLOCK_SIZE}), int(greatest(last + {shift}, 0) DIV {_BLOCK_SIZE}))"
    bounds = {
        "first": expr(f"greatest(first, {name} * {_BLOCK_SIZE} - {shift})"),
        "last": expr(f"least(last, ({name} + 1) * {_BLOCK_SIZE} - 1 - {shift})"),
    }
    return (
        intervals.withColumn(name, explode(expr(block_range)))
        .withColumns(bounds)
        .where("first <= last")
    )


def _flatten_intervals(
    batch: pa.RecordBatch, name: str
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the list column ``name`` into its structs, their row indices, and block-relative ``first`` and ``last``."""
    structs = pa.RecordBatch.from_struct_array(batch[name].flatten())
    row = batch[name].value_parent_indices().to_numpy()
    block_start = batch["block"].to_numpy()[row] * _BLOCK_SIZE
    return (
        structs,
        row,
        *(bound - block_start for bound in columns_to_numpy(structs, "first", "last")),
    )


def _join_intervals(
    batch: pa.RecordBatch, shared: np.ndarray, earliest: Records, rule: PassageRule
) -> dict:
    """Return each block's candidates (one per source and shift) and suspects (where ``source_id`` is ``doc_id``).

    A suspect is a passage whose min-hashes all occur in other documents or, if ``partly`` is set, enough of them for a
    near duplicate. Each passage is in exactly one window per hash function, so intervals overlap only across functions.
    """
    centres = RaggedArray.from_binary(batch["centres"], np.int16)
    row = centres.owners[shared]
    first, last = (
        RaggedArray.from_binary(batch[name]).values[shared].astype(np.int64)
        for name in ("firsts", "lasts")
    )
    doc_id, edition, block = columns_to_numpy(batch, *_TEXT_BLOCK_KEY)
    match_counts = count_interval_coverage(row, first, last, (len(batch), _BLOCK_SIZE))
    suspects = match_counts >= rule.hashes
    edge_row, edge = np.nonzero(
        np.diff(match_counts >= rule.min_hashes, axis=1, prepend=False, append=False)
    )

    source_id, source_edition = earliest["source_id"], earliest["source_edition"]
    shift = earliest["centre"] - (block[row] * _BLOCK_SIZE + centres.values[shared])
    order = np.lexsort((shift, source_edition, source_id, row))
    order = order[(source_id < doc_id[row])[order]]
    row, first, last, source_id, source_edition, shift = (
        column[order] for column in (row, first, last, source_id, source_edition, shift)
    )
    is_group_start = is_run_start(row, source_id, source_edition) | (
        np.diff(shift, prepend=0) > rule.drift
    )
    is_shift_start = is_group_start | is_run_start(shift)
    group_id = np.cumsum(is_group_start) - 1
    shift_starts = np.flatnonzero(is_shift_start)
    has_enough_matches = (
        count_interval_coverage(
            group_id, first, last, (is_group_start.sum(), _BLOCK_SIZE)
        )
        >= rule.min_hashes
    )
    candidates = has_enough_matches[group_id[shift_starts]] & (
        count_interval_coverage(
            np.cumsum(is_shift_start) - 1, first, last, (len(shift_starts), _BLOCK_SIZE)
        )
        > 0
    )

    passage_mask = np.concatenate([candidates, suspects])
    selected = np.flatnonzero(passage_mask.any(axis=1))
    partial_rows = edge_row[::2]
    row = np.append(
        np.append(row[shift_starts], np.arange(len(batch)))[selected], partial_rows
    )
    first = np.append(passage_mask[selected].argmax(axis=1), edge[::2])
    last = (
        np.append(_BLOCK_SIZE - passage_mask[selected, ::-1].argmax(axis=1), edge[1::2])
        - 1
    )
    return _take_rows(batch, _TEXT_BLOCK_KEY, row) | {
        "first": (block[row] * _BLOCK_SIZE + first).astype(np.int32),
        "last": (block[row] * _BLOCK_SIZE + last).astype(np.int32),
        "source_id": np.append(
            np.append(source_id[shift_starts], doc_id)[selected], doc_id[partial_rows]
        ),
        "source_edition": np.append(
            np.append(source_edition[shift_starts], edition)[selected],
            edition[partial_rows],
        ),
        "shift": np.pad(
            np.append(shift[shift_starts], np.zeros_like(block))[selected],
            (0, len(partial_rows)),
        ),
        "partly": np.arange(len(row)) >= len(selected),
    }


def _shingle_blocks(
    texts: DataFrame, candidates: DataFrame, rule: PassageRule
) -> DataFrame:
    """Compute ``shingles`` for every target or source block that a candidate overlaps."""

    def extract_blocks(batch: pa.RecordBatch) -> dict:
        shingles = rule.shingles(batch["text"])
        blocks = RaggedArray.from_lists(batch["blocks"])
        starts = blocks.values.astype(np.int64) * _BLOCK_SIZE
        lengths = np.clip(
            shingles.lengths[blocks.owners] - starts, 0, _BLOCK_SIZE + rule.width - 1
        )
        slices = shingles.cut(blocks.owners, starts, lengths)
        return _take_rows(batch, _TEXT_KEY, blocks.owners) | {
            "block": blocks.values,
            "shingles": RaggedArray(
                slices.values.astype(np.uint32), slices.offsets
            ).to_binary(),
            "upper_halves": RaggedArray(
                (slices.values >> np.uint64(32)).astype(np.uint32), slices.offsets
            ).to_binary(),
        }

    sources = _split_intervals_by_block(candidates, "source_block", "shift").select(
        "source_id", "source_edition", "source_block"
    )
    required_blocks = (
        candidates.select(*_TEXT_BLOCK_KEY)
        .union(sources)
        .groupBy(*_TEXT_KEY)
        .agg(collect_set("block").alias("blocks"))
    )
    rows = texts.dropDuplicates(list(_TEXT_KEY)).join(required_blocks, list(_TEXT_KEY))
    return map_batches(
        rows,
        extract_blocks,
        "doc_id long, edition int, block int, shingles binary, upper_halves binary",
    )


def _verified(candidates: DataFrame, blocks: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the word spans [``start``, ``end``) of the candidate passages that meet the similarity threshold."""

    def verify(batch: pa.RecordBatch) -> dict:
        first, last, shift = columns_to_numpy(batch, "first", "last", "shift")
        target, source = (
            RaggedArray.from_binary(batch[name], np.uint32)
            for name in ("shingles", "source_shingles")
        )
        rows = np.arange(len(batch))
        source_start = (first + shift) % _BLOCK_SIZE
        lengths = np.clip(source.lengths - source_start, 0, last - first + rule.width)
        aligned = target.cut(rows, first % _BLOCK_SIZE, lengths), source.cut(
            rows, source_start, lengths
        )
        row, start, end = find_similar_spans(*aligned, rule.width, rule.percent)
        word_bounds = {
            "start": first[row] + start,
            "end": first[row] + end + rule.shingle_words,
        }
        return _take_rows(batch, (*_TEXT_KEY, "source_id"), row) | word_bounds

    source_keys = ("source_id", "source_edition", "source_block")
    pairs = lookup(
        _split_intervals_by_block(candidates, "source_block", "shift"),
        blocks,
        *_TEXT_BLOCK_KEY,
    )
    pairs = lookup(pairs, blocks.toDF(*source_keys, "source_shingles"), *source_keys)
    return map_batches(pairs, verify, _SPANS_SCHEMA)


def _merge_spans(spans: DataFrame, rule: PassageRule) -> DataFrame:
    """Merge overlapping or adjacent spans in each text, then drop those shorter than ``rule.min_words``."""
    window_spec = Window.partitionBy(*_TEXT_KEY).orderBy("start", "end")
    starts_new_span = col("start") > F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", starts_new_span)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy(*_TEXT_KEY, "span")
        .agg(
            F.min("source_id").alias("source_id"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .where(col("end") - col("start") >= rule.min_words)
        .drop("span")
    )


def _find_exact_duplicates(
    suspects: DataFrame,
    spans: DataFrame,
    blocks: DataFrame,
    rule: PassageRule,
    persist: Materializer,
) -> DataFrame:
    """Match suspects not covered by ``spans`` to the lowest earlier ``source_id`` with an exact copy, removed or not."""

    def build_duplicate_spans(
        batch: pa.RecordBatch, matched: np.ndarray, earliest: Records
    ) -> dict:
        row, start, query_doc_id = (
            column[matched] for column in _suspect_passages(batch)
        )
        duplicates = np.flatnonzero(earliest["source_id"] < query_doc_id)
        word_bounds = {
            "start": start[duplicates],
            "end": start[duplicates] + rule.min_words,
        }
        return (
            _take_rows(batch, _TEXT_KEY, row[duplicates])
            | {"source_id": earliest["source_id"][duplicates]}
            | word_bounds
        )

    covered = _split_intervals_by_block(
        spans.selectExpr(
            *_TEXT_KEY, "start AS first", f"end - {rule.min_words} AS last"
        )
    )
    covered = covered.groupBy(*_TEXT_BLOCK_KEY).agg(
        collect_list(struct("first", "last")).alias("cut")
    )
    to_records = partial(_passage_records, rule=rule)
    with work_tables(suspects.sparkSession) as persist_temp:
        rows = persist_temp(
            with_bundle_id(
                _extract_segments(suspects, blocks, rule).join(
                    covered, list(_TEXT_BLOCK_KEY), "left"
                )
            )
        )
        aggregates = _run_aggregation(
            _EARLIEST_PASSAGE_AGG,
            rows,
            to_records,
            expr("last - first + 1"),
            persist_temp,
        )
        queries = rows.where(
            "cut IS NULL OR NOT exists(cut, run -> run.first <= first AND last <= run.last)"
        )
        return persist(
            _EARLIEST_PASSAGE_AGG.informed(
                queries, aggregates, to_records, build_duplicate_spans, _SPANS_SCHEMA
            )
        )


def _suspect_passages(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's row index, start and document id (``_NO_QUERY_DOC_ID`` if ``cut`` already covers it)."""
    doc_id, first, last = columns_to_numpy(batch, "doc_id", "first", "last")
    row = np.repeat(np.arange(len(batch)), last - first + 1)
    start = concat_ranges(first, last - first + 1)
    coverage = count_interval_coverage(
        *_flatten_intervals(batch, "cut")[1:], (len(batch), _BLOCK_SIZE)
    )[row, concat_ranges(first % _BLOCK_SIZE, last - first + 1)]
    return row, start, np.where(coverage, _NO_QUERY_DOC_ID, doc_id[row])


def _passage_records(batch: pa.RecordBatch, rule: PassageRule) -> dict:
    """Build one record per suspect passage, keyed by a 128-bit hash of its shingles."""
    shingles, (row, _, query_doc_id) = RaggedArray.from_binary(
        batch["shingles"], np.uint32
    ), _suspect_passages(batch)
    key, key_suffix = (
        ngram_hashes(shingles, rule.width, seed).values.view(np.int64)
        for seed in (0, 1 << 40)
    )
    bundle, doc_id = columns_to_numpy(batch, "bundle", "doc_id")
    return {
        "bundle": bundle[row],
        "key": key,
        "rest_of_key": key_suffix,
        "source_id": doc_id[row],
        "seeker_id": query_doc_id,
    }


def _extract_segments(
    suspects: DataFrame, blocks: DataFrame, rule: PassageRule
) -> DataFrame:
    """Slice ``shingles``, and ``upper_halves`` if present, to the passages from ``first`` to ``last``."""
    bounds = f"4 * (first % {_BLOCK_SIZE}) + 1, 4 * (last - first + {rule.width})"
    slice_exprs = (
        f"substring({name}, {bounds}) AS {name}"
        for name in blocks.columns
        if name not in _TEXT_BLOCK_KEY
    )
    return suspects.join(blocks, list(_TEXT_BLOCK_KEY)).selectExpr(
        *_TEXT_BLOCK_KEY, "first", "last", *slice_exprs
    )


def _keyed_shingles(batch: pa.RecordBatch) -> tuple[RaggedArray, np.ndarray]:
    """Return the segments' 32-bit shingle hashes and the full 64-bit keys that identify them across the corpus."""
    lower, upper = (
        RaggedArray.from_binary(batch[name], np.uint32)
        for name in ("shingles", "upper_halves")
    )
    return lower, upper.values.astype(np.int64) << 32 | lower.values


def _add_near_duplicate_spans(
    spans: DataFrame,
    segments: DataFrame,
    blocks: DataFrame,
    rule: PassageRule,
    persist: Materializer,
) -> DataFrame:
    """Extend ``spans`` with passages in ``segments`` that have a near duplicate in an earlier document's segments."""
    targets = _with_earlier_shingles(segments, rule, persist)
    sources = None
    for is_first_pass in (True, False):
        anchors = persist(
            map_batches(
                _with_overlapping_spans(targets, spans, rule).where("seeks"),
                _find_anchors,
                _ANCHORS_SCHEMA,
                rule=rule,
            )
        )
        if (
            anchors.isEmpty()
            or (
                anchors := persist(_filter_viable_anchors(anchors, spans, rule))
            ).isEmpty()
        ):
            break
        # Spans only grow, so the second pass uses a subset of the first pass's anchors and can reuse its sources.
        if sources is None:
            sources = _find_distinct_sources(segments, anchors, rule, persist)
        pairs = (
            _pair_with_first_sources(anchors, sources)
            if is_first_pass
            else _pair_with_all_sources(anchors, sources, rule, persist)
        )
        spans = persist(
            _merge_spans(
                spans.unionByName(_verified(_align_candidates(pairs), blocks, rule)),
                rule,
            )
        )
    return spans


def _with_overlapping_spans(
    segments: DataFrame, spans: DataFrame, rule: PassageRule
) -> DataFrame:
    """Add ``cut`` (spans overlapping a passage in the segment's block) and ``seeks`` (no span contains the segment)."""
    passage_ranges = spans.selectExpr(
        *_TEXT_KEY,
        "start",
        "end",
        f"start - {rule.min_words - 1} AS first",
        "end - 1 AS last",
    )
    spans_by_block = (
        _split_intervals_by_block(passage_ranges)
        .groupBy(*_TEXT_BLOCK_KEY)
        .agg(collect_list(struct("start", "end")).alias("cut"))
    )
    is_covered = f"exists(cut, span -> span.start <= first AND last + {rule.min_words} <= span.end)"
    return segments.join(spans_by_block, list(_TEXT_BLOCK_KEY), "left").withColumn(
        "seeks", expr(f"cut IS NULL OR NOT {is_covered}")
    )


def _with_earlier_shingles(
    segments: DataFrame, rule: PassageRule, persist: Materializer
) -> DataFrame:
    """Return segments with unresolved passages, plus statistics for shingles found in an earlier document's segments.

    ``holders`` is the shingle's occurrence count (0 if it has no earlier occurrence). ``fewest`` is the minimum number
    of distinct shingles per passage across the segments that contain it.
    """

    def build_shingle_records(batch: pa.RecordBatch) -> dict:
        shingles, keys = _keyed_shingles(batch)
        passage_counts = shingles.lengths - rule.width + 1
        set_sizes = count_distinct_shingles(
            shingles.values, np.arange(len(keys)), rule.width
        )
        min_set_sizes = np.minimum.reduceat(
            set_sizes[concat_ranges(shingles.offsets[:-1], passage_counts)],
            np.cumsum(passage_counts) - passage_counts,
        )
        bundle, doc_id, is_query = columns_to_numpy(batch, "bundle", "doc_id", "seeks")
        query_doc_id = np.where(is_query, doc_id, _NO_QUERY_DOC_ID)
        segment_columns = {
            "bundle": bundle,
            "source_id": doc_id,
            "seeker_id": query_doc_id,
            "fewest": min_set_sizes,
        }
        shingle_columns = {
            name: np.repeat(values, shingles.lengths)
            for name, values in segment_columns.items()
        }
        return shingle_columns | {"key": keys, "holders": np.ones_like(keys)}

    def select_unresolved_targets(
        batch: pa.RecordBatch, matched: np.ndarray, stats: Records
    ) -> dict:
        shingles = RaggedArray.from_binary(batch["shingles"], np.uint32)
        occurs_earlier = (
            stats["source_id"] < batch["doc_id"].to_numpy()[shingles.owners[matched]]
        )
        frequencies = np.zeros(len(shingles.values), np.int64)
        min_set_sizes = np.full(len(shingles.values), rule.width, np.int16)
        frequencies[matched[occurs_earlier]], min_set_sizes[matched[occurs_earlier]] = (
            stats["holders"][occurs_earlier],
            stats["fewest"][occurs_earlier],
        )
        row = np.unique(
            shingles.owners[
                _unresolved_passages(batch, shingles, matched[occurs_earlier], rule)[0]
            ]
        )
        return _take_rows(
            batch, (*_TEXT_BLOCK_KEY, "first", "last", "shingles", "upper_halves"), row
        ) | {
            "holders": RaggedArray(frequencies, shingles.offsets).take(row).to_binary(),
            "fewest": RaggedArray(min_set_sizes, shingles.offsets)
            .take(row)
            .to_binary(),
        }

    with work_tables(segments.sparkSession) as persist_temp:
        aggregates = _run_aggregation(
            _SHINGLE_FREQUENCY_AGG,
            segments,
            build_shingle_records,
            expr(f"last - first + {rule.width}"),
            persist_temp,
        )
        return persist(
            _SHINGLE_FREQUENCY_AGG.informed(
                segments.where("seeks"),
                aggregates,
                _shingle_keys,
                select_unresolved_targets,
                _TARGETS_SCHEMA,
            )
        )


def _shingle_keys(batch: pa.RecordBatch) -> dict:
    return {"key": _keyed_shingles(batch)[1]}


def _unresolved_passages(
    batch: pa.RecordBatch, shingles: RaggedArray, seen: np.ndarray, rule: PassageRule
) -> list[np.ndarray]:
    """Find passages with enough ``seen`` shingles, where no single span covers the word range of those shingles.

    Returns each passage's index into the shingles, the start and end of that word range, its number of distinct
    shingles, and how many of those are in ``seen``.
    """
    all_indices = np.arange(len(shingles.values))
    word_offset = batch["first"].to_numpy() - shingles.offsets[:-1]
    set_size, seen_count = (
        count_distinct_shingles(shingles.values, indices, rule.width)
        for indices in (all_indices, seen)
    )
    passage = concat_ranges(shingles.offsets[:-1], shingles.lengths - rule.width + 1)
    passage = passage[100 * seen_count[passage] >= rule.percent * set_size[passage]]
    row = shingles.owners[passage]
    start = word_offset[row] + seen[seen.searchsorted(passage)]
    end = (
        word_offset[row]
        + seen[seen.searchsorted(passage + rule.width) - 1]
        + rule.shingle_words
    )

    is_unresolved = _find_enclosing_span(batch, row, start, end) == 0
    return [
        column[is_unresolved]
        for column in (passage, start, end, set_size[passage], seen_count[passage])
    ]


def _find_enclosing_span(
    batch: pa.RecordBatch, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return the 1-based index of the ``cut`` span in ``row`` that contains each word range, or 0 if there is none."""
    row_prefix = batch["cut"].value_parent_indices().to_numpy() << 32
    span_bounds = columns_to_numpy(
        pa.RecordBatch.from_struct_array(batch["cut"].flatten()), "start", "end"
    )
    span_start, span_end = (
        np.append(-1, np.sort(row_prefix | bound)) for bound in span_bounds
    )
    span = span_start.searchsorted(row << 32 | start, side="right") - 1
    return np.where(span_end[span] < (row << 32 | end), 0, span)


def _find_anchors(batch: pa.RecordBatch, rule: PassageRule) -> dict:
    """Run ``_rarest_shingles`` on the batch in small chunks of segments and concatenate the results."""
    first, last = columns_to_numpy(batch, "first", "last")
    chunks = np.split(
        np.arange(len(batch)),
        run_bounds(np.cumsum(last - first + 1) // _ANCHOR_BATCH_PASSAGES)[1:-1],
    )
    anchors = pa.concat_batches(
        [pa.record_batch(_rarest_shingles(batch.take(rows), rule)) for rows in chunks]
    )
    return dict(zip(anchors.column_names, anchors.columns, strict=True))


def _rarest_shingles(batch: pa.RecordBatch, rule: PassageRule) -> dict:
    """Select anchor shingles for passages ``first`` to ``last``, whose matches can remove at most [``start``, ``end``).

    Prefix filter: a passage that needs an overlap of n shingles can skip the n - 1 most frequent of those that occur
    earlier. Size filter: an anchor needs only source passages with ``least`` to ``most`` distinct shingles, since a
    larger one must also contain a rarer anchor. If all skipped shingles lie in one span, a source can extend that span
    only if it contains an anchor outside it, so ``most`` is 0 for the anchors inside.
    """
    shingles, keys = _keyed_shingles(batch)
    word_offset = batch["first"].to_numpy() - shingles.offsets[:-1]
    frequencies = RaggedArray.from_binary(batch["holders"], np.int64).values
    min_set_sizes = RaggedArray.from_binary(batch["fewest"], np.int16).values
    passage, start, end, set_size, seen_count = _unresolved_passages(
        batch, shingles, np.flatnonzero(frequencies), rule
    )

    indices = passage[:, None] + np.arange(rule.width)
    min_overlap = -(
        -rule.percent
        * (set_size + min_set_sizes[indices].min(axis=1))
        // (100 + rule.percent)
    )
    min_overlap = np.maximum(min_overlap, -(-rule.percent * set_size // 100))
    indices = np.take_along_axis(
        indices, np.lexsort((keys[indices], frequencies[indices])), axis=1
    )
    is_seen = frequencies[indices] > 0
    is_first_occurrence = np.ones(indices.shape, bool)
    is_first_occurrence[:, 1:] = keys[indices[:, 1:]] != keys[indices[:, :-1]]
    is_anchor = is_seen & (
        (is_seen & is_first_occurrence).cumsum(axis=1)
        <= (seen_count - min_overlap + 1)[:, None]
    )

    word_position = word_offset[shingles.owners] + np.arange(len(keys))
    span = _find_enclosing_span(
        batch, shingles.owners, word_position, word_position + rule.shingle_words
    )[indices]
    is_inside = (span == span[:, -1:]) & (span > 0)
    is_inside &= ~(is_seen & ~is_anchor & ~is_inside).any(axis=1, keepdims=True)
    all_inside = np.logical_and.reduceat(
        is_inside.ravel(), np.flatnonzero(is_first_occurrence)
    )
    is_probe = is_anchor & ~all_inside[is_first_occurrence.cumsum() - 1].reshape(
        is_anchor.shape
    )
    query, column = np.nonzero(is_anchor)
    max_overlap = (
        seen_count[query]
        - (is_probe & is_first_occurrence).cumsum(axis=1)[query, column]
        + 1
    )
    max_source_size = is_probe[query, column] * (
        (100 + rule.percent) * max_overlap // rule.percent - set_size[query]
    )

    order = np.argsort(indices[query, column], kind="stable")
    query, anchor = query[order], indices[query, column][order]
    bounds = run_bounds(anchor)
    min_source_size = np.minimum.reduceat(
        -(-rule.percent * set_size[query] // 100), bounds[:-1]
    )
    max_source_size = np.maximum.reduceat(max_source_size[order], bounds[:-1])
    anchor = anchor[bounds[:-1]]
    first_query = query[bounds[:-1]]
    last_query = query[bounds[1:] - 1]
    row = shingles.owners[anchor]
    return _take_rows(batch, _TEXT_KEY, row) | {
        "key": keys[anchor],
        "place": (word_offset[row] + anchor).astype(np.int32),
        "first": (word_offset[row] + passage[first_query]).astype(np.int32),
        "last": (word_offset[row] + passage[last_query]).astype(np.int32),
        "start": start[first_query],
        "end": end[last_query],
        "least": min_source_size,
        "most": max_source_size,
    }


def _filter_viable_anchors(
    anchors: DataFrame, spans: DataFrame, rule: PassageRule
) -> DataFrame:
    """Keep anchors whose word range would fall in a span of at least ``rule.min_words`` if every anchor matched."""
    potential_spans = spans.unionByName(
        anchors.selectExpr(*_TEXT_KEY, "doc_id AS source_id", "start", "end")
    )
    max_extents = _merge_spans(potential_spans, rule).selectExpr(
        *_TEXT_KEY, "start AS reach_start", "end AS reach_end"
    )
    return (
        anchors.join(max_extents, list(_TEXT_KEY))
        .where("reach_start <= start AND end <= reach_end")
        .select(*anchors.columns)
    )


def _find_distinct_sources(
    segments: DataFrame, anchors: DataFrame, rule: PassageRule, persist: Materializer
) -> DataFrame:
    """Find anchor shingle occurrences, with the ``smallest`` and ``largest`` distinct shingle counts of their passages.

    Occurrences with identical surrounding passages are deduplicated, keeping the earliest.
    """

    def build_shingle_records(batch: pa.RecordBatch) -> dict:
        (shingles, keys), anchor_keys = (
            _keyed_shingles(batch),
            batch["key"].drop_null().to_numpy(),
        )
        bundle = np.append(
            np.repeat(batch["bundle"].to_numpy(), shingles.lengths),
            np.full(len(anchor_keys), -1),
        )
        return {
            "bundle": bundle,
            "key": np.append(keys, anchor_keys),
            "wanted": (bundle < 0).view(np.int8),
        }

    def build_occurrences(
        batch: pa.RecordBatch, matched: np.ndarray, _: Records
    ) -> dict:
        shingles, keys = _keyed_shingles(batch)
        passage_hashes = ngram_hashes(
            RaggedArray(keys.view(np.uint64), shingles.offsets), rule.width
        )
        row = shingles.owners[matched]
        context_hash = np.uint64(0)
        index = matched - shingles.offsets[row]
        for boundary in (
            np.maximum(index - rule.width + 1, 0),
            np.minimum(index, passage_hashes.lengths[row] - 1),
        ):
            passage_hash = passage_hashes.values[passage_hashes.offsets[row] + boundary]
            context_hash = mix64(
                context_hash + passage_hash + (index - boundary).astype(np.uint64)
            )
        position = (batch["first"].to_numpy()[row] + index).astype(np.int32)
        min_set_sizes, max_set_sizes = (
            sizes[matched] for sizes in shingle_count_bounds(shingles, rule.width)
        )
        context_columns = {
            "context": context_hash.view(np.int64),
            "smallest": min_set_sizes,
            "largest": max_set_sizes,
        }
        return (
            _take_rows(batch, _TEXT_KEY, row)
            | {"key": keys[matched], "place": position}
            | context_columns
        )

    # Put the anchor keys in a separate bundle.
    rows = union_by_name(
        segments.drop("cut"), anchors.selectExpr("-1L AS bundle", "key")
    )
    record_count = expr(f"coalesce(last - first + {rule.width}, 1)")
    with work_tables(segments.sparkSession) as persist_temp:
        aggregates = _run_aggregation(
            _ANCHOR_SHINGLES_AGG,
            rows,
            build_shingle_records,
            record_count,
            persist_temp,
        )
        schema = "doc_id long, edition int, key long, place int, context long, smallest short, largest short"
        occurrences = _ANCHOR_SHINGLES_AGG.informed(
            segments.drop("cut"), aggregates, _shingle_keys, build_occurrences, schema
        )
        first_occurrence = F.min(struct(*_TEXT_KEY, "place")).alias("holder")
        earliest = persist(
            occurrences.groupBy("key", "context", "smallest", "largest")
            .agg(first_occurrence)
            .drop("context")
        )
    shingle_columns = ("key", "smallest", "largest")
    return earliest.select(*shingle_columns, "holder.*").toDF(
        *shingle_columns, "source_id", "source_edition", "source_place"
    )


def _pair_with_first_sources(anchors: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each anchor to the first ``_INITIAL_SOURCE_LIMIT`` sources of its shingle, keeping those with a lower id."""
    sort_columns = ["source_id", "source_edition", "source_place"]
    first_sources = top_n_per_group(
        sources, ["key"], sort_columns, _INITIAL_SOURCE_LIMIT, "rank"
    )
    sources_by_key = first_sources.groupBy("key").agg(
        collect_list(struct(*sort_columns)).alias("sources")
    )
    return (
        lookup(anchors, sources_by_key, "key")
        .select(*anchors.columns, inline("sources"))
        .where("source_id < doc_id")
    )


def _pair_with_all_sources(
    anchors: DataFrame, sources: DataFrame, rule: PassageRule, persist: Materializer
) -> DataFrame:
    """Join each anchor to its shingle's ``sources`` in all earlier texts that could remove more of its passages.

    An anchor restricted by the size filter can still align a text matched by another anchor in the same block.
    """
    columns = (
        *_TEXT_KEY,
        "place",
        "first",
        "last",
        "source_id",
        "source_edition",
        "source_place",
    )
    direct_pairs = persist(
        _pair_in_tiles(anchors.where("least <= most"), sources, rule).select(*columns)
    )
    block_expr = f"first DIV {_BLOCK_SIZE} AS block"
    matched_texts = direct_pairs.selectExpr(
        *_TEXT_KEY, block_expr, "source_id", "source_edition"
    ).distinct()
    restricted_anchors = (
        anchors.where(col("most") < rule.width)
        .selectExpr("*", block_expr)
        .join(matched_texts, list(_TEXT_BLOCK_KEY))
    )
    indirect_pairs = restricted_anchors.join(
        sources, ["key", "source_id", "source_edition"]
    ).where("least <= largest")
    return direct_pairs.union(indirect_pairs.select(*columns))


def _pair_in_tiles(
    anchors: DataFrame, sources: DataFrame, rule: PassageRule
) -> DataFrame:
    """Pair each anchor with its shingle's earlier ``sources`` that pass the size filter, using a salted join.

    Most sources are ``varied``, meaning none of their passages repeats a shingle. These go in separate tiles, which
    are skipped by anchors that only match smaller shingle sets.
    """

    def salt_and_replicate(
        rows: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        salt = pmod(xxhash64(*rows.columns), col(salt_column))
        all_salts = expr(f"explode(sequence(0L, {replica_column} - 1))")
        return (
            lookup(rows, tile_counts, *join_keys)
            .withColumn(salt_column, salt)
            .withColumn(replica_column, all_salts)
        )

    anchors = anchors.withColumn(
        "varied", expr(f"explode(array_distinct(array(false, most >= {rule.width})))")
    )
    sources = sources.withColumn("varied", col("smallest") == rule.width)
    join_keys = ["key", "varied"]
    num_tiles = ceil(count("*") / _TILE_SIZE)
    tile_counts = (
        anchors.groupBy(join_keys)
        .agg(num_tiles.alias("down"))
        .join(sources.groupBy(join_keys).agg(num_tiles.alias("across")), join_keys)
    )
    pairs = salt_and_replicate(anchors, "down", "across").join(
        salt_and_replicate(sources, "across", "down").hint("merge"), tile_counts.columns
    )
    return pairs.where("source_id < doc_id AND smallest <= most AND least <= largest")


def _align_candidates(pairs: DataFrame) -> DataFrame:
    """Aggregate anchor-source pairs into one candidate interval per block, source and shift."""
    return (
        pairs.withColumns(
            {
                "block": expr(f"int(first DIV {_BLOCK_SIZE})"),
                "shift": expr("source_place - place"),
            }
        )
        .groupBy(*_TEXT_BLOCK_KEY, "source_id", "source_edition", "shift")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def get_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans.end, 0)
        ends = array_append(spans.start, F.size(words))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    # Pass the words as a lambda argument so the text is split once rather than once per span.
    words = array(
        regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+[{WHITE_SPACE}]*"), 0)
    )
    leading_whitespace = regexp_extract(text, f"^[{WHITE_SPACE}]*", 0)
    return when(
        F.size(spans) > 0,
        concat_ws("", leading_whitespace, transform(words, get_remaining_words)[0]),
    ).otherwise(text)
