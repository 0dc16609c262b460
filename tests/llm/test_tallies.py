from collections import defaultdict

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import RaggedArray, map_partitions, mix64
from tillhouse.llm.tallies import KeyedAggregation

FIELDS = dict.fromkeys(("key", "rest", "owner", "place", "count"), np.int64)


def make_count_aggregator():
    return KeyedAggregation(
        FIELDS,
        {"count": np.add},
        lambda partial, total: total["count"] > 1,
        ("owner", "place"),
        ("key", "rest"),
    )


def test_packing_preaggregates_hot_keys_and_emits_one_row_per_bucket():
    keys = mix64(np.append(np.zeros(5000), np.arange(5000)).astype(np.uint64)).view(
        np.int64
    )
    batch = pa.record_batch(
        dict.fromkeys(("bundle", *FIELDS), np.ones_like(keys)) | {"key": keys}
    )
    (packed,) = make_count_aggregator().packed(batch, buckets=4)
    bucket_sizes = RaggedArray.from_binary(packed["key"], np.int64).lengths
    assert packed["bucket"].to_pylist() == [0, 1, 2, 3]
    assert bucket_sizes.sum() == 5000 and bucket_sizes.max() < 1400


def test_records_are_enriched_with_count_and_first_occurrence_per_composite_key(spark):
    rng = np.random.default_rng(0)
    rows = [
        (owner % 7, 20 - owner, rng.integers(0, 300, owner % 20).tolist())
        for owner in range(60)
    ]
    rows.append((7, 99, [1000]))
    df = spark.createDataFrame(rows, "bundle long, owner long, items array<long>")
    aggregator = make_count_aggregator()

    def extract_records(batch):
        # Each "key" value is shared by three items that differ only in the "rest" column.
        items = RaggedArray.from_lists(batch["items"])
        return {
            name: batch[name].to_numpy()[items.owners] for name in ("bundle", "owner")
        } | {
            "key": mix64((items.values // 3).astype(np.uint64)).view(np.int64),
            "rest": items.values % 3,
            "place": np.arange(len(items.values)) - items.offsets[items.owners],
            "count": np.ones_like(items.values),
        }

    def pack_batches(batches):
        return (
            packed
            for batch in batches
            for packed in aggregator.packed(pa.record_batch(extract_records(batch)), 3)
        )

    def enrich_records(batch, matched, aggregates):
        matched_records = {
            name: extract_records(batch)[name][matched] for name in ("owner", "place")
        }
        return matched_records | {
            "first_owner": aggregates["owner"],
            "first_place": aggregates["place"],
            "holders": aggregates["count"],
        }

    aggregates_df = aggregator.replies(
        map_partitions(df, pack_batches, aggregator.schema), 3
    )
    schema = "owner long, place long, first_owner long, first_place long, holders long"
    occurrences = defaultdict(list)
    for _, owner, items in rows:
        for pos, item in enumerate(items):
            occurrences[item].append((owner, pos))
    expected = [
        (*occurrence, *min(group), len(group))
        for group in occurrences.values()
        if len(group) > 1
        for occurrence in group
    ]
    assert sorted(
        aggregator.informed(
            df, aggregates_df, extract_records, enrich_records, schema
        ).collect()
    ) == sorted(expected)
