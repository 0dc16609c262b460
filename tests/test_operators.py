"""Test the generic operators against brute-force results on synthetic data with skewed keys."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.builders import AUDIT_TIMESTAMPS, STORED_AT, make_dataframe, make_sale_row
from tests.comparing import values
from tillhouse.datasets import SECOND_TRIAL_RUN, TRIAL_RUN
from tillhouse.operators.asof import asof_join
from tillhouse.operators.components import connected_components
from tillhouse.operators.constraints import count_invalid_row_numbers, count_violations
from tillhouse.operators.duplicates import mark_repeats, find_duplicate_candidates
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.numbering import with_row_number, number_within
from tillhouse.operators.upsert import upsert
from tillhouse.tables import DIMENSIONS, FACT, PRODUCT


@pytest.fixture(autouse=True)
def many_partitions(settings):
    """Disable partition coalescing so that small inputs span multiple partitions, as large inputs would."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 7,
        }
    )


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def test_row_numbers_are_contiguous_across_partitions(spark):
    rng = random.Random(0)
    scores = [
        rng.choice([0, rng.randrange(-50, 50), rng.randrange(50)]) for _ in range(2000)
    ]
    numbered_df = with_row_number(
        table(spark, id=range(2000), score=scores), [desc("score"), "id"], "place"
    )
    expected = sorted(range(2000), key=lambda index: -scores[index])
    assert values(numbered_df, "place", "id") == list(enumerate(expected, start=1))
    assert numbered_df.rdd.getNumPartitions() > 1


def test_with_row_number_handles_empty_input(spark):
    assert (
        with_row_number(spark.range(5).where("id > 9"), ["id"], "place").collect() == []
    )


def test_number_within_handles_groups_spanning_blocks(spark):
    rng = random.Random(0)
    positions = rng.sample(range(-400_000, 400_000), 1500)
    keys = [rng.choice([None, "hot", f"k{rng.randrange(200)}"]) for _ in positions]
    groups = defaultdict(list)
    for position, key in sorted(zip(positions, keys, strict=True)):
        groups[key].append(position)
    expected = [
        (position, rank, len(group), group[0])
        for group in groups.values()
        for rank, position in enumerate(group, 1)
    ]
    numbered_df = number_within(
        table(spark, key=keys, position=positions), ["key"], "position"
    )
    assert values(
        numbered_df, "position", "occurrence", "group_size", "first_position"
    ) == sorted(expected)


def test_hot_key_deduplication_is_exact_and_balanced_across_tasks(spark):
    df = spark.range(1, 150_001).selectExpr(
        "id", "if(id % 3 = 0, NULL, id div 2) AS a", "'same' AS b"
    )
    rows = (
        mark_repeats(df, ["a", "b"], "id")
        .withColumn("task", spark_partition_id())
        .toArrow()
        .to_pylist()
    )
    first_id_by_key = {}
    for row in sorted(rows, key=lambda row: row["id"]):
        assert row["is_repeat"] == (
            first_id_by_key.setdefault(row["a"], row["id"]) != row["id"]
        )
    assert len(rows) == 150_000
    assert max(Counter(row["task"] for row in rows).values()) < 1.2 * len(rows) / 7


def test_duplicate_candidates_include_every_occurrence(spark):
    df = table(spark, id=range(5), a=["x", None, "x", None, "y"])
    assert values(find_duplicate_candidates(df, ["a"]), "id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_asof_join_matches_latest_event(spark):
    rng = random.Random(0)

    def generate_rows(count):
        times = [
            datetime(2018, 11, 1) + timedelta(hours=6 * rng.randrange(60))
            for _ in range(count)
        ]
        return [
            (rng.choice([None, 1, 1, rng.randrange(30)]), time, row_id)
            for row_id, time in enumerate(times)
        ]

    def find_latest_event_id(key, time):
        candidates = [
            event
            for event in events
            if key is not None and event[0] == key and event[1] <= time
        ]
        return max(candidates)[2] if candidates else None

    def to_dataframe(rows):
        arrow_table = pa.table(list(zip(*rows, strict=True)), ["key", "time", "id"])
        return spark.createDataFrame(
            arrow_table, "key bigint, time timestamp_ntz, id bigint"
        )

    probes = generate_rows(200)
    events = generate_rows(300)
    expected = [
        (probe_id, find_latest_event_id(key, time)) for key, time, probe_id in probes
    ]
    joined_df = asof_join(
        to_dataframe(probes), to_dataframe(events), ["key"], "time", "event"
    )
    assert values(joined_df, "id", col("event.id").alias("match")) == expected


def test_connected_components_handles_chains_stars_and_cycles(spark):
    nodes = random.Random(0).sample(range(10_000), 900)
    chain = nodes[:500]
    star = nodes[500:890]
    ring = nodes[890:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairwise([*ring, ring[0], ring[1]]),
        (-1, -1),
    ]
    nodes_by_component = defaultdict(set)
    edge_columns = dict(
        zip(("node", "neighbour"), zip(*edges, strict=True), strict=True)
    )
    for node, component in connected_components(table(spark, **edge_columns)).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(ring),
        set(star),
        set(chain),
    ]


def collect_itemsets(spark, baskets, min_baskets):
    rows = [
        {"basket": index, "item": item}
        for index, basket in enumerate(baskets)
        for item in basket
    ]
    itemsets_df = frequent_itemsets(
        spark.createDataFrame(pa.Table.from_pylist(rows)), min_baskets
    )
    return sorted((tuple(items), count) for items, count in itemsets_df.collect())


def test_itemsets_of_every_size_are_counted_exactly(spark):
    rng = random.Random(0)
    bundles = ["", "F", "F", "uvwxy"]
    baskets = [
        sorted([*rng.sample("abcdefghijkÉ", rng.randrange(5)), *rng.choice(bundles)])
        for _ in range(300)
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in range(2, 10)
        for items in combinations(basket, size)
    )
    assert collect_itemsets(spark, baskets, 12) == sorted(
        entry for entry in counts.items() if entry[1] >= 12
    )


def test_frequent_itemsets_handles_very_large_basket(spark):
    items = [f"p{index:04}" for index in range(1200)]
    baskets = [items, items[:3], *([item] for item in items)]
    expected = [
        (subset, 2) for size in (2, 3) for subset in combinations(items[:3], size)
    ]
    assert collect_itemsets(spark, baskets, 2) == sorted(expected)


def test_upsert_updates_inserts_and_retains_rows(spark):
    now = TRIAL_RUN.fixed_time
    existing = [
        (4, "changed", "old"),
        (9, "same", None),
        (2, "absent", "kept"),
        (5, "emptied", "old"),
    ]
    incoming = {
        "changed": "new",
        "same": None,
        "emptied": None,
        "\U0001f600": "last",
        "\uff5e": None,
        "Z": "first",
    }
    target_df = make_dataframe(
        spark,
        PRODUCT,
        [
            dict(zip(PRODUCT.columns, row, strict=False)) | AUDIT_TIMESTAMPS
            for row in existing
        ],
    )
    source_df = table(
        spark, stock_code=list(incoming), description=list(incoming.values())
    )

    merged_df = upsert(target_df, source_df, PRODUCT, TRIAL_RUN.now())
    assert values(merged_df) == [
        (2, "absent", "kept", STORED_AT, STORED_AT),
        (4, "changed", "new", STORED_AT, now),
        (5, "emptied", None, STORED_AT, now),
        (9, "same", None, STORED_AT, STORED_AT),
        (10, "Z", "first", now, now),
        (11, "\uff5e", None, now, now),
        (12, "\U0001f600", "last", now, now),
    ]
    assert values(
        upsert(merged_df, source_df, PRODUCT, SECOND_TRIAL_RUN.now())
    ) == values(merged_df)


def test_invalid_row_numbers_are_counted_exactly(spark):
    row_numbers = [
        *range(-130, 130),
        63,
        63,
        -64,
        -1,
        None,
        None,
        2**63 - 1,
        -(2**63),
        -(2**63),
    ]
    assert (
        count_invalid_row_numbers(table(spark, number=row_numbers), "number") == 7 + 132
    )
    assert count_invalid_row_numbers(table(spark, number=range(1, 130)), "number") == 0


def test_violations_are_counted_for_each_constraint_type(spark):
    rows = [
        make_sale_row(2),
        make_sale_row(2),
        make_sale_row(0, sale_sk=None, quantity=0, invoice_no="1" * 21),
        make_sale_row(3, sale_sk=None, stock_code=None, product_sk=8),
        make_sale_row(
            3,
            sale_sk=9,
            stock_code=None,
            product_sk=None,
            quantity=0,
            is_cancellation=None,
        ),
    ]
    parent_dfs = {
        dimension: table(spark, **{dimension.surrogate: [1, 1, None]})
        for dimension in DIMENSIONS
    }
    assert values(
        count_violations(make_dataframe(spark, FACT, rows), FACT, parent_dfs).where(
            "violations > 0"
        )
    ) == [
        ("check", "line_seq", 1),
        ("check", "quantity", 1),
        ("foreign", "product_sk", 1),
        ("length", "invoice_no", 1),
        ("not_null", "is_cancellation", 1),
        ("not_null", "product_sk", 1),
        ("not_null", "sale_sk", 2),
        ("not_null", "stock_code", 2),
        ("unique", "natural_key", 1),
        ("unique", "sale_sk", 1),
    ]


def test_unique_rows_are_not_shuffled(spark):
    df = spark.range(0, 3000, 1, 3).selectExpr(
        "id", "if(id % 100 = 1, id - 1, id) AS a"
    )
    rows = mark_repeats(df, ["a"], "id").collect()
    assert [row.id for row in rows if row.id % 100 > 1] == [
        row_id for row_id in range(3000) if row_id % 100 > 1
    ]
    assert sorted(row.id for row in rows if row.is_repeat) == list(range(1, 3000, 100))


def test_saturated_filter_and_hash_collisions_cause_no_false_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.duplicates._FILTER_WORDS", 1)
    records = [
        ("x", None),
        (None, "x"),
        (None, None),
        (None, None),
        *((str(n % 180), "y") for n in range(200)),
    ]
    df = table(
        spark,
        id=range(len(records)),
        a=[a for a, _ in records],
        b=[b for _, b in records],
    )
    expected = [
        (index, record in records[:index]) for index, record in enumerate(records)
    ]
    assert values(mark_repeats(df, ["a", "b"], "id"), "id", "is_repeat") == expected
