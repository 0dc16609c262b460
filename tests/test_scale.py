"""Test query plan properties that only matter at scale by configuring Spark to treat small inputs as large."""

import contextlib
import io
import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id
from tillhouse.audits.queries import constraint_report, orphan_check
from tillhouse.insights import recommendations
from tillhouse.insights.queries import flag_unusual_lines
from tillhouse.operators import itemsets
from tillhouse.operators.frames import scatter
from tillhouse.operators.lookup import lookup
from tillhouse.operators.numbering import with_row_number
from tillhouse.reports.queries import (
    approx_ticket_quantiles,
    daily_revenue,
    presentation_metrics,
    recurring_rejects,
    rejected_rows_sample,
    rejection_shares,
    top_countries,
    top_products_per_country,
)
from tillhouse.session import create_scratch_folder, get_shared_folder


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture
def nothing_is_small(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


def test_report_prunes_unused_columns(spark, sample_dir):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*amount.*)>",
        get_query_plan(top_countries(spark, sample_dir)),
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "country_sk",
        "amount",
        "is_cancellation",
    ]


@pytest.mark.parametrize(
    "query",
    [
        presentation_metrics,
        rejection_shares,
        recurring_rejects,
        daily_revenue,
        orphan_check,
        constraint_report,
        flag_unusual_lines,
    ],
)
def test_large_tables_avoid_broadcasts_cross_joins_and_python_udfs(
    spark, sample_dir, nothing_is_small, query
):
    assert not re.findall(
        "Broadcast|CartesianProduct|EvalPython",
        get_query_plan(query(spark, sample_dir)),
    )


@pytest.mark.parametrize("query", [top_products_per_country, rejected_rows_sample])
def test_top_n_per_group_applies_limit_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(query(spark, sample_dir))
    )


def test_row_number_plan_has_no_window_shuffle_or_per_row_offset_parsing(
    spark, nothing_is_small
):
    plan = get_query_plan(with_row_number(spark.range(50_000), [desc("id")], "place"))
    assert not re.findall("Window|Exchange|from_json", plan)


def test_lookup_splits_hot_key_when_joining_to_own_aggregate(
    spark, settings, nothing_is_small
):
    settings({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    df = spark.range(90_000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined = (
        lookup(df, df.groupBy("key").count(), "key")
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert len(joined) == 90_000
    assert max(Counter(joined["task"].to_pylist()).values()) < 9_000


def test_approx_ticket_quantiles_plan_has_no_join(spark, sample_dir, nothing_is_small):
    assert "Join" not in get_query_plan(approx_ticket_quantiles(spark, sample_dir))


@pytest.fixture
def scattered(monkeypatch):
    """Capture the DataFrames that the code under test repartitions before expanding their rows."""
    captured_dfs = []

    def repartition_and_capture(*args):
        captured_dfs.append(scatter(*args))
        return captured_dfs[-1]

    for module in (itemsets, recommendations):
        monkeypatch.setattr(module, "scatter", repartition_and_capture)
    return captured_dfs


def max_partition_share(df, cost_expr):
    costs = [
        row[1]
        for row in df.groupBy(spark_partition_id())
        .agg(expr(f"sum({cost_expr})"))
        .collect()
    ]
    return max(costs) / sum(costs)


def test_suffix_generation_is_distributed_for_large_basket(
    spark, nothing_is_small, scattered
):
    basket_df = spark.sql(
        "SELECT array(0) AS pattern, sequence(1, 4000) AS rest, 1 AS baskets"
    )
    assert (
        itemsets._conditional_baskets(basket_df)
        .selectExpr("sum(size(rest))")
        .first()[0]
        == 4000 * 3999 // 2
    )
    assert max_partition_share(scattered[0], "size(rest)") < 0.15


def test_candidate_generation_is_distributed_for_customer_owning_most_products(
    spark, nothing_is_small, scattered
):
    products_df = spark.range(30_000).selectExpr(
        "id AS product_sk", "1L AS family", "id AS size"
    )
    affinity_df = spark.sql(
        "SELECT 7 AS customer_id, 1L AS family, 29000L AS owned, 0D AS lift"
    )
    assert (
        recommendations._get_community_top_sellers(affinity_df, products_df, 10).count()
        == 29_010
    )
    assert max_partition_share(scattered[0], "block.last - block.first + 1") < 0.15


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark):
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(
            SimpleNamespace(
                sparkContext=fake_context, conf={}, _jvm=spark._jvm, _jsc=spark._jsc
            )
        )


def test_scratch_folder_is_created_under_shared_folder(spark):
    root = get_shared_folder(spark)
    assert root == (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_folder(spark, "test").startswith(root)
