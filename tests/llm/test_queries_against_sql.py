import pytest

from tests.comparing import assert_same_table, run_sql
from tillhouse import plain_sql
from tillhouse.llm import queries


@pytest.mark.parametrize(
    "query", [queries.archive_round_trip, queries.near_duplicate_groups]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same_table(
        query(spark, sample_dir).toArrow(),
        run_sql(sample_dir, plain_sql.statement(query.__name__)),
    )
