import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import run_sql, values
from tillhouse.llm import neighbours
from tillhouse.llm.neighbours import SearchSettings, find_nearest_neighbours
from tillhouse.llm.queries import nearest_embeddings

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def embeddings(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).selectExpr(
        "*", "'extra' AS node", "'extra' AS score", "'extra' AS rank"
    )


def test_widens_beam_until_target_recall_is_reached(spark, caplog):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3300, 24)).astype(np.float32)
    matrix[2000:2500] = matrix[0] + 0.1 * matrix[2000:2500]
    matrix[2500:] = matrix[10]
    vectors = embeddings(spark, enumerate(matrix.tolist()))
    settings = SearchSettings(
        degree=12, beam=6, build_tolerance=0.5, search_tolerance=0.05
    )
    result = find_nearest_neighbours(
        vectors, vectors.where("vec_id % 10 = 0"), 5, settings
    ).orderBy("query_id", "rank")

    normalized = matrix / np.linalg.norm(
        matrix.astype(np.float64), axis=1, keepdims=True
    )
    cosines = normalized[::10] @ normalized.T
    cosines[np.arange(330), np.arange(0, 3300, 10)] = -2
    ground_truth = np.argsort(-cosines.round(12), axis=1, kind="stable")[:, :5]
    rows = result.collect()
    assert [(row.query_id, row.rank) for row in rows] == [
        (q, rank) for q in range(0, 3300, 10) for rank in range(1, 6)
    ]
    assert [row.score for row in rows] == pytest.approx(
        [cosines[row[0] // 10, row.vec_id] for row in rows], abs=1e-12
    )
    assert (
        np.mean([row.vec_id in ground_truth[row.query_id // 10] for row in rows]) >= 0.9
    )
    assert "with a beam of 6" in caplog.text


def test_falls_back_to_exact_search_when_recall_is_low_at_max_beam(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_SCAN_BLOCK", 33, raising=False)
    matrix = np.random.default_rng(0).normal(size=(400, 24)).astype(np.float32)
    vectors = embeddings(spark, enumerate(matrix.tolist()))
    settings = SearchSettings(
        degree=2, beam=6, max_beam=6, build_tolerance=0.9, search_tolerance=0.9
    )
    result = find_nearest_neighbours(
        vectors, vectors.where("vec_id % 5 = 0"), 5, settings
    ).orderBy("query_id", "rank")

    normalized = matrix / np.linalg.norm(
        matrix.astype(np.float64), axis=1, keepdims=True
    )
    assert [row.vec_id for row in result.collect()] == np.argsort(
        -normalized[::5] @ normalized.T
    )[:, 1:6].ravel().tolist()


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    invalid_rows = [(None, [1, 0]), (20, None), (21, []), (22, [0, 0])]
    invalid_rows += [(23, [1, None]), (24, [np.nan, 1]), (25, [np.inf, 1])]
    rows = [
        (1, [1, 0]),
        (4, [2, 0]),
        (3, [1, 0]),
        (3, [1, 0]),
        (2, [1]),
        (5, [-1, 0]),
        (5, [-2, 9]),
        *invalid_rows,
    ]
    queries = embeddings(spark, [(3, [1, 0]), (99, [0, 0, 7]), *invalid_rows])
    result = find_nearest_neighbours(embeddings(spark, rows), queries)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sorted(map(tuple, result.collect())) == [
        *[(3, 1, 1, 1.0), (3, 2, 2, 1.0), (3, 3, 4, 1.0), (3, 4, 5, -1.0)],
        *[(99, rank, rank, 0.0) for rank in range(1, 6)],
    ]


@pytest.mark.parametrize(
    ("vectors", "queries"), [([], []), ([], [(1, [1])]), ([(1, [1])], [(1, [1])])]
)
def test_returns_empty_result_without_candidates(spark, vectors, queries):
    assert (
        find_nearest_neighbours(
            embeddings(spark, vectors), embeddings(spark, queries)
        ).count()
        == 0
    )


def test_nearest_embeddings_meets_target_recall_for_every_fiftieth_vector(
    spark, sample_dir
):
    ground_truth_sql = """
        SELECT asking.vec_id, other.vec_id
        FROM embeddings AS asking JOIN embeddings AS other ON asking.vec_id % 50 = 0 AND asking.vec_id != other.vec_id
        QUALIFY row_number() OVER (
            PARTITION BY asking.vec_id ORDER BY list_cosine_similarity(asking.embedding, other.embedding) DESC
        ) <= 5
    """
    expected = set(
        zip(*(column.to_pylist() for column in run_sql(sample_dir, ground_truth_sql)))
    )
    actual = values(nearest_embeddings(spark, sample_dir), "query_id", "vec_id")
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )
