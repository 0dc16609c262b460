import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_documents_table
from tillhouse.llm.cli import main


def test_job_writes_output(spark, tmp_path, piece_library):
    pq.write_table(
        make_documents_table([(1, "two words")]), tmp_path / "documents.parquet"
    )
    main(["piece_round_trip", str(tmp_path), str(tmp_path / "result")])
    (row,) = pq.read_table(tmp_path / "result").to_pylist()
    assert (row["doc_id"], row["n_tokens"]) == (
        1,
        len(piece_library.encode("two words")) + 2,
    )


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert "75%" in capsys.readouterr().out
