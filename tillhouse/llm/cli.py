"""Run one corpus job over a folder of Parquet tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.llm import queries
from tillhouse.session import build_session

_JOBS = (
    queries.archive_round_trip,
    queries.quality_verdicts,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.language_model_scores,
    queries.nearest_embeddings,
    queries.piece_round_trip,
    queries.packed_sequences,
    queries.token_store_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%"), description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir",
            help="the folder with documents.parquet, pages.parquet or embeddings.parquet",
        )
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    args.job(
        SparkSession.getActiveSession() or build_session(), args.data_dir
    ).write.parquet(args.output)
