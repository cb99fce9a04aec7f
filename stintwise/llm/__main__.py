"""Command-line interface: ``python -m stintwise.llm JOB --data-dir DIR --out-dir DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from stintwise.llm import jobs
from stintwise.session import build_session

JOBS = (
    jobs.url_verdicts,
    jobs.page_texts,
    jobs.quality_scores,
    jobs.exact_copy_groups,
    jobs.near_duplicate_classes,
    jobs.similar_embeddings,
    jobs.secret_findings,
    jobs.byte_bpe_round_trip,
    jobs.document_token_counts,
    jobs.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="stintwise.llm", description="Run one corpus job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--out-dir", required=True, help="new folder for the Parquet result"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(options.master), options.data_dir).write.parquet(
        options.out_dir
    )


if __name__ == "__main__":
    main()
