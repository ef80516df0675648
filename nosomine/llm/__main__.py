"""Run one job over a folder of tables: ``python -m nosomine.llm JOB --input IN --output OUT``."""

import argparse
import inspect
from collections.abc import Sequence

from nosomine.llm import queries
from nosomine.session import build_session

_JOBS = (
    queries.page_texts,
    queries.document_licenses,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.deduplicated_lines,
    queries.near_duplicate_groups,
    queries.embedding_duplicates,
    queries.nearest_vectors,
    queries.mixed_documents,
    queries.token_digests,
    queries.filter_interactions,
    queries.resampled_documents,
    queries.document_secrets,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result as Parquet. The output folder must not already exist."""
    parser = argparse.ArgumentParser(prog="nosomine.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.add_argument("--input", required=True, help="folder of input tables")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
