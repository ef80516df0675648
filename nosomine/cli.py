"""Command-line interface with one subcommand for each public job in ``nosomine.plans``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from nosomine.plans import (
    deliveries,
    estimates,
    evaluation,
    evidence,
    ingest,
    lists,
    lookups,
    maintenance,
    models,
    reports,
    revisions,
    similarity,
    streams,
    text,
)
from nosomine.session import build_session
from nosomine.settings import DEFAULTS, Settings
from nosomine.sinks.tables import StoredTable

_MODULES = (
    reports,
    lookups,
    maintenance,
    revisions,
    ingest,
    deliveries,
    text,
    lists,
    evaluation,
    evidence,
    similarity,
    estimates,
    models,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and "spark" in inspect.signature(function).parameters
}

# Maps each supported job parameter to its CLI flag and argparse options.
_FLAGS = {
    "data_dir": ("--input", {"required": True, "help": "folder of input tables"}),
    "path": ("--input", {"required": True, "help": "file or folder to load"}),
    "output_dir": (
        "--output",
        {"required": True, "help": "folder for what the job writes"},
    ),
    "gene_ids": (
        "--gene-ids",
        {"nargs": "+", "help": "genes, in place of the request table"},
    ),
    "curated_file": (
        "--curated-file",
        {"help": "tab-separated geneId and diseaseName"},
    ),
    "quoted": (
        "--quoted",
        {"action": "store_true", "help": "curated values may be in quotes"},
    ),
    "generic_terms_file": (
        "--generic-terms-file",
        {"help": "CSV with the header Name"},
    ),
    "disease_id": ("--disease-id", {"help": "the disease to rank genes for"}),
    "gene_id": ("--gene-id", {"required": True, "help": "the gene to answer for"}),
    "store_dir": (
        "--from-store",
        {"required": True, "help": "what prepare_store wrote"},
    ),
    "word_tables_dir": (
        "--word-tables",
        {"help": "refuse a store made with other word tables"},
    ),
    "dump_dir": ("--dump", {"required": True, "help": "folder of bulk XML files"}),
    "gene_dump_dir": (
        "--gene-dump",
        {"required": True, "help": "folder of bulk gene XML"},
    ),
    "link_dump_dir": (
        "--link-dump",
        {"required": True, "help": "folder of bulk link XML"},
    ),
    "archive_dir": (
        "--archive",
        {"required": True, "help": "folder of saved result files"},
    ),
    "tagger_dir": ("--tagger", {"required": True, "help": "a saved tagger"}),
    "recognizer_dir": (
        "--recognizer",
        {"required": True, "help": "a saved recognizer"},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each subcommand's options from its job's signature."""
    parser = argparse.ArgumentParser(prog="nosomine")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        parameters = inspect.signature(job).parameters
        for parameter, (flag, options) in _FLAGS.items():
            if parameter in parameters:
                command.add_argument(flag, dest=parameter, **options)
        if "settings" in parameters:
            _add_config_arguments(command)
        if {"settings", "data_dir"} <= parameters.keys():
            command.add_argument(
                "--store", help="folder of mentions and parsed records to reuse"
            )
        command.add_argument(
            "--save-rows", metavar="TABLE", help="also store the returned rows"
        )
        command.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    job_kwargs = {name: value for name, value in vars(args).items() if name in _FLAGS}
    if "threshold" in args:
        try:
            job_kwargs["settings"] = Settings(
                max_papers=args.max_papers,
                threshold=args.threshold,
                distinct_candidates=args.distinct_candidates,
                store=getattr(args, "store", None),
            )
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("nosomine").setLevel(logging.INFO)
    spark = build_session()
    result_df = JOBS[args.job](spark, **job_kwargs)
    if args.save_rows:
        result_df = StoredTable(spark, args.save_rows).write(result_df)
    result_df.show(args.show, truncate=False)


def _add_config_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--max-papers",
        type=int,
        default=DEFAULTS.max_papers,
        help="papers read per gene",
    )
    command.add_argument(
        "--threshold",
        type=int,
        default=DEFAULTS.threshold,
        help="lowest score that confirms",
    )
    command.add_argument(
        "--distinct-candidates",
        action="store_true",
        help="list each disease once per gene",
    )
