"""The command line of the corpus jobs. Each reads a data folder and writes one Parquet table."""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from firmlake.llm import queries
from firmlake.session import build_session
from firmlake.store.location import Location

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "quality-outliers": queries.quality_outliers,
    "personal-data": queries.personal_data,
    "maximal-chats": queries.maximal_chats,
    "near-copies": queries.near_copies,
    "packed-sequences": queries.packed_sequences,
    "page-texts": queries.page_texts,
    "benchmark-leaks": queries.benchmark_leaks,
    "fuzzy-repeats": queries.fuzzy_repeats,
    "exact-repeats": queries.exact_repeats,
    "declared-licenses": queries.declared_licenses,
    "aligned-tokens": queries.aligned_tokens,
    "hilbert-shards": queries.hilbert_shards,
    "vector-codes": queries.vector_codes,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected by the command-line arguments."""
    parser = ArgumentParser(prog="python -m firmlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in JOBS.items():
        _configure_job_parser(subparsers.add_parser(name, help=job.__doc__), job)
    _run(parser, argv)


def run_job(job: Job, argv: Sequence[str] | None = None) -> None:
    """Run the given job as a standalone command-line program."""
    parser = ArgumentParser()
    _configure_job_parser(parser, job)
    _run(parser, argv)


def _configure_job_parser(parser: ArgumentParser, job: Job) -> None:
    parser.description = job.__doc__
    parser.add_argument(
        "data_dir", help="the folder of input tables, such as documents.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    parser.set_defaults(job=job)


def _run(parser: ArgumentParser, argv: Sequence[str] | None) -> None:
    args = parser.parse_args(argv)
    spark = build_session()
    # Fail fast: the write would only reject an existing path after most of the work is done.
    if Location(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    args.job(spark, args.data_dir).write.parquet(args.output)
