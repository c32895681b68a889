"""Run a corpus operator with production settings and write the result as a Parquet table."""

import argparse
from collections.abc import Sequence

from habitlens.llm import queries
from habitlens.session import build_session
from habitlens.sources.parquet import read_table, table_path

JOBS = (
    queries.near_duplicates,
    queries.token_counts,
    queries.likelihood_scores,
    queries.shard_layout,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.benchmark_contamination,
    queries.quality_verdicts,
    queries.source_mix,
    queries.personal_data,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, write a new table named after it and show the first rows."""
    parser = argparse.ArgumentParser(
        prog="python -m habitlens.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        )
        job_parser.add_argument("tables_dir")
        job_parser.add_argument("output_dir")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    job_name = args.job.__name__
    spark = build_session(f"habitlens {job_name}")
    args.job(spark, args.tables_dir).write.parquet(
        table_path(args.output_dir, job_name)
    )
    read_table(spark, args.output_dir, job_name).show()


if __name__ == "__main__":
    main()
