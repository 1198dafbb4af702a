"""Run one corpus operator on a whole table: ``python -m starlathe.llm NAME DATA OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starlathe.llm import queries
from starlathe.plans import discover_queries
from starlathe.session import build_session
from starlathe.sinks.lake import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_queries([queries.__name__])
    parser = argparse.ArgumentParser(
        "starlathe.llm",
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=jobs, metavar="NAME", help="one of the jobs below"
    )
    parser.add_argument(
        "data", help="the folder of corpus tables, such as documents.parquet"
    )
    parser.add_argument("output", help="the Parquet folder to overwrite")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    write_parquet(jobs[args.name](spark, args.data), args.output)


if __name__ == "__main__":
    main()
