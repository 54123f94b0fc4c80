"""CLI for the corpus queries: ``python -m tickyard.llm NAME --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickyard.llm.queries import QUERIES
from tickyard.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tickyard.llm", description="Prepare a training corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__,
            help=inspect.getdoc(query).partition("\n")[0].replace("%", "%%"),
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result, as Parquet"
        )
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            subparser.add_argument(f"--{parameter.name}", default=parameter.default)
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output_dir = options.pop("output")
    query(SparkSession.getActiveSession() or build_session(), **options).write.parquet(
        output_dir
    )


if __name__ == "__main__":
    main()
