"""Run a built-in corpus query: `python -m ratemill.llm QUERY --data FOLDER --output FOLDER`."""

import argparse

from ratemill.llm.queries import QUERIES
from ratemill.session import build_session


def main() -> None:
    """Run the selected query and write its result as Parquet."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m ratemill.llm", description="Run a corpus query on Spark."
    )
    parser.add_argument(
        "query", choices=queries_by_name, metavar="query", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    options = parser.parse_args()
    queries_by_name[options.query](
        build_session(options.master), options.data
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
