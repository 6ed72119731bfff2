"""Command-line interface for corpus queries. See ``python -m starmart.llm --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from starmart.llm.queries import QUERIES
from starmart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query on a directory of tables and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m starmart.llm",
        epilog="\n".join(
            f"{name:26} {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those below"
    )
    parser.add_argument("data_dir", help="a folder with the tables as <name>.parquet")
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    QUERIES[args.query](build_session(args.master), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
