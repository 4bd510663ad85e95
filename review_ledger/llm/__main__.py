"""Run one of the corpus jobs, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from review_ledger.llm.jobs import JOBS
from review_ledger.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m review_ledger.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--source", required=True, help="folder of the input tables")
    parser.add_argument(
        "--result", required=True, help="new folder for the result's rows"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](get_session(), args.source).write.parquet(args.result)


if __name__ == "__main__":
    main()
