"""Run one corpus job over a folder of tables, and store its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from sluice.registry import get_area_jobs
from sluice.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    jobs = get_area_jobs("llm")
    parser = argparse.ArgumentParser(prog="sluice.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--data", required=True, help="folder of the tables, or catalog:DATABASE"
    )
    parser.add_argument("--out", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    jobs[args.job](build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
