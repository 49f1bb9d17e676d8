"""Run one ready-made report over a corpus folder and store it as Parquet."""

import argparse
from collections.abc import Sequence

from tallyframe.llm.queries import REPORTS
from tallyframe.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested report, write it as Parquet and show its first rows."""
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(prog="tallyframe.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the report")
    args = parser.parse_args(argv)
    spark = build_session()
    reports[args.report](spark, args.data).write.parquet(args.output)
    spark.read.parquet(args.output).show()


if __name__ == "__main__":
    main()
