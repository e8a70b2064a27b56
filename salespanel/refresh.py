"""Command line: refresh every report after a collection launch.

    python -m salespanel.refresh <tables folder> <output folder>

Exits with status 1 when the latest collector run or the newest file of any
enabled source failed, so a scheduler can flag the launch, after writing every
table.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from salespanel.plans.refresh import refresh_all_reports


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(__doc__)
        return 2
    spark = SparkSession.builder.appName("salespanel-refresh").getOrCreate()
    summary = refresh_all_reports(spark, argv[1], argv[2]).collect()
    for row in summary:
        print(f"{row.table}\t{row.path}")
    ok = all(row.load_ok for row in summary)
    print("load ok" if ok else "load failed: an enabled source's latest run or newest file did not pass")
    return 0 if ok else 1


if __name__ == "__main__":
    sys.exit(main(sys.argv))
