"""Command-line entry: publish the outputs of one snapshot folder.

    spark-submit --py-files civicledger.zip civicledger/cli.py publish --root <snapshot> --out <folder> --as-of 2024-10-24
    python -m civicledger.cli publish --root <snapshot> --out <folder> --as-of 2024-10-24
"""

from __future__ import annotations

import argparse
from datetime import date

from civicledger.plans.storage import publish_outputs
from civicledger.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="civicledger")
    sub = parser.add_subparsers(dest="command", required=True)
    pub = sub.add_parser("publish", help="build the ledger and publish contributions and expenditures")
    pub.add_argument("--root", required=True, help="snapshot folder with one Parquet dataset per collection")
    pub.add_argument("--out", required=True, help="folder of the published tables")
    pub.add_argument("--as-of", required=True, type=date.fromisoformat, help="date of the run (YYYY-MM-DD)")
    args = parser.parse_args(argv)
    spark = build_session()
    runs = publish_outputs(spark, args.root, args.out, args.as_of)
    for name, run in runs.items():
        print(f"{name}: published ({run})")


if __name__ == "__main__":
    main()
