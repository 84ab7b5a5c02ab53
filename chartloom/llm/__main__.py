"""Apply one text operator to a corpus, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chartloom.llm.jobs import JOBS, license_labels
from chartloom.runtime.filesystem import SharedPath
from chartloom.runtime.scratch import temporary_tables
from chartloom.runtime.session import build_session, configure_shuffle_partitions


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m chartloom.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--source", required=True, help="folder of the corpus's Parquet tables"
    )
    parser.add_argument(
        "--target", required=True, help="folder to write, which must not exist"
    )
    parser.add_argument(
        "--templates", help="for license_labels, a folder of license texts"
    )
    args = parser.parse_args(argv)
    if args.templates and JOBS[args.job] is not license_labels:
        parser.error("--templates only applies to license_labels")
    options = {"template_dir": args.templates} if args.templates else {}

    spark = SparkSession.getActiveSession() or build_session()
    configure_shuffle_partitions(spark, SharedPath(spark, args.source).size())
    with temporary_tables(spark):
        JOBS[args.job](spark, args.source, **options).write.parquet(args.target)


if __name__ == "__main__":
    main()
