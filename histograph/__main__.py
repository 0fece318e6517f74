"""Command-line entry for the whole jobs.

    python -m histograph histogram-text  INPUT OUTPUT [--style spaced]
    python -m histograph histogram-csv   INPUT OUTPUT
    python -m histograph histogram-sql   INPUT LOCATION [--prefix pixels]    (report in LOCATION/PREFIX_report)
    python -m histograph components      INPUT OUTPUT [--variant bounded|declared|edges|converged] [--rounds 5]

INPUT is a folder or glob of text files (one line each), or Parquet with a ``line``
column when ``--parquet`` is given.  Text lines get a ``line_id`` from their
position in the input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histograph.session import build_session


def read_lines(spark: SparkSession, path: str, parquet: bool) -> DataFrame:
    if parquet:
        return spark.read.parquet(path)
    text = spark.read.text(path).select(F.col("value").alias("line"))
    return text.select(F.monotonically_increasing_id().alias("line_id"), "line")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="histograph")
    parser.add_argument("--master", default=None)
    parser.add_argument("--parquet", action="store_true", help="INPUT is Parquet with a line column")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("histogram-text")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--style", default="spaced")
    p = sub.add_parser("histogram-csv")
    p.add_argument("input")
    p.add_argument("output")
    p = sub.add_parser("histogram-sql")
    p.add_argument("input")
    p.add_argument("location")
    p.add_argument("--prefix", default="pixels")
    p = sub.add_parser("components")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--variant", choices=["bounded", "declared", "edges", "converged"], default="converged")
    p.add_argument("--rounds", type=int, default=5)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    lines = read_lines(spark, args.input, args.parquet)
    if args.job == "histogram-text":
        from histograph.plans.histogram_jobs import histogram_text_job

        histogram_text_job(lines, args.output, args.style)
    elif args.job == "histogram-csv":
        from histograph.plans.histogram_jobs import histogram_csv_job

        histogram_csv_job(lines, args.output)
    elif args.job == "histogram-sql":
        from histograph.plans.histogram_jobs import histogram_sql_job

        report = histogram_sql_job(spark, lines, args.location, args.prefix)
        report.write.csv(f"{args.location}/{args.prefix}_report")
    else:
        from histograph.plans import component_jobs as J

        if args.variant == "bounded":
            J.bounded_components_job(spark, lines, args.output, args.rounds)
        elif args.variant == "declared":
            J.declared_components_job(spark, lines, args.output, args.rounds)
        elif args.variant == "edges":
            J.edge_superstep_components_job(spark, lines, args.output, args.rounds)
        else:
            J.converged_components_job(spark, lines, args.output)


if __name__ == "__main__":
    main()
