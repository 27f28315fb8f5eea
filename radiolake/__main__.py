"""Command line: ``python -m radiolake <job> ...`` runs one job on the active Spark master.

Jobs:
  prepare IMAGE_GLOB LABELS_CSV OUT_DIR [--width W] [--height H]
  score DATA_DIR OUT_DIR [--head HEAD_ID]
  train DATA_DIR OUT_DIR [--seed N]
  explain DATA_DIR OUT_DIR [--head HEAD_ID]

``score``, ``train`` and ``explain`` read the Parquet tables under DATA_DIR.
Each prints its result table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from radiolake.findings import DEFAULT_HEAD


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="radiolake")
    jobs = parser.add_subparsers(dest="job", required=True)
    p = jobs.add_parser("prepare")
    p.add_argument("image_glob")
    p.add_argument("labels_csv")
    p.add_argument("out_dir")
    p.add_argument("--width", type=int, default=224)
    p.add_argument("--height", type=int, default=224)
    for name in ("score", "explain"):
        q = jobs.add_parser(name)
        q.add_argument("data_dir")
        q.add_argument("out_dir")
        q.add_argument("--head", default=DEFAULT_HEAD)
    t = jobs.add_parser("train")
    t.add_argument("data_dir")
    t.add_argument("out_dir")
    t.add_argument("--seed", type=int, default=42)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"radiolake-{args.job}").getOrCreate()
    if args.job == "prepare":
        from radiolake.plans.prepare import prepare_from_files

        result = prepare_from_files(spark, args.image_glob, args.labels_csv, args.out_dir, args.width, args.height)
    elif args.job == "score":
        from radiolake.plans.scoring import score_test_fold

        result = score_test_fold(spark, args.data_dir, args.head, args.out_dir)
    elif args.job == "train":
        from radiolake.plans.training import train_and_evaluate

        result = train_and_evaluate(spark, args.data_dir, args.out_dir, args.seed)
    else:
        from radiolake.plans.explain import explain_top_class

        result = explain_top_class(spark, args.data_dir, args.head, args.out_dir)
    result.show(50, truncate=False)


if __name__ == "__main__":
    main()
