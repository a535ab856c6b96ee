"""Command-line entry points for the whole jobs (usable with spark-submit).

    python -m fleetwear.jobs clean    --input TABLES --output CLEAN
    python -m fleetwear.jobs train    --input TABLES --output OUT [--fleet 11] [--split-by row|unit]
    python -m fleetwear.jobs intake   --input TABLES --output OUT
    python -m fleetwear.jobs score    --input TABLES --model OUT/model --output PRED
    python -m fleetwear.jobs evaluate --input TABLES --output REPORTS [--skip-existing]
    python -m fleetwear.jobs merge    --input TABLES --store CURATED [--slice-days 30]

``TABLES`` is a folder of ``<name>.parquet`` tables. The session takes its master and its
shared ``spark.checkpoint.dir`` from spark-submit or the environment.
"""

from __future__ import annotations

import argparse

from fleetwear.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetwear.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    clean = sub.add_parser("clean")
    clean.add_argument("--input", required=True)
    clean.add_argument("--output", required=True)
    train = sub.add_parser("train")
    train.add_argument("--input", required=True)
    train.add_argument("--output", required=True)
    train.add_argument("--fleet", type=int, default=11)
    train.add_argument("--split-by", choices=["row", "unit"], default="row")
    intake = sub.add_parser("intake")
    intake.add_argument("--input", required=True)
    intake.add_argument("--output", required=True)
    score = sub.add_parser("score")
    score.add_argument("--input", required=True)
    score.add_argument("--model", required=True)
    score.add_argument("--output", required=True)
    evaluate = sub.add_parser("evaluate")
    evaluate.add_argument("--input", required=True)
    evaluate.add_argument("--output", required=True)
    evaluate.add_argument("--skip-existing", action="store_true")
    merge = sub.add_parser("merge")
    merge.add_argument("--input", required=True)
    merge.add_argument("--store", required=True)
    merge.add_argument("--slice-days", type=int, default=30)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.job == "clean":
        from fleetwear.plans.history import run_clean

        print(run_clean(spark, args.input, args.output).count())
    elif args.job == "train":
        from fleetwear.plans.training import TrainingSpec, run_training

        result = run_training(spark, args.input, args.output, TrainingSpec(fleet_id=args.fleet, split_by=args.split_by))
        result.table(spark, "metrics").show(truncate=False)
    elif args.job == "intake":
        from fleetwear.plans.intake import run_intake

        run_intake(spark, args.input, args.output).show(truncate=False)
    elif args.job == "score":
        from fleetwear.plans.scoring import run_scoring

        preds = run_scoring(spark, args.input, args.model, args.output)
        preds.orderBy("batch_id", "unit", "time").show(5)
    elif args.job == "evaluate":
        from fleetwear.plans.evaluation import run_evaluation

        run_evaluation(spark, args.input, args.output, args.skip_existing).show(truncate=False)
    elif args.job == "merge":
        from fleetwear.plans.curation import run_merge

        print(run_merge(spark, args.input, args.store, args.slice_days).count())


if __name__ == "__main__":
    main()
