"""Command line entry points, one per job: ``python -m reviewlens <job> [arguments]``.

Jobs: ``etl`` (labeled JSON Lines -> staged Parquet), ``train`` (staged table ->
new classifier version), ``predict`` (staged table + version -> id,prediction
CSV), ``main`` (etl then train), ``etl_predict`` (etl then predict),
``train_rating`` (rated JSON Lines -> saved rating chain) and
``predict_rating`` (saved chain + JSON Lines -> prediction CSV). Submit with
``spark-submit`` and ship this package with ``--py-files``.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from reviewlens.plans import labels, rating, staging, workflows

log = logging.getLogger("reviewlens")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="reviewlens")
    jobs = p.add_subparsers(dest="job", required=True)

    etl = jobs.add_parser("etl", help="labeled JSON Lines -> staged Parquet")
    etl.add_argument("--etl_path_in", required=True)
    etl.add_argument("--etl_path_out", required=True)
    etl.add_argument("--single_file", action="store_true", help="merge the output into one Parquet file")

    train = jobs.add_parser("train", help="staged table -> new version of a named classifier")
    train.add_argument("--train_path", required=True)
    train.add_argument("--model_name", required=True)
    train.add_argument("--C", type=float, default=labels.DEFAULT_C, help="inverse of the L2 penalty strength")
    train.add_argument("--seed", type=int, default=labels.DEFAULT_SEED)
    train.add_argument("--registry", default=None, help="model registry root folder")

    predict = jobs.add_parser("predict", help="staged table + version -> id,prediction CSV")
    predict.add_argument("--test_path_in", required=True)
    predict.add_argument("--pred_path_out", required=True)
    predict.add_argument("--model_name", required=True)
    predict.add_argument("--model_version", type=int, required=True)
    predict.add_argument("--registry", default=None)

    main = jobs.add_parser("main", help="labeled JSON Lines -> staged Parquet -> new classifier version")
    main.add_argument("--train_path_in", required=True)
    main.add_argument("--model_name", required=True)
    main.add_argument("--C", type=float, default=labels.DEFAULT_C)
    main.add_argument("--staged_path", default=None)
    main.add_argument("--registry", default=None)

    etl_predict = jobs.add_parser("etl_predict", help="keyed JSON Lines -> staged Parquet -> id,prediction CSV")
    etl_predict.add_argument("--test_path_in", required=True)
    etl_predict.add_argument("--pred_path_out", required=True)
    etl_predict.add_argument("--model_name", required=True)
    etl_predict.add_argument("--model_version", type=int, required=True)
    etl_predict.add_argument("--staged_path", default=None)
    etl_predict.add_argument("--registry", default=None)

    train_rating = jobs.add_parser("train_rating", help="rated JSON Lines -> saved rating chain")
    train_rating.add_argument("train_dataset_path")
    train_rating.add_argument("model_path")

    predict_rating = jobs.add_parser("predict_rating", help="saved rating chain + JSON Lines -> prediction CSV")
    predict_rating.add_argument("model_path")
    predict_rating.add_argument("test_dataset_path")
    predict_rating.add_argument("predict_path")
    return p


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    if args.job == "etl":
        staging.etl(spark, args.etl_path_in, args.etl_path_out, single_file=args.single_file)
    elif args.job == "train":
        version = labels.train(spark, args.train_path, args.model_name, C=args.C, seed=args.seed,
                               registry_root=args.registry)
        log.info("saved %s version %d", args.model_name, version)
    elif args.job == "predict":
        n = labels.predict(spark, args.test_path_in, args.pred_path_out, args.model_name, args.model_version,
                           registry_root=args.registry)
        log.info("scored %d rows", n)
    elif args.job == "main":
        version, _ = workflows.etl_and_train(spark, args.train_path_in, args.model_name, C=args.C,
                                             staged_path=args.staged_path, registry_root=args.registry)
        log.info("saved %s version %d", args.model_name, version)
    elif args.job == "etl_predict":
        n = workflows.etl_and_predict(spark, args.test_path_in, args.pred_path_out, args.model_name,
                                      args.model_version, staged_path=args.staged_path,
                                      registry_root=args.registry)
        log.info("scored %d rows", n)
    elif args.job == "train_rating":
        rating.train_rating_model_job(spark, args.train_dataset_path, args.model_path)
    elif args.job == "predict_rating":
        rating.predict_ratings_job(spark, args.model_path, args.test_dataset_path, args.predict_path)


def main() -> None:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    args = _parser().parse_args()
    spark = SparkSession.builder.appName(f"reviewlens {args.job}").getOrCreate()
    try:
        run(args, spark)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
