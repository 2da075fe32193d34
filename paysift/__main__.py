"""Run one job from the command line and write its result as Parquet.

    python -m paysift history_jobs.recent_amount_spikes /data/payments /data/out/spikes
    spark-submit --py-files paysift.zip -m paysift profile_jobs.clean_raw_payments ...

The job is ``<module>.<function>`` from :mod:`paysift.plans`; it reads its
tables from the folder given second, and the result goes to the path given
third (which must not exist).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m paysift", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in paysift.plans, e.g. score_jobs.roc_auc")
    parser.add_argument("base_dir", help="folder holding the input tables")
    parser.add_argument("out_path", help="where the result is written as Parquet")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.partition(".")
    job = getattr(importlib.import_module(f"paysift.plans.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"paysift {args.job}").getOrCreate()
    job(spark, args.base_dir).write.mode("errorifexists").parquet(args.out_path)


if __name__ == "__main__":
    main()
