"""Command line: run the monthly summary job or the daily run on a landing folder.

    spark-submit --py-files climetric.zip -m climetric summary-job IN OUT 2024-05-01
    python -m climetric daily-run IN OUT 2024-05-01

Errors are logged and end the process with a non-zero status.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys

from pyspark.sql import SparkSession

from climetric.plans import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="climetric")
    parser.add_argument("command", choices=["summary-job", "daily-run"])
    parser.add_argument("input_dir", help="landing folder with the daily CSV files")
    parser.add_argument("output_dir", help="folder that receives weather_summary_<date>")
    parser.add_argument("execution_date", help="run date, yyyy-MM-dd; names the snapshot")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"climetric-{args.command}").getOrCreate()
    try:
        if args.command == "summary-job":
            jobs.summary_job_main(spark, args.input_dir, args.output_dir, args.execution_date)
        else:
            jobs.daily_run_main(spark, args.input_dir, args.output_dir,
                                dt.date.fromisoformat(args.execution_date))
        return 0
    except Exception:
        logging.getLogger("climetric").exception("%s failed", args.command)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
