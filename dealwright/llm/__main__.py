"""Run one corpus job: ``python -m dealwright.llm JOB DATA_DIR OUTPUT_DIR``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from dealwright.llm.jobs import JOBS
from dealwright.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its report as Parquet."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = ArgumentParser(prog="dealwright.llm", description="Run one corpus job.")
    parser.add_argument("--master", help="Spark master, such as local[8]")
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("data_dir", help="the folder of the Parquet tables")
    parser.add_argument("output_dir", help="a new folder for the report")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session(args.master)
    jobs_by_name[args.job](spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
