"""Write and read job reports as versioned tables."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyframe.storage.versioned import VersionedTable

_CONCURRENT_REPORTS = 4


def write_reports(
    reports: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each report as a new version of `<output_dir>/<name>` and return the written tables.

    Reports end in small stages, so several are written concurrently to keep the executors busy.
    """
    with ThreadPoolExecutor(_CONCURRENT_REPORTS) as pool:
        futures = {}
        for name, report in reports.items():
            table = VersionedTable(report.sparkSession, f"{output_dir}/{name}")
            write_task = inheritable_thread_target(report.sparkSession)(table.write)
            futures[name] = pool.submit(write_task, report)
    return {name: future.result() for name, future in futures.items()}


def read_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the latest complete version of a report."""
    return VersionedTable(spark, f"{output_dir}/{name}").read()
