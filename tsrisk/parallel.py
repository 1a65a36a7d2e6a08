"""Helpers that increase parallelism when a single step would underutilise the cluster."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Every action runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition before expensive parsing if the input files are too small to give every core a split."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    min_split_bytes = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(scans.apply(i).stats().sizeInBytes() for i in range(scans.size()))
    return (
        df.repartition(num_cores) if input_bytes < num_cores * min_split_bytes else df
    )
