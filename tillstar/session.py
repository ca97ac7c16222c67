"""Session settings and the shared working folder for jobs.

Jobs that write intermediate or staged tables put them under the folder the
cluster names in `spark.checkpoint.dir` (a shared, durable file system), so a
lost executor never loses a written stage. Each run takes its own subfolder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

Item, Result = TypeVar("Item"), TypeVar("Result")

# Settings the plans rely on for scale: adaptive execution re-plans joins and
# partition counts from measured sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs need a shared folder to write to")
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tillstar/{label}-{uuid.uuid4().hex[:12]}"


def side_by_side(spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]) -> list[Result]:
    """`work` for every item at the same time, for small jobs that leave most cores idle; jobs keep the caller's group."""
    calls = [(inheritable_thread_target(spark)(work), item) for item in items]
    with ThreadPoolExecutor(len(calls) or 1) as pool:
        return [call.result() for call in [pool.submit(*call) for call in calls]]


def settled(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a fresh run folder and read it back, so that later plans know its true size."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
