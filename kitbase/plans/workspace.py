"""Where jobs that write tables put them.

Written tables and streaming checkpoints live under the shared folder the
cluster names in `spark.checkpoint.dir`, so every executor and a restarted
driver see them. Each run takes a fresh sub-folder. Jobs whose tables are only
steps towards a result run in `only_result`, which deletes those steps.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for written tables and checkpoints")
    return base.rstrip("/")


_run_folder: ContextVar[str | None] = ContextVar("run_folder", default=None)


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`, under the shared root or the run that it belongs to."""
    return f"{_run_folder.get() or shared_root(spark) + '/kitbase'}/{job}/{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[None]:
    """Whatever is written within the block goes to one new folder, which is deleted when the block ends."""
    folder = new_work_dir(spark, f"{job}_steps")
    before = _run_folder.set(folder)
    try:
        yield
    finally:
        _run_folder.reset(before)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def only_result(spark: SparkSession, job: str, make: Callable[[], DataFrame]) -> DataFrame:
    """What `make` returns, computed and written. All other tables that it wrote on the way are deleted."""
    result = f"{new_work_dir(spark, job)}/result"
    with scratch_folder(spark, job):
        made = make()
        made.write.parquet(result)
    return spark.read.schema(made.schema).parquet(result)


def written(df: DataFrame, job: str) -> DataFrame:
    """`df` as a Parquet table in a fresh folder: computed once, and with a size that plans can rely on."""
    path = f"{new_work_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
