"""Ends of the steps of a long job."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from sievekit.session import scratch_path

#: Folders that ``finish_step`` made in this process, by the table that reads them.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def finish_step(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder, and read again.

    Spark deletes a shuffle's files once the driver's JVM has collected the plan
    that made them.  A small driver may not collect for a long time, while the
    executors' disks fill, so a collection is asked for before each step: by then
    nothing refers to the plans of the steps before it.
    """
    spark = df.sparkSession
    spark.sparkContext._jvm.System.gc()
    path = scratch_path(spark, "step")
    df.write.parquet(path)
    step = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[step] = path
    return step


def drop_steps(*steps: DataFrame) -> None:
    """Delete the files of finished steps that no table still to be computed reads."""
    for step in steps:
        context = step.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(step))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
