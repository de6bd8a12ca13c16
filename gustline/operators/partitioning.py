"""Partitioning helpers that maintain parallelism when input size is a poor estimate of compute cost."""

from pyspark.sql import DataFrame, SparkSession


def task_count(spark: SparkSession) -> int:
    """Return the partition count to request for a small shuffle that feeds an expensive stage.

    Without an explicit count, adaptive query execution would coalesce the partitions based on their size.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has fewer partitions than that.

    A few highly compressed files would otherwise limit expensive per-row work to a few tasks. Large inputs
    already have enough partitions and aren't shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
