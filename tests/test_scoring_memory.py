from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, spark_partition_id

from gustline.features.scoring import ScoringSeries, fill_scoring_gaps
from gustline.functions.times import time_literal
from gustline.session import lent_settings


def test_history_scan_limits_files_per_task_at_low_parallelism(
    spark: SparkSession, tmp_path: Path
):
    path = str(tmp_path / "history")
    ts = time_literal(datetime(2020, 6, 1)).alias("ts")
    spark.range(0, 32, 1, 32).select(
        col("id").cast("string").alias("series"), ts
    ).write.parquet(path)

    # Spark assumes a 4 MB open cost per file. Use the partition ID as the value to track which task read each series.
    with lent_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        series = ScoringSeries.of(
            spark.read.parquet(path).withColumn(
                "value", spark_partition_id().cast("double")
            )
        )

    files_per_task = [
        row["count"]
        for row in series.cells(fill_scoring_gaps()).groupBy("value").count().collect()
    ]
    assert sum(files_per_task) == 32
    assert max(files_per_task) <= 4
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
