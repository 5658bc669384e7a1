"""Readers for the input tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.crashes import parse_crashes
from milepost.operators.decoding import decode_alerts, select_alerts
from milepost.sources.lines import read_lines
from milepost.sources.snapshots import read_snapshots
from milepost.sources.tables import scan_table


def path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_table(spark, path(data_dir, name))


def alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, path(data_dir, "alert_lines"))


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_alerts(alert_lines(spark, data_dir)).valid


def accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_alerts(alert_lines(spark, data_dir), types=["ACCIDENT"])


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_snapshots(spark, path(data_dir, "feed_snapshots"))


def crash_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, path(data_dir, "crash_lines"))


def crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_crashes(crash_lines(spark, data_dir)).valid


def split_into_batches(
    rows: DataFrame, range_col: Column, max_batches: int
) -> list[DataFrame]:
    """Split rows into at most ``max_batches`` batches for an incremental backfill.

    Batches cover evenly spaced ranges of the integer ``range_col``. Every row is in exactly one.
    """
    low, high = rows.agg(F.min(range_col), F.max(range_col)).first()
    if low is None:
        return [rows]
    step = (high - low) // max_batches + 1
    return [
        rows.where(range_col.between(start, min(start + step - 1, high)))
        for start in range(low, high + 1, step)
    ]
