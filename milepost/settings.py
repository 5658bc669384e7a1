"""Per-step Spark configuration, applied without modifying the caller's session."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Write options that disable checksum files; Parquet has its own checksums. On a mounted directory
# Hadoop writes one per part file and, without its native library, spawns a process per new file.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` bound to a clone of its session with ``settings`` applied."""
    spark = df.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    dataset_cls = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_cls.ofRows(cloned_session._jsparkSession, df._jdf.logicalPlan()),
        cloned_session,
    )


def with_defaults(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Like :func:`with_settings`, but values already set on the session take precedence."""
    conf = df.sparkSession.conf
    return with_settings(
        df, {key: conf.get(key, None) or default for key, default in settings.items()}
    )


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Enable shuffle file cleanup as soon as the write finishes, for a ``df`` written only once."""
    return with_defaults(
        df, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
