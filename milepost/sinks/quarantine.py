"""Keep the feed documents that a job rejects, in ``_quarantine/documents`` inside its output."""

import logging

from pyspark.sql import DataFrame, SparkSession

from milepost.sinks.tables import append_new_rows
from milepost.sources.snapshots import read_rejected_documents
from milepost.sources.tables import is_parquet
from milepost.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)


def quarantine_rejects(rejected: DataFrame, output_path: str) -> None:
    """Log reject counts by reason and append the documents that are not already quarantined."""
    with scratch_scope(rejected.sparkSession):
        rejected = materialize(rejected)
        if counts := dict(rejected.groupBy("reason").count().collect()):
            log.warning(
                "Rejected feed documents, kept in %s/_quarantine: %s",
                output_path,
                counts,
            )
            append_new_rows(rejected, f"{output_path}/_quarantine/documents")


def set_aside_documents(
    spark: SparkSession, snapshots_path: str, output_path: str
) -> None:
    """Quarantine rejected documents from ``snapshots_path``. Parquet input has no rejects."""
    if not is_parquet(snapshots_path):
        quarantine_rejects(read_rejected_documents(spark, snapshots_path), output_path)
