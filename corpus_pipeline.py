"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns, regardless of their names, and pass nulls
through. Every stage processes the full text without truncation and returns an empty DataFrame for
empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm import queries
from milepost.llm.line_dedup import drop_repeated_lines
from milepost.llm.near_dedup import drop_near_duplicates
from milepost.llm.quality import filter_by_quality
from milepost.llm.secret_scan import redact_secrets
from milepost.llm.tables import release_shuffle_files
from milepost.operators.skew import spread
from milepost.plans.inputs import table
from milepost.workspace import IterationCheckpoint, scratch_scope


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` after the text has been modified."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is far higher than that of the trusted documents.

    Null, empty and blank texts are also dropped. Each row is scored on its own text, so duplicate
    rows get the same result. The threshold is inclusive, and a null language is its own group.
    """
    return filter_by_quality(spread(docs), queries.read_trusted_ids(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence.

    A document that loses at least four fifths of its text is dropped as a near duplicate, since its
    few remaining lines would match nothing in the next stage. Null and empty texts are unchanged.
    Occurrences are ordered by id, nulls last. Rows with the same id and text get the same result.
    """
    text_bytes = F.octet_length("text")
    other_columns = F.struct("*").dropFields("text").alias("rest")
    deduped_df = drop_repeated_lines(
        spread(docs).select("doc_id", "text", other_columns, text_bytes.alias("size"))
    )
    has_enough_text = F.col("text").rlike(r"\S") & (5 * text_bytes > F.col("size"))
    filtered_df = deduped_df.where((F.col("lines_removed") == 0) | has_enough_text)
    return _update_char_counts(filtered_df.select("rest.*", "text").to(docs.schema))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest id in each group.

    Null, empty and blank texts form one group. Null ids sort last, ties are broken by text hash,
    and identical rows are reduced to one.
    """
    return drop_near_duplicates(spread(docs))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and card numbers with a placeholder.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return _update_char_counts(redact_secrets(spread(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 2048 tokens.

    A null or empty text becomes one chunk with only the end token. Long texts are split without
    truncation. All rows are packed, including duplicates and rows with a null id.
    """
    return queries.plan_sequences(spread(docs))


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    with scratch_scope(spark) as keep:
        for _, stage in STAGES:
            docs = checkpoint.replace(stage(spark, docs, sf_dir))
            release_shuffle_files(spark)
        return keep(docs)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the packing plan")
    arguments = parser.parse_args()
    with SparkSession.builder.appName("corpus pipeline").getOrCreate() as session:
        run(session, arguments.tables).write.parquet(arguments.output)
