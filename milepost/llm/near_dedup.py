"""Detect near-duplicate documents with BagMinHash, LSH banding and exact shingle multiset overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.measures import SimilarityMeasure, WordBags
from milepost.llm.similarity import cluster_by_similarity
from milepost.llm.tables import document_key, text_or_empty
from milepost.operators.bloom import bloom_join
from milepost.workspace import materialize


def _find_duplicates(docs: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return ``place, first, class_size`` and a row ``count`` for each document with duplicates."""
    keyed_texts = docs.select(document_key().alias("place"), text_or_empty())
    return (
        cluster_by_similarity(keyed_texts, measure)
        .groupBy("place", "first", "class_size")
        .count()
    )


def find_near_duplicate_clusters(
    docs: DataFrame, measure: SimilarityMeasure = WordBags()
) -> DataFrame:
    """Return ``doc_id, class_id, class_size`` per row; ``class_id`` is the cluster's lowest id.

    Two documents match if their multisets of five-word shingles have a weighted Jaccard similarity
    of at least 0.8, ignoring case and whitespace. Clusters are the connected components of matches.

    Null, empty and blank texts form one cluster. A text with fewer than five words matches only the
    same words. Duplicate rows are preserved and all count towards the cluster size. ``class_id`` is
    null only if no member has an id. Texts are never truncated for hashing or comparison. Other
    columns are ignored, and empty input produces empty output.
    """
    doc_keys = docs.select(document_key().alias("place"))
    return doc_keys.join(_find_duplicates(docs, measure), "place", "left").select(
        "place.doc_id",
        F.coalesce("first", "place")["doc_id"].alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, measure: SimilarityMeasure = WordBags()
) -> DataFrame:
    """Keep the full row with the lowest id in each :func:`find_near_duplicate_clusters` cluster.

    Null ids sort last, ties are broken by a hash of the text, and duplicate rows are kept only once.
    """
    duplicates = _find_duplicates(docs, measure)
    flagged_keys = materialize(
        duplicates.select(
            "place", (F.col("place") == F.col("first")).alias("stays"), "count"
        )
        .where("NOT stays OR count > 1")
        .drop("count")
    )
    rows = docs.select(document_key().alias("place"), F.struct("*").alias("row"))
    deduplicated = bloom_join(rows, flagged_keys.select("place"), "place", "left_anti")
    repeated_canonical_keys = flagged_keys.where("stays").select("place")
    if not repeated_canonical_keys.isEmpty():
        canonical_rows = bloom_join(rows, repeated_canonical_keys, "place", "left_semi")
        deduplicated = deduplicated.union(canonical_rows.dropDuplicates(["place"]))
    return deduplicated.select("row.*")
