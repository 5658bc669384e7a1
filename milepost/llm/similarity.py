"""Cluster texts that are transitively connected as near-duplicates.

Two texts are linked if they share an LSH band bucket and their exact similarity meets the threshold.
Clusters are the connected components of that graph, found without expanding buckets into all pairs:

1. Compare each member with its bucket's leader. This resolves two-member buckets and connects
   a large group of near-duplicates in time linear in its size.
2. If the remaining members still span several components, compare those outside the largest one with
   all remaining members. This runs in tiles of bounded size, each returning a spanning forest.
3. Before tiling a large bucket, prune members with too many unique elements to match any other.
   Pruning is exact, runs in linear time and removes texts that only share a passage.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.banding import find_shared_buckets
from milepost.llm.limits import BYTES_PER_TILE, TILE_ROWS
from milepost.llm.measures import SimilarityMeasure
from milepost.llm.tables import release_shuffle_files
from milepost.llm.verification import link_similar_texts, list_elements, verify_pairs
from milepost.operators.bloom import bloom_join
from milepost.operators.components import connected_components, relabel
from milepost.operators.skew import lookup_join, salted_join
from milepost.workspace import materialize, scratch_scope

_EDGE_SCHEMA = "src long, dst long"

# Minimum load per text, in bytes. This bounds the number of texts in a tile.
_MIN_LOAD = 1024


def _digest() -> Column:
    return F.unhex(F.left(F.sha2("text", 256), F.lit(32))).alias("digest")


def _pair_with_leaders(members: DataFrame) -> DataFrame:
    """Return ``bucket, node, leader`` for every member except each bucket's leader."""
    leaders = materialize(members.groupBy("bucket").agg(F.min("node").alias("leader")))
    return materialize(
        lookup_join(members, leaders, ["bucket"]).where("node <> leader").distinct()
    )


def _find_leader_edges(
    followers: DataFrame, texts: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    pairs = materialize(followers.selectExpr("node AS src", "leader AS dst").distinct())
    return (
        salted_join(pairs, texts.toDF("dst", "dst_text"), ["dst"])
        .join(texts.toDF("src", "src_text"), "src")
        .mapInArrow(partial(verify_pairs, measure=measure), _EDGE_SCHEMA)
    )


def _plan_tile_grids(members: DataFrame) -> DataFrame:
    """Return the ``main`` component and grid ``rows, columns`` of each multi-component bucket.

    Buckets with identical members in different bands are deduplicated.
    """
    bytes_per_tile = BYTES_PER_TILE.of(members.sparkSession)
    return materialize(
        members.groupBy("bucket", "component")
        .agg(F.sum("load").alias("load"), F.bit_xor("node").alias("who"))
        .groupBy("bucket")
        .agg(
            F.max_by("component", F.struct("load", "component")).alias("main"),
            F.ceil((F.sum("load") - F.max("load")) / bytes_per_tile).alias("rows"),
            F.ceil(F.sum("load") / bytes_per_tile).alias("columns"),
            F.bit_xor("who").alias("who"),
        )
        .where(F.col("rows") > 0)
        .groupBy("who", "main", "rows", "columns")
        .agg(F.min("bucket").alias("bucket"))
        .drop("who")
    )


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Drop members that have too many unique elements to reach the similarity threshold."""
    shared_count = F.col("size") - F.col("count")
    unmatchable = (
        texts.join(members, "node", "left_semi")
        .mapInArrow(
            partial(list_elements, measure=measure),
            "element long, node long, size long",
        )
        .groupBy("element")
        .agg(
            F.min("node").alias("node"),
            F.min("size").alias("size"),
            F.count("*").alias("texts"),
        )
        .where("texts = 1")
        .groupBy("node", "size")
        .count()
        .where(shared_count / F.col("size") < measure.threshold)
    )
    return members.join(unmatchable, "node", "left_anti")


def _get_unresolved_members(
    members: DataFrame, texts: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Return members that may have undiscovered edges, joined with their bucket's tile grid."""
    grids = _plan_tile_grids(members)
    unresolved = lookup_join(members, grids, ["bucket"])
    is_large_bucket = F.col("rows") > TILE_ROWS.of(members.sparkSession)
    if grids.where(is_large_bucket).isEmpty():
        return unresolved
    large_bucket_members = unresolved.where(is_large_bucket).select(*members.columns)
    matchable = materialize(
        _prune_unmatchable_members(large_bucket_members, texts, measure)
    )
    replanned = lookup_join(matchable, _plan_tile_grids(matchable), ["bucket"])
    return unresolved.where(~is_large_bucket).unionByName(replanned)


def _find_cross_component_edges(
    followers: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    measure: SimilarityMeasure,
) -> DataFrame:
    bytes_per_tile = F.lit(BYTES_PER_TILE.of(texts.sparkSession))
    load = F.least(
        F.greatest(F.octet_length("text"), F.lit(_MIN_LOAD)), bytes_per_tile
    ).alias("load")
    nodes = texts.select("node", load, F.col("node").alias("component"))
    members = followers.drop("leader").join(
        relabel(nodes, "component", components), "node"
    )
    unresolved = _get_unresolved_members(materialize(members), texts, measure)

    # Replicate each member to one grid column, and also to one row if outside the main component.
    num_rows = F.col("rows")
    num_columns = F.col("columns")
    row = F.pmod("node", num_rows)
    column = F.pmod("node", num_columns)
    is_outside_main = F.col("component") != F.col("main")
    column_tiles = F.sequence(
        column, (num_rows - 1) * num_columns + column, num_columns
    )
    row_tiles = F.sequence(row * num_columns, (row + 1) * num_columns - 1)
    tiles = F.when(is_outside_main, F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    is_probe = is_outside_main & (F.floor(F.col("tile") / num_columns) == row)
    return (
        unresolved.join(texts, "node")
        .withColumn("tile", F.explode(tiles))
        .select("bucket", "tile", "node", "text", is_probe.alias("probe"))
        .groupBy("bucket", "tile")
        .applyInArrow(lambda tile: link_similar_texts(tile, measure), _EDGE_SCHEMA)
    )


def _find_near_duplicate_components(
    df: DataFrame, measure: SimilarityMeasure, row_count: int
) -> DataFrame:
    """Return ``digest, component`` for each distinct text that has a near-duplicate."""
    # Node ids are only used to find candidates, so a hash collision cannot create a false match.
    df = df.select(F.xxhash64("text").alias("node"), "text")
    members = materialize(find_shared_buckets(df, measure, row_count))
    release_shuffle_files(df.sparkSession)
    candidates = bloom_join(df, members.select("node").distinct(), "node", "left_semi")
    texts = materialize(candidates.groupBy("node").agg(F.min("text").alias("text")))

    followers = _pair_with_leaders(members)
    components = connected_components(_find_leader_edges(followers, texts, measure))
    cross_component_edges = _find_cross_component_edges(
        followers, components, texts, measure
    )
    components = connected_components(cross_component_edges.union(components))
    return materialize(
        texts.select("node", _digest()).join(components, "node").drop("node")
    )


def cluster_by_similarity(df: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Cluster ``place, text`` rows and return ``place, first, class_size``, omitting singletons.

    ``place`` can be any orderable type, and ``first`` is the minimum ``place`` in the cluster.
    Texts must not be null. Identical texts are always in the same cluster.
    """
    with scratch_scope(df.sparkSession) as keep:
        digests = materialize(df.select("place", _digest()))
        components = _find_near_duplicate_components(df, measure, digests.count())
        assignments = lookup_join(digests, components, ["digest"], "left").select(
            "place", F.coalesce(F.unhex(F.hex("component")), "digest").alias("class")
        )
        clusters = assignments.groupBy("class").agg(
            F.min("place").alias("first"), F.count("*").alias("class_size")
        )
        duplicate_clusters = materialize(clusters.where("class_size > 1"))
        return keep(
            lookup_join(assignments, duplicate_clusters, ["class"]).drop("class")
        )
