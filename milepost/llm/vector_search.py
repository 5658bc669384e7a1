"""Exact top-k inner product search over integer vectors, bucketed by norm.

A few candidates with the largest norms set a minimum score for each query. Candidates are then
bucketed by norm, and each query is routed only to buckets with norms large enough to reach that
score. Each task searches one shard of a bucket for one block of queries.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from milepost.llm.length_buckets import (
    HUGE,
    NO_SCORE,
    OVERFLOW,
    SLACK,
    top_k_inner_products,
    inner_products,
)
from milepost.llm.limits import COMPONENTS_PER_TASK
from milepost.operators.evaluation import with_columns_evaluated_once
from milepost.operators.ordering import top_per_key
from milepost.workspace import materialize, scratch_scope

# This gives at most about 1,300 norm buckets.
_BUCKETS_PER_DOUBLING = 4

_SEED_CANDIDATES = 256
_TASKS_PER_CORE = 4


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)`` as a double of any magnitude, or null if not finite."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        floored = F.when(F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double"))
        return floored.when(F.abs(component) < math.inf, scaled)

    return F.transform(embedding, quantize_component)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    element_type = vectors.select("vector").schema[0].dataType.elementType
    vector_type = (
        "array<long>" if isinstance(element_type, IntegralType) else "array<double>"
    )
    typed_df = vectors.select(
        F.col("id").cast("long"), F.col("vector").cast(vector_type)
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    norm = F.when(squared_norm > HUGE**2, HUGE).otherwise(F.sqrt(squared_norm))
    with_norms = with_columns_evaluated_once(typed_df, length=norm)
    return with_norms.where(F.col("id").isNotNull() & F.col("length").isNotNull())


def _component_count() -> Column:
    return F.sum(F.array_size("vector") + 1)


def _count_components(vectors: DataFrame) -> int:
    return vectors.agg(_component_count()).first()[0] or 1


def _build_norm_buckets(candidates: DataFrame) -> DataFrame:
    """Return each bucket's max norm (``longest``) and enough ``shards`` to fit tasks and use all cores."""
    spark = candidates.sparkSession
    num_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    shard_size = min(
        COMPONENTS_PER_TASK.of(spark), _count_components(candidates) / num_tasks
    )
    num_shards = F.ceil(_component_count() / shard_size).alias("shards")
    return materialize(
        candidates.groupBy("class").agg(F.max("length").alias("longest"), num_shards)
    )


def _to_padded_matrices(*tables: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield each table's vectors as a matrix, zero-padded to a common width."""
    dims_by_table = [
        pc.list_value_length(table["vector"]).to_numpy() for table in tables
    ]
    width = max(dims.max(initial=0) for dims in dims_by_table)
    for table, dims in zip(tables, dims_by_table):
        components = pc.list_flatten(table["vector"]).to_numpy()
        matrix = np.zeros((len(dims), width), dtype=components.dtype)
        matrix[np.arange(width) < dims[:, None]] = components
        yield matrix


def _with_score_thresholds(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Add ``floor``, each query's k-th best score among the candidates with the largest norms."""
    seeds = (
        candidates.orderBy(F.desc("length"), "id").limit(_SEED_CANDIDATES + k).toArrow()
    )

    def add_thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = inner_products(*_to_padded_matrices(batch, seeds))
            scores[batch["id"].to_numpy()[:, None] == seeds["id"].to_numpy()] = NO_SCORE
            scores = np.pad(scores, [(0, 0), (k, 0)], constant_values=NO_SCORE)
            yield batch.append_column("floor", pa.array(np.sort(scores, axis=1)[:, -k]))

    return queries.mapInArrow(add_thresholds, f"{queries.schema.toDDL()}, floor long")


def _search(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_vectors, candidate_vectors = _to_padded_matrices(queries, candidates)
    query_ids = queries["id"].to_numpy()
    thresholds = queries["floor"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    matches = top_k_inner_products(
        query_ids, query_vectors, thresholds, candidate_ids, candidate_vectors, k
    )
    return pa.table(list(matches), names=["query_id", "id", "score"])


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return ``query_id, rank, id, score`` for each query's top ``k`` candidates, or all if fewer.

    Both inputs need an integer ``id`` and an integer-valued ``vector``; see :func:`quantize`.
    Ties are broken by lowest id, and candidates with the same id as the query are excluded.

    Rows with a null id, vector or component are dropped. Vectors may have any norm, but a top-k
    score with magnitude 2^63 - 1 or more cannot be represented and raises an error.
    Vectors with fewer dimensions are zero-padded. Duplicate candidate rows are ranked separately.
    Queries are deduplicated by id, keeping the lexicographically smallest vector. Other columns
    are ignored, and either input may be empty.
    """
    spark = candidates.sparkSession
    norm_bucket = F.floor(_BUCKETS_PER_DOUBLING * F.log2(F.col("length") + 1))
    with scratch_scope(spark) as keep:
        candidates = materialize(
            _filter_valid_vectors(candidates).withColumn("class", norm_bucket)
        )
        buckets = _build_norm_buckets(candidates)
        queries = (
            _filter_valid_vectors(queries)
            .groupBy("id")
            .agg(F.min(F.struct("vector", "length")).alias("v"))
        )
        queries = materialize(
            _with_score_thresholds(queries.select("id", "v.*"), candidates, k)
        )
        num_query_blocks = math.ceil(
            _count_components(queries) / COMPONENTS_PER_TASK.of(spark)
        )

        sharded_candidates = (
            candidates.join(F.broadcast(buckets), "class")
            .withColumn("shard", F.pmod(F.xxhash64("id"), "shards"))
            .withColumn(
                "block", F.explode(F.sequence(F.lit(0), F.lit(num_query_blocks - 1)))
            )
        )
        all_buckets = buckets.agg(F.collect_list(F.struct("*"))).scalar()
        routed_queries = (
            queries.withColumn("classes", all_buckets)
            .select(*queries.columns, F.inline("classes"))
            .where(F.col("length") * F.col("longest") * (1 + SLACK) >= F.col("floor"))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
            .withColumn("block", F.pmod(F.hash("id"), F.lit(num_query_blocks)))
        )
        group_keys = ["class", "shard", "block"]
        matches = (
            routed_queries.select(*group_keys, "id", "vector", "floor")
            .groupBy(*group_keys)
            .cogroup(
                sharded_candidates.select(*group_keys, "id", "vector").groupBy(
                    *group_keys
                )
            )
            .applyInArrow(
                lambda q, c: _search(q, c, k), "query_id long, id long, score long"
            )
        )
        ranked = top_per_key(matches, ["query_id"], [F.desc("score"), "id"], k, "rank")
        error_message = F.format_string(
            "The product of %d and %d overflows 64 bits.", "query_id", "id"
        )
        score = F.when(F.abs("score") < OVERFLOW, F.col("score")).otherwise(
            F.raise_error(error_message)
        )
        return keep(ranked.select("query_id", "rank", "id", score.alias("score")))
