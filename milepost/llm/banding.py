"""Find the LSH band buckets that contain more than one distinct text.

Each text has many buckets, and nearly all are singletons. Keys are therefore shuffled as arrays,
one per destination task, and only shared buckets are expanded into rows.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from milepost.llm.limits import BAND_KEYS_PER_TASK
from milepost.llm.measures import SimilarityMeasure
from milepost.llm.ragged import group_by
from milepost.llm.text import SMALL_BLOCK, split_batches

# The lowest bit of a bucket key flags that it was already seen more than once on the map side.
_SHARED_BUCKET_FLAG = 1


def _shard_bucket_members(
    nodes: list[np.ndarray], band_keys: list[np.ndarray], shards: int
) -> pa.RecordBatch:
    """Partition one member of each bucket by bucket key, and its other members by node ID."""
    keys = np.concatenate(band_keys).view(np.int64)
    node_ids = np.repeat(np.concatenate(nodes), keys.shape[1])
    bucket_keys = keys.ravel() & ~_SHARED_BUCKET_FLAG
    shared_indices = np.flatnonzero(pd.Series(bucket_keys).duplicated(keep=False))
    duplicate_indices = shared_indices[
        pd.Series(bucket_keys[shared_indices]).duplicated()
    ]
    partition_keys = bucket_keys >> 1
    partition_keys[duplicate_indices] = node_ids[duplicate_indices]
    bucket_keys[shared_indices] |= _SHARED_BUCKET_FLAG
    shard, indices = group_by(partition_keys % shards)
    columns = [
        indices.with_values(column[indices.values]).to_lists()
        for column in (bucket_keys, node_ids)
    ]
    return pa.record_batch([shard, *columns], names=["shard", "bucket", "node"])


def _compute_band_keys(
    batches: Iterator[pa.RecordBatch],
    measure: SimilarityMeasure,
    shards: int,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    nodes = []
    band_keys = []
    num_buffered = 0
    previous_node = None
    for block in split_batches(batches, SMALL_BLOCK):
        node_ids = block["node"].to_numpy()
        is_new_node = np.append(
            node_ids[0] != previous_node, node_ids[1:] != node_ids[:-1]
        )
        previous_node = node_ids[-1]
        nodes.append(node_ids[is_new_node])
        band_keys.append(measure.band_keys(block["text"].filter(is_new_node)))
        num_buffered += band_keys[-1].size
        if num_buffered >= limit:
            yield _shard_bucket_members(nodes, band_keys, shards)
            nodes, band_keys, num_buffered = [], [], 0
    if num_buffered:
        yield _shard_bucket_members(nodes, band_keys, shards)


def _filter_shared_buckets(shard: pa.Table) -> pa.Table:
    members_pdf = pd.DataFrame(
        {
            name: shard[name].combine_chunks().flatten().to_numpy()
            for name in ("bucket", "node")
        }
    )

    def filter_shared(pdf: pd.DataFrame) -> pd.DataFrame:
        is_duplicate = (pdf["bucket"] & ~_SHARED_BUCKET_FLAG).duplicated(keep=False)
        return pdf[is_duplicate | (pdf["bucket"] & _SHARED_BUCKET_FLAG > 0)]

    # Deduplicate: the same text can arrive from several map tasks without making a bucket shared.
    shared_pdf = filter_shared(filter_shared(members_pdf).drop_duplicates())
    return pa.table(
        {
            "bucket": shared_pdf["bucket"] & ~_SHARED_BUCKET_FLAG,
            "node": shared_pdf["node"],
        }
    )


def find_shared_buckets(
    texts_df: DataFrame, measure: SimilarityMeasure, row_count: int
) -> DataFrame:
    """Return ``bucket, node`` for shared-bucket members, given ``row_count`` rows of ``node, text``.

    Identical texts have the same node ID. The result may contain duplicate rows.
    """
    limit = BAND_KEYS_PER_TASK.of(texts_df.sparkSession)
    shards = max(1, math.ceil(row_count * measure.bands / limit))
    compute_keys = partial(
        _compute_band_keys, measure=measure, shards=shards, limit=limit
    )
    return (
        # Sort so duplicates are hashed once and task retries partition keys deterministically.
        texts_df.select("node", "text")
        .sortWithinPartitions("node")
        .mapInArrow(compute_keys, "shard long, bucket array<long>, node array<long>")
        .groupBy("shard")
        .applyInArrow(_filter_shared_buckets, "bucket long, node long")
    )
