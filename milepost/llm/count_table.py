"""A count table too large for a single task, and the sharded lookup join used to score texts.

Texts are hash-partitioned into blocks. Each block requests its distinct keys once, receives their
counts from the owning shards, and scores its texts locally. Frequent words or phrases therefore
cause no shard skew, and shuffle volume depends only on the amount of text. The table is bucketed by
shard and is not shuffled unless the text is much larger than the table. In that case each shard is
replicated to several tasks, each serving one *lane* (a subset of the blocks).

With very many shards, a task would have only a few keys per shard. Batches are then routed through
relay tasks, which merge the data for a range of shards and repartition it to avoid small batches.
"""

import math
from collections.abc import Callable, Mapping
from functools import partial, reduce
from itertools import groupby, pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.llm import tallies
from milepost.llm.limits import BYTES_PER_LOOKUP, PARCELS_PER_TASK
from milepost.llm.ragged import Ragged
from milepost.llm.tallies import PACKED_COUNTS_SCHEMA, KeyedCounts
from milepost.settings import NO_CHECKSUM_FILES, with_shuffle_cleanup
from milepost.sinks.bucketed import BucketedFolder
from milepost.workspace import materialize, new_temp_path, scratch_scope

_SHARDS_PER_BUCKET = 2

# Spark's limit on the number of buckets.
_MAX_BUCKETS = 100_000

# Blocks per shard in each lane, so a shard serves about as many keys as this many blocks request.
_BLOCKS_PER_SHARD = 2

_REQUEST_SCHEMA = f"{PACKED_COUNTS_SCHEMA}, lane long, block long"
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    **NO_CHECKSUM_FILES,
}

# Per-row overhead in equivalent bytes of text, since even an empty text has n-grams.
_BYTES_PER_ROW = 16

# Whole texts are scored in chunks of about this many positions to fit in the CPU cache.
_POSITIONS_PER_CHUNK = 2**13

# Passes share a scan by materializing its texts. Fewer scans would need too much storage.
_MIN_SCANS = 4

# Per kind: the key at each position in a batch of texts, and the count columns for those keys.
Keys = Mapping[int, np.ndarray]
Counts = Mapping[int, list[np.ndarray]]

Measure = Callable[[KeyedCounts], np.ndarray]


class Scorer(Protocol):
    """Scores texts from counts. ``widths`` maps each kind to its number of count columns."""

    widths: Mapping[int, int]
    outputs: str

    def keys(self, texts: pa.Array) -> Keys:
        """Return the same keys as :meth:`read`."""

    def read(self, texts: pa.Array) -> tuple[Ragged, Keys]:
        """Return the symbols of the texts and the lookup keys for each symbol."""

    def score(self, symbols: Ragged, counts: Counts) -> list[np.ndarray]:
        """Compute the ``outputs`` for each text."""


def estimate_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text") + _BYTES_PER_ROW)).first()[0] or 0


def choose_num_passes(spark: SparkSession, text_bytes: int, max_passes: int) -> int:
    """Return the largest number of passes that keeps all cores busy, up to ``max_passes``."""
    min_pass_bytes = BYTES_PER_LOOKUP.of(spark) * spark.sparkContext.defaultParallelism
    return max(1, min(max_passes, text_bytes // min_pass_bytes))


def _tag_requests(requests: pa.Table, requester: pa.Table, id_column: str) -> pa.Table:
    """Tag requests with the requester's lane and id so responses can be routed back."""
    lane, requester_id = (
        pa.repeat(requester[name][0], requests.num_rows) for name in ("lane", id_column)
    )
    return requests.append_column("lane", lane).append_column("block", requester_id)


def _build_requests(block: pa.Table, scorer: Scorer, partitioner: Callable) -> pa.Table:
    keys = scorer.keys(block["text"].combine_chunks())
    distinct_keys = [
        (kind, KeyedCounts(tallies.distinct(kind_keys)))
        for kind, kind_keys in keys.items()
    ]
    return _tag_requests(partitioner(distinct_keys), block, "block")


def _lookup_shard_counts(
    stock: pa.Table, kind: int, sorted_keys: np.ndarray, width: int
) -> list[np.ndarray]:
    """Look up a shard's count columns for ``sorted_keys``."""
    counts = np.zeros((width, len(sorted_keys)), dtype=np.int64)
    lookup = tallies.make_key_lookup(sorted_keys)
    for keys, columns in tallies.opened(stock, kind):
        hits, indices = lookup(keys)
        for total, column in zip(counts, columns):
            np.add.at(
                total, indices, tallies.unpack(column, len(keys), hits).astype(np.int64)
            )
    return [total.astype(np.min_scalar_type(total.max())) for total in counts]


def _unpack_responses(answers: pa.Table, kind: int) -> list[np.ndarray]:
    """Unpack the count columns returned for one kind, in key order."""
    batches = answers.filter(answers["kind"].to_numpy() == kind).sort_by("shard")
    sizes = batches["size"].to_pylist()
    columns = zip(*batches["columns"])
    return [
        np.concatenate(list(map(tallies.unpack, column, sizes))) for column in columns
    ]


def _build_responses(requests: pa.Table, lookup_counts: Callable) -> pa.Table:
    """Replace each request's keys with their counts from ``lookup_counts(kind, sorted_keys)``."""
    requests, responses = requests.sort_by("kind"), []
    for kind in tallies.distinct_kinds(requests):
        requested_keys = [keys for keys, _ in tallies.opened(requests, kind)]
        sorted_keys, indices = tallies.factorize_keys(np.concatenate(requested_keys))
        counts = lookup_counts(kind, sorted_keys)
        for request_indices in Ragged.of_sizes(
            indices.astype(np.intp), [len(keys) for keys in requested_keys]
        ):
            responses.append(
                [
                    tallies.pack_integers(column.take(request_indices))
                    for column in counts
                ]
            )
    field_index = requests.schema.get_field_index("columns")
    return requests.set_column(
        field_index, "columns", pa.array(responses, pa.list_(pa.binary()))
    )


def _respond_from_shard(
    requests: pa.Table, stock: pa.Table, *, widths: Mapping[int, int]
) -> pa.Table:
    return _build_responses(
        requests,
        lambda kind, keys: _lookup_shard_counts(stock, kind, keys, widths[kind]),
    )


def _relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_responses(
        requests.drop_columns("relay"), lambda kind, _: _unpack_responses(answers, kind)
    )


def _score_block(
    block: pa.Table, answers: pa.Table, *, scorer: Scorer, names: list[str]
) -> pa.Table:
    (symbols, keys), compact_counts, scores = (
        scorer.read(block["text"].combine_chunks()),
        {},
        [],
    )
    for kind, kind_keys in keys.items():
        indices = tallies.factorize_keys(kind_keys)[1].astype(np.intp)
        compact_counts[kind] = [
            column.take(indices) for column in _unpack_responses(answers, kind)
        ]
    chunk_starts = np.flatnonzero(
        tallies.is_run_start(symbols.offsets[:-1] // _POSITIONS_PER_CHUNK)
    )
    for start, end in pairwise([*chunk_starts.tolist(), len(symbols)]):
        offsets = symbols.offsets[start : end + 1]
        chunk = slice(offsets[0], offsets[-1])
        counts = {
            kind: [col[chunk].astype(np.int64) for col in compact_counts[kind]]
            for kind in compact_counts
        }
        scores.append(
            scorer.score(Ragged(symbols.values[chunk], offsets - chunk.start), counts)
        )
    passthrough = block.drop_columns(["lane", "block", "text"])
    return pa.table([*passthrough.columns, *map(np.concatenate, zip(*scores))], names)


class CountTable:
    """A sharded table of packed counts, with the same lifetime as other intermediate tables."""

    def __init__(self, spark: SparkSession, shards: int):
        self.spark, self.shards = spark, shards
        cores = spark.sparkContext.defaultParallelism
        buckets = min(
            max(min(shards, cores), shards // _SHARDS_PER_BUCKET), _MAX_BUCKETS
        )
        path = new_temp_path(spark, "counts")
        schema = StructType.fromDDL(PACKED_COUNTS_SCHEMA)
        self._stored = BucketedFolder(
            spark, path, schema, ["shard"], buckets, _UNCOMPRESSED_WRITE_OPTIONS
        )
        hops = max(1, math.ceil(math.log(shards, PARCELS_PER_TASK.of(spark))))
        # Number of shards that one batch covers at each hop.
        self._spans = [
            math.ceil(shards ** (1 / hops)) ** hop for hop in reversed(range(hops))
        ]

    @property
    def dealer(self) -> Callable:
        """The function a task uses to partition its counts into packed batches."""
        return partial(tallies.dealt, shards=self.shards, span=self._spans[0])

    def _dealt_again(self, groups: GroupedData, span: int) -> DataFrame:
        shards = self.shards
        return groups.applyInArrow(
            lambda group: tallies.reshard_counts(group, shards, span),
            PACKED_COUNTS_SCHEMA,
        )

    def by_shard(self, batches: DataFrame) -> GroupedData:
        """Shuffle the batches produced by :attr:`dealer` and group them by shard."""
        for span, next_span in pairwise(self._spans):
            relay = F.col("shard") + F.spark_partition_id() % span
            batches = self._dealt_again(
                batches.withColumn("relay", relay).groupBy("relay"), next_span
            )
        return batches.repartition(self._stored.buckets, "shard").groupBy("shard")

    def add(self, batches: DataFrame) -> None:
        """Append counts. Counts for the same key are summed, including those already stored."""
        self._stored.append(
            with_shuffle_cleanup(self._dealt_again(self.by_shard(batches), 1))
        )

    def parcels(self, kind: int) -> DataFrame:
        return self._stored.read().where(F.col("kind") == kind)

    def totals(self, measures: Mapping[int, Measure]) -> dict[int, np.ndarray]:
        """Sum each kind's measure (a short vector) across shards, omitting kinds with no keys."""

        def measure_shard(shard: pa.Table) -> pa.Table:
            kinds = tallies.distinct_kinds(shard)
            values = [
                measures[kind](tallies.merge_partial_counts(shard, kind)).astype(float)
                for kind in kinds
            ]
            return pa.table({"kind": kinds, "values": values})

        sums = (
            self._stored.read()
            .where(F.col("kind").isin(*measures))
            .groupBy("shard")
            .applyInArrow(measure_shard, "kind long, values array<double>")
            .select("kind", F.posexplode("values"))
            .groupBy("kind", "pos")
            .agg(F.sum(F.col("col").cast("decimal(28, 6)")))
        )
        by_kind = groupby(sorted(sums.collect()), lambda row: row.kind)
        return {
            kind: np.array([row[2] for row in group], float) for kind, group in by_kind
        }

    def _answers(
        self, requests: DataFrame, scorer: Scorer, lanes: int, hop: int
    ) -> DataFrame:
        """Route requests to their shards, starting at ``hop``, and return the responses."""
        if self._spans[hop] == 1:
            stored_counts = self._stored.read()
            join_keys = ["shard"]
            if lanes > 1:
                lane_id = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1)))
                stored_counts = stored_counts.withColumn("lane", lane_id)
                join_keys = ["shard", "lane"]
            grouped = requests.repartition(
                self._stored.buckets * lanes, *join_keys
            ).groupBy(*join_keys)
            respond = partial(_respond_from_shard, widths=scorer.widths)
            return grouped.cogroup(stored_counts.groupBy(*join_keys)).applyInArrow(
                respond, _REQUEST_SCHEMA
            )

        shards, (span, next_span) = self.shards, self._spans[hop : hop + 2]
        relayed = requests.withColumn("relay", F.col("shard") + F.col("block") % span)
        forwarded = relayed.groupBy("lane", "relay").applyInArrow(
            lambda group: _tag_requests(
                tallies.reshard_counts(group, shards, next_span), group, "relay"
            ),
            _REQUEST_SCHEMA,
        )
        responses = self._answers(forwarded, scorer, lanes, hop + 1).groupBy(
            "lane", "block"
        )
        cogrouped = relayed.groupBy("lane", "relay").cogroup(responses)
        return cogrouped.applyInArrow(_relay_responses, _REQUEST_SCHEMA)

    def score(self, rows: DataFrame, scorer: Scorer, max_passes: int) -> DataFrame:
        """Deduplicate rows and replace ``text``, which must not be null, with the scorer's outputs.

        Blocks are processed in passes, so only one pass's shuffle data is on disk at a time.
        """
        text_bytes = estimate_text_bytes(rows)
        cores = self.spark.sparkContext.defaultParallelism
        passes = choose_num_passes(self.spark, text_bytes, max_passes)
        partitioner = self.dealer
        blocks = max(
            cores, math.ceil(text_bytes / passes / BYTES_PER_LOOKUP.of(self.spark))
        )
        tasks = max(cores, blocks // 2)
        lanes = math.ceil(blocks / self.shards / _BLOCKS_PER_SHARD)
        hashed = rows.withColumn(
            "block", F.pmod(F.xxhash64("*"), F.lit(blocks * passes))
        )
        hashed = hashed.withColumn("lane", F.col("block") % lanes)
        output_schema = StructType.fromDDL(scorer.outputs)
        results = []

        def score_pass(pass_rows: DataFrame) -> DataFrame:
            schema = StructType(
                [*pass_rows.drop("lane", "block", "text").schema, *output_schema]
            )
            score_block = partial(_score_block, scorer=scorer, names=schema.names)
            texts = pass_rows.repartition(tasks, "block").distinct().groupBy("block")
            requests = texts.applyInArrow(
                lambda block: _build_requests(block, scorer, partitioner),
                _REQUEST_SCHEMA,
            )
            responses = self._answers(requests, scorer, lanes, hop=0).repartition(
                tasks, "block"
            )
            scored = texts.cogroup(responses.groupBy("block")).applyInArrow(
                score_block, schema
            )
            return with_shuffle_cleanup(scored)

        passes_per_scan = max(1, passes // _MIN_SCANS)
        for scan_id, pass_ids in groupby(
            range(passes), lambda pass_id: pass_id // passes_per_scan
        ):
            with scratch_scope(self.spark) as keep:
                scan_rows = hashed.where(
                    f"block div {blocks * passes_per_scan} = {scan_id}"
                )
                source = materialize(scan_rows) if passes_per_scan > 1 else hashed
                for pass_id in pass_ids:
                    results.append(
                        keep(
                            score_pass(source.where(f"block div {blocks} = {pass_id}"))
                        )
                    )
        return reduce(DataFrame.union, results)
