"""Size limits that control how work is partitioned. They do not affect results.

Each can be overridden per session through its Spark config key, for example
``--conf spark.milepost.broadcastBytes=0``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table to broadcast.
BROADCAST_BYTES = Limit("spark.milepost.broadcastBytes", 32 * 2**20)

# Maximum size, in 64-bit words, of a Bloom filter broadcast in place of a table.
BLOOM_FILTER_WORDS = Limit("spark.milepost.filterWords", 2**20)

# Skew threshold: a join key with more rows than this is split across multiple tasks.
ROWS_PER_TASK = Limit("spark.milepost.rowsPerTask", 1_000_000)

# Skew threshold for a grid cell in a proximity join, where each point is paired with many others.
POINTS_PER_TASK = Limit("spark.milepost.pointsPerTask", 10_000)

# The nearest-neighbor search subdivides a cube that has more candidates than this.
POINTS_PER_CUBE = Limit("spark.milepost.pointsPerCube", 256)

# Number of points per cell that are paired in the first clustering step.
WITNESSES_PER_CELL = Limit("spark.milepost.witnessesPerCell", 16)

# Maximum number of graph edges a task holds in memory.
EDGES_PER_TASK = Limit("spark.milepost.edgesPerTask", 1_000_000)

# Origins per search task. Each task gets a copy of the network; tasks are capped at the core count.
SEARCHES_PER_TASK = Limit("spark.milepost.searchesPerTask", 200)

# Number of directories a task lists before the remaining subdirectories are redistributed.
FOLDERS_PER_TASK = Limit("spark.milepost.foldersPerTask", 1_000)

# Number of manifest or index deltas, raw or already compacted, that are compacted into one.
CHANGES_PER_COMPACTION = Limit("spark.milepost.changesPerFold", 16)

# Number of bytes each task reads from a listed file.
BYTES_PER_BLOCK = Limit("spark.milepost.bytesPerBlock", 64 * 2**20)

# Target bucket size for a merged table, applied whenever its baseline is rewritten.
BYTES_PER_BUCKET = Limit("spark.milepost.bytesPerBucket", 128 * 2**20)

# Number of versions retained when a table is overwritten; 0 retains all.
RETAINED_VERSIONS = Limit("spark.milepost.versionsKept", 2)

# Number of bins per value range in a quantile search. Ranges up to this size are sorted instead.
BINS_PER_RANGE = Limit("spark.milepost.binsPerRange", 16_384)

# Maximum number of files pushed down to a scan as a filter. Longer lists use a join.
FILES_PER_FILTER = Limit("spark.milepost.filesPerFilter", 20_000)

# Maximum input size per micro-batch, so that a backlog is processed incrementally.
BYTES_PER_BATCH = Limit("spark.milepost.bytesPerBatch", 64 * 2**30)

# Interval, in micro-batches, between full snapshots of a stream's totals. Others write deltas.
BATCHES_PER_BASELINE = Limit("spark.milepost.batchesPerBaseline", 100)

# Directory streams list their source at startup and then at this micro-batch interval, to find
# files that Spark does not report. Manifest streams never list.
BATCHES_PER_LISTING = Limit("spark.milepost.batchesPerListing", 100)

# Streams cannot count keys up front, so their joins salt every key across this many tasks and
# replicate the other side to match. Must not change while a checkpoint is in use.
STREAM_JOIN_SHARES = Limit("spark.milepost.streamJoinShares", 4)
