"""Per-task data size limits. Larger inputs are split across more tasks and are never truncated.

Only the two packing limits affect results, since documents share a sequence only within a task.
"""

from milepost.limits import Limit

# Band keys that one task emits at a time, and that one task checks for duplicates.
BAND_KEYS_PER_TASK = Limit("spark.milepost.llm.bandKeysPerTask", 1_000_000)

# Bytes of text on one side of a tile, the unit of exact pairwise comparison within a bucket.
BYTES_PER_TILE = Limit("spark.milepost.llm.bytesPerTile", 2**19)

# A bucket is pruned first if tiling would replicate each text more than this many times.
TILE_ROWS = Limit("spark.milepost.llm.tileRows", 16)

# Vector components on one side of a search task.
COMPONENTS_PER_TASK = Limit("spark.milepost.llm.componentsPerTask", 2**20)

# N-grams per language model shard, assuming all are distinct.
NGRAMS_PER_SHARD = Limit("spark.milepost.llm.ngramsPerShard", 3_000_000)

# Bytes of text whose n-grams are looked up in one batch.
BYTES_PER_LOOKUP = Limit("spark.milepost.llm.bytesPerLookup", 4 * 2**20)

# Maximum number of shards, or shard ranges, into which a task partitions its n-grams.
PARCELS_PER_TASK = Limit("spark.milepost.llm.parcelsPerTask", 1024)

# Number of passes used to count and to query a large bigram model, so that only part of the shuffle
# data is on disk at a time. Each additional order adds the same number of passes. Every counting
# pass scans all texts, while several lookup passes may share one scan.
COUNTING_PASSES = Limit("spark.milepost.llm.countingPasses", 3)
LOOKUP_PASSES = Limit("spark.milepost.llm.lookupPasses", 6)

# Document chunks that one task bin-packs by length.
PIECES_PER_TASK = Limit("spark.milepost.llm.piecesPerTask", 25_000)

# Token ids that a task buffers before packing them into sequences.
IDS_PER_PACKING = Limit("spark.milepost.llm.idsPerPacking", 2**21)

# Conversation turns processed together in one repair search.
TURNS_PER_PART = Limit("spark.milepost.llm.turnsPerPart", 64)

# Parts of a long conversation, or groups of parts, whose repairs are merged in one step.
PARTS_PER_GROUP = Limit("spark.milepost.llm.partsPerGroup", 1024)
