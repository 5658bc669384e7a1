"""Read feed snapshots from JSON documents (directory or manifest) or a ``.parquet`` table.

Values of the wrong type and alerts that are not JSON objects are read as null. Documents are
rejected for two reasons. An ``unreadable`` document, such as a truncated one, would look like an
empty poll and imply that every alert had cleared. An ``unknown_poll`` document lacks a region or
capture time in both its content and its file name.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from milepost.functions.text import strip, uri_decode
from milepost.operators.validation import ValidationSplit
from milepost.schemas.snapshots import (
    SNAPSHOT_SCHEMA,
    WINDOW_COLUMNS,
    json_key,
    with_json_keys,
)
from milepost.sources.listing import read_listed
from milepost.sources.manifest import is_manifest, get_file_listing
from milepost.sources.tables import is_parquet

DOCUMENT_SCHEMA = with_json_keys(SNAPSHOT_SCHEMA).add("_corrupt_record", StringType())

_FILE_NAME_PATTERN = r"\A(.+)_(\d{4}-\d\d-\d\d)_(\d\d)-(\d\d)-(\d\d)\.json(?:\.\w+)?\z"


def document_options(one_per_line: bool) -> dict[str, str]:
    """Return options for recursively reading JSON with one document per file or per line."""
    return {
        "recursiveFileLookup": "true",
        "multiLine": str(not one_per_line),
        "timeZone": "UTC",
    }


def _reread(text: Column) -> Column:
    """Parse a document's alerts individually so a malformed alert does not affect the others."""
    raw_alerts_field = StructField("alerts", ArrayType(StringType()))
    lenient_schema = StructType(
        [
            raw_alerts_field if field.name == "alerts" else field
            for field in DOCUMENT_SCHEMA
        ]
    )
    document = F.from_json(text, lenient_schema, {"timeZone": "UTC"})
    alert_schema = DOCUMENT_SCHEMA["alerts"].dataType.elementType

    def parse_alert(alert_json: Column) -> Column:
        return F.when(alert_json.startswith("{"), F.from_json(alert_json, alert_schema))

    return document.withField("alerts", F.transform(document["alerts"], parse_alert))


def validate_documents(documents_df: DataFrame) -> DataFrame:
    """Convert feed documents to snapshot columns, adding ``file_path, reason, text`` for rejects.

    The feed carries no delivery metadata. A missing ``regionCode`` or ``capturedAt`` is parsed
    from the file name ``REGION_YYYY-MM-DD_HH-MM-SS.json``, in UTC. ``landedAt`` defaults to the
    file's modification time, and ``snapshotId`` to a hash of its path, size and modification time,
    so a file redelivered under the same name is a new snapshot.
    """
    corrupt_record = F.col("_corrupt_record")
    needs_reparse = corrupt_record.isNotNull() & F.col("alerts").isNull()
    reparsed = F.when(needs_reparse, _reread(corrupt_record))
    documents_df = documents_df.select(
        *DOCUMENT_SCHEMA.names, "_metadata", reparsed.alias("_reread")
    )

    file_name = uri_decode(F.col("_metadata.file_name"))
    modified_at = F.col("_metadata.file_modification_time")
    file_name_ts = F.regexp_replace(
        file_name, _FILE_NAME_PATTERN, "$2 $3:$4:$5Z"
    ).try_cast("timestamp")
    file_defaults = {
        "snapshot_id": F.xxhash64(
            "_metadata.file_path", "_metadata.file_size", modified_at
        ),
        "region_code": F.nullif(
            F.regexp_extract(file_name, _FILE_NAME_PATTERN, 1), F.lit("")
        ),
        "captured_at": F.when(file_name.rlike(_FILE_NAME_PATTERN), file_name_ts),
        "landed_at": modified_at,
    }
    columns = {}
    for field in SNAPSHOT_SCHEMA:
        key = json_key(field.name)
        value = F.coalesce(f"_reread.{key}", key).cast(field.dataType)
        columns[field.name] = F.coalesce(
            value, file_defaults.get(field.name, F.lit(None))
        )
    reason = F.when(needs_reparse & F.isnull("_reread.alerts"), "unreadable").when(
        columns["region_code"].isNull() | columns["captured_at"].isNull(),
        "unknown_poll",
    )
    return documents_df.select(
        *[value.alias(name) for name, value in columns.items()],
        uri_decode(F.col("_metadata.file_path")).alias("file_path"),
        reason.alias("reason"),
        corrupt_record.alias("text"),
    )


def split_documents(validated_df: DataFrame) -> ValidationSplit:
    """Split validated documents into snapshots and rejects. Snapshot table rows always pass."""
    if "reason" not in validated_df.columns:
        null_string = F.lit(None).cast("string")
        validated_df = validated_df.withColumns(
            dict.fromkeys(("file_path", "reason", "text"), null_string)
        )
    content = F.coalesce("text", F.to_json(F.struct(*WINDOW_COLUMNS, "alerts"))).alias(
        "text"
    )
    return ValidationSplit(
        validated_df.where("reason IS NULL").select(*SNAPSHOT_SCHEMA.names),
        validated_df.where("reason IS NOT NULL").select("file_path", "reason", content),
    )


def read_listed_documents(
    listing_df: DataFrame, one_per_line: bool = False
) -> DataFrame:
    """Read the files in a batch or streaming listing and apply :func:`validate_documents`."""
    metadata = F.struct(
        F.col("uri").alias("file_path"),
        F.substring_index("uri", "/", -1).alias("file_name"),
        F.col("size").alias("file_size"),
        F.col("modified").alias("file_modification_time"),
    )
    # The reader passes file_path through unchanged, so use it to carry the file metadata as JSON.
    files_df = listing_df.where("NOT hidden").withColumn(
        "file_path", F.to_json(metadata)
    )
    raw_df = read_listed(files_df, skip_unreadable=True, whole=not one_per_line)
    text = F.coalesce(F.col("value").cast("string"), "error")
    options = {"timeZone": "UTC", "columnNameOfCorruptRecord": "_corrupt_record"}
    return validate_documents(
        raw_df.where(strip(text) != "").select(
            F.inline(F.array(F.from_json(text, DOCUMENT_SCHEMA, options))),
            F.from_json(
                "file_path", listing_df.select(metadata).schema[0].dataType
            ).alias("_metadata"),
        )
    )


def _read_documents(
    spark: SparkSession, paths: list[str], one_per_line: bool
) -> ValidationSplit:
    listing_dfs = [get_file_listing(spark, path) for path in paths if is_manifest(path)]
    validated_dfs = [
        read_listed_documents(listing_df, one_per_line) for listing_df in listing_dfs
    ]
    if folders := [path for path in paths if not is_manifest(path)]:
        reader = spark.read.schema(DOCUMENT_SCHEMA).options(
            **document_options(one_per_line)
        )
        validated_dfs.append(validate_documents(reader.json(folders)))
    return split_documents(reduce(DataFrame.union, validated_dfs))


def read_snapshots(
    spark: SparkSession, *paths: str, one_per_line: bool = False
) -> DataFrame:
    """Read one row per snapshot. Fields are matched by name, and missing fields are null."""
    parquet_paths = [path for path in paths if is_parquet(path)]
    json_paths = [path for path in paths if not is_parquet(path)]
    if not json_paths:
        return spark.read.schema(SNAPSHOT_SCHEMA).parquet(*parquet_paths)
    snapshots_df = _read_documents(spark, json_paths, one_per_line).valid
    return (
        snapshots_df.unionByName(read_snapshots(spark, *parquet_paths))
        if parquet_paths
        else snapshots_df
    )


def with_hidden_documents(rejected_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Add hidden files to the rejects as ``hidden_name``. Such names mark incomplete uploads."""
    path = uri_decode(F.col("uri"))
    return rejected_df.union(
        listing_df.where("hidden").select(path, F.lit("hidden_name"), F.lit(None))
    )


def read_rejected_documents(
    spark: SparkSession, folder: str, one_per_line: bool = False
) -> DataFrame:
    """Return ``file_path, reason, text`` for each document that :func:`read_snapshots` skips."""
    rejected_df = _read_documents(spark, [folder], one_per_line).rejected
    return with_hidden_documents(rejected_df, get_file_listing(spark, folder))
