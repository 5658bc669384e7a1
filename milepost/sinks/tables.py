"""Create, replace and update tables atomically.

The tables that this library creates are versioned; see :mod:`milepost.versions`. A name in the
catalog is a view of the current version. Database tables, paths that end in ``.parquet`` and
pre-existing tables are unversioned. They are overwritten from a full copy staged in a journal.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from milepost import files
from milepost.operators.evaluation import with_fixed_plan
from milepost.operators.validation import ValidationSplit, ValidatedRecords
from milepost.schemas.fields import TEXT, Field
from milepost.settings import NO_CHECKSUM_FILES, with_defaults
from milepost.sinks.bucketed import get_bucket_count
from milepost.sources.tables import (
    DatabaseTable,
    Table,
    is_parquet,
    is_path,
    scan_table,
    get_update_journal,
    get_table_versions,
)
from milepost.versions import Version, VersionedTable
from milepost.workspace import materialize, scratch_scope

# Keep a writer open for each verdict partition so that tasks can skip the sort before writing.
_UNSORTED_ROUTING = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

# A task whose rows all belong to one bucket can also skip the sort.
_BUCKET_PER_TASK = {
    **_UNSORTED_ROUTING,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class LoadRejectedError(ValueError):
    """Raised when a load has too few valid records. The table and quarantine are unchanged."""


def prepare_jdbc_write(
    df: DataFrame, fields: Sequence[Field]
) -> tuple[DataFrame, dict[str, str]]:
    """Return a DataFrame and JDBC options with the fields' NOT NULL and length constraints."""
    present_fields = [field for field in fields if field.name in df.columns]
    required = {field.name for field in present_fields if field.required}
    columns = [
        StructField(c.name, c.dataType, c.name not in required) for c in df.schema
    ]
    schema = StructType(columns)
    lengths = {
        f.name: f.max_length or f.width for f in present_fields if f.type == TEXT
    }
    types = ", ".join(
        f"`{name}` VARCHAR({length})" for name, length in lengths.items() if length
    )
    return with_fixed_plan(df, schema), (
        {"createTableColumnTypes": types} if types else {}
    )


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory in place and read it back. It must have no readers yet."""
    df.write.options(**NO_CHECKSUM_FILES).parquet(path, "overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _may_exist(spark: SparkSession, table: Table) -> bool:
    if is_path(table):
        return bool(files.list_child_names(spark, table))
    return isinstance(table, DatabaseTable) or spark.catalog.tableExists(table)


def _get_versioned_table(spark: SparkSession, table: Table) -> VersionedTable | None:
    """Return the ``VersionedTable`` for ``table``, or None if it is unversioned."""
    if isinstance(table, DatabaseTable) or is_parquet(table):
        return None
    versions = get_table_versions(spark, table)
    if not _may_exist(spark, table):
        return versions
    is_path_or_view = (
        is_path(table) or spark.catalog.getTable(table).tableType == "VIEW"
    )
    return versions if is_path_or_view and versions.is_begun() else None


def _commit(
    table: Table,
    versions: VersionedTable,
    draft: Version,
    rows: DataFrame,
    extra_cols: Sequence[str],
) -> DataFrame:
    """Commit a written version. ``extra_cols`` are returned but excluded from the table schema."""
    schema = rows.drop(*extra_cols).schema
    version = replace(draft, schema=schema.json())
    versions.commit(version)
    if not is_path(table):
        select_list = ", ".join(f"`{name.replace('`', '``')}`" for name in schema.names)
        source = f"parquet.`{versions.folder_of(version)}`"
        versions.spark.sql(
            f"CREATE OR REPLACE VIEW {table} AS SELECT {select_list} FROM {source}"
        )
    return versions.rows_of(version, [rows.schema[name] for name in extra_cols])


def write_version(
    df: DataFrame,
    versions: VersionedTable,
    label: str = "",
    awaits: str = "",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as the next version of a path-based table and return the written rows.

    If ``df`` was just grouped or joined on ``keys``, it can be bucketed by them without another
    shuffle. The bucket count is the shuffle partition count or the previous version's bucket
    count, whichever is larger.
    """
    draft = replace(versions.draft(), label=label, awaits=awaits)
    if not keys:
        overwrite_parquet(df, versions.folder_of(draft))
        return _commit(versions.root, versions, draft, df, ())
    previous = versions.current()
    num_buckets = max(
        get_bucket_count(df.sparkSession), previous.buckets if previous else 0
    )
    draft = replace(draft, schema=df.schema.json(), keys=keys, buckets=num_buckets)
    output_df = with_defaults(df, _BUCKET_PER_TASK)
    replace(versions.buckets_of(draft), spark=output_df.sparkSession).overwrite_placed(
        output_df
    )
    versions.commit(draft)
    return versions.keyed_rows_of(draft)


def _write_plain(
    df: DataFrame, table: Table, mode: str, fields: Sequence[Field]
) -> None:
    if isinstance(table, DatabaseTable):
        jdbc_df, options = prepare_jdbc_write(df, fields)
        jdbc_df.write.save(format="jdbc", mode=mode, **(options | table.jdbc_options()))
    elif is_path(table):
        df.write.parquet(table, mode)
    else:
        df.write.saveAsTable(table, mode=mode)


def _publish(spark: SparkSession, table: Table, fields: Sequence[Field]) -> None:
    """Overwrite an unversioned table with the pending copy in its journal, if there is one."""
    journal = get_update_journal(spark, table)
    if journal.pending():
        _write_plain(scan_table(spark, table), table, "overwrite", fields)
        journal.mark_published()


def _write_table(
    df: DataFrame, table: Table, fields: Sequence[Field], extra_cols: Sequence[str]
) -> DataFrame:
    spark = df.sparkSession
    if versions := _get_versioned_table(spark, table):
        draft = versions.draft()
        overwrite_parquet(df, versions.folder_of(draft))
        return _commit(table, versions, draft, df, extra_cols)
    _publish(spark, table, fields)
    if not extra_cols and not _may_exist(spark, table):
        _write_plain(df, table, "overwrite", fields)
        return scan_table(spark, table)
    row_struct = F.struct("*").dropFields(*extra_cols) if extra_cols else F.struct("*")
    staged = get_update_journal(spark, table).record(
        df.select(row_struct.alias("stored"), *extra_cols)
    )
    _publish(spark, table, fields)
    if not extra_cols:
        staged.remove()
        return scan_table(spark, table)
    staged.remove_at_exit()
    return spark.read.parquet(f"{staged.path}/rows").select("stored.*", *extra_cols)


def replace_table(
    df: DataFrame,
    table: Table,
    drop_existing: bool = True,
    fields: Sequence[Field] = (),
) -> DataFrame:
    """Overwrite the table with ``df`` and return the written rows.

    If the write fails, ``scan_table`` still returns the old rows. If ``drop_existing`` is false,
    an existing table raises an error. A database table is created with the constraints of the
    ``fields`` present in ``df``, which must already have been validated against them.
    """
    spark = df.sparkSession
    if not drop_existing:
        versions = _get_versioned_table(spark, table)
        if versions is None:
            _write_plain(df, table, "errorifexists", fields)
            return scan_table(spark, table)
        if _may_exist(spark, table) and versions.current():
            raise AnalysisException(f"The table {table} already exists.")
    return _write_table(df, table, fields, ())


def update_table(
    spark: SparkSession,
    table: Table,
    change: Callable[[DataFrame], DataFrame],
    fields: Sequence[Field] = (),
) -> DataFrame:
    """Apply ``change`` to a table and write the result back. Safe to interrupt and rerun.

    Columns added by ``change``, such as a count, are returned but excluded from the table schema.
    """
    current_df = scan_table(spark, table)
    updated_df = change(current_df)
    return _write_table(
        updated_df,
        table,
        fields,
        [c for c in updated_df.columns if c not in current_df.columns],
    )


def restore_version(
    spark: SparkSession, table: Table, number: int, quarantine: Table = ""
) -> DataFrame:
    """Restore a version that is still readable without copying data, and return its rows.

    The restore gets the next version number, so it can itself be undone. A ``quarantine`` that
    was committed with the table is restored in the same commit.
    """
    versions = _get_versioned_table(spark, table)
    if (
        versions is None
        or quarantine
        and not (quarantine_versions := _get_versioned_table(spark, quarantine))
    ):
        raise ValueError("A plain table keeps no earlier versions.")
    target = versions.version(number)
    if target.label:
        raise ValueError(
            "Labelled versions build on one another; publish a correcting one."
        )
    restored = versions.revival(target)
    if quarantine:
        quarantine_versions.commit(
            quarantine_versions.revival(
                quarantine_versions.companion(versions, target),
                versions.commit_path(restored),
            )
        )
    return _commit(table, versions, restored, versions.rows_of(target), ())


def _check_reject_threshold(
    validated: ValidatedRecords, most_rejected_percent: float
) -> None:
    if most_rejected_percent >= 100:
        return
    counts_by_reason = dict(validated.rows.groupBy("_fault.reason").count().collect())
    num_valid = counts_by_reason.pop(None, 0)
    num_rejected = sum(counts_by_reason.values())
    if not num_valid or 100 * num_rejected > most_rejected_percent * (
        num_valid + num_rejected
    ):
        raise LoadRejectedError(
            f"{num_valid} records are valid and {num_rejected} are rejected: {counts_by_reason}"
        )


def write_validated(
    validated: ValidatedRecords,
    table: Table,
    quarantine: Table,
    fields: Sequence[Field],
    extra_cols: Sequence[str] = (),
    most_rejected_percent: float = 100,
) -> ValidationSplit:
    """Overwrite a table with a load's valid rows, and its quarantine with the rejected rows.

    The input is scanned and validated once, in a write partitioned by validation result. If both
    targets are path-based versioned tables, they are committed atomically. ``extra_cols`` are
    returned with the valid rows but excluded from the table schema.

    If ``most_rejected_percent`` is below 100, a load that exceeds it or has no valid records
    raises :class:`LoadRejectedError` before anything is committed.
    """
    spark = validated.rows.sparkSession
    versions = _get_versioned_table(spark, table)
    if versions is None:
        with scratch_scope(spark):
            staged = ValidatedRecords(materialize(validated.rows))
            _check_reject_threshold(staged, most_rejected_percent)
            rejected = replace_table(staged.rejected, quarantine)
            return ValidationSplit(
                _write_table(staged.valid, table, fields, extra_cols), rejected
            )

    draft = versions.draft()
    output_df = with_defaults(
        validated.rows.withColumn("verdict", validated.verdict), _UNSORTED_ROUTING
    )
    writer = output_df.write.options(
        partitionOverwriteMode="static", **NO_CHECKSUM_FILES
    )
    writer.parquet(versions.folder_of(draft), "overwrite", partitionBy="verdict")
    valid, rejected = (
        replace(draft, part=f"verdict={name}") for name in ("valid", "rejected")
    )
    if not files.exists(spark, versions.folder_of(valid)):
        overwrite_parquet(validated.rows.limit(0), versions.folder_of(valid))
    rejected_df = validated.rows.limit(0)
    if files.exists(spark, versions.folder_of(rejected)):
        rejected_df = spark.read.schema(rejected_df.schema).parquet(
            versions.folder_of(rejected)
        )
    valid_df = spark.read.schema(validated.rows.schema).parquet(
        versions.folder_of(valid)
    )
    _check_reject_threshold(
        ValidatedRecords(valid_df.union(rejected_df)), most_rejected_percent
    )

    if is_path(quarantine) and (
        quarantine_versions := _get_versioned_table(spark, quarantine)
    ):
        rejected_df = write_version(
            ValidatedRecords(rejected_df).rejected,
            quarantine_versions,
            awaits=versions.commit_path(valid),
        )
    else:
        rejected_df = replace_table(ValidatedRecords(rejected_df).rejected, quarantine)
    return ValidationSplit(
        _commit(table, versions, valid, validated.valid, extra_cols), rejected_df
    )


def append_new_rows(df: DataFrame, path: str) -> None:
    """Append the rows that are not already in the Parquet table."""
    if files.exists(df.sparkSession, path):
        df = df.subtract(df.sparkSession.read.schema(df.schema).parquet(path))
    df.write.parquet(path, "append")


def write_partitioned(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    mode: Literal["append", "replace_partitions"],
) -> None:
    """Write Parquet partitioned by ``columns``, splitting only large partitions across files."""
    # File creation is slow regardless of size, so spread many small files across several tasks.
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
    }
    writer = (
        with_defaults(df, small_partition_conf)
        .hint("rebalance", *columns)
        .write.partitionBy(*columns)
    )
    writer.options(partitionOverwriteMode="dynamic", **NO_CHECKSUM_FILES)
    writer.parquet(path, "append" if mode == "append" else "overwrite")
