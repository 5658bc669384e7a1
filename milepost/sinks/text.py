"""Delimited text writers. Each overwrites a directory and repeats the header in every part file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

_ITEMS_PER_FRAGMENT = 4096


def write_csv(
    df: DataFrame,
    path: str,
    separator: str = ",",
    header: bool = True,
    partition_by: Sequence[str] = (),
) -> None:
    """Write CSV with untrimmed text, minimal quoting, empty nulls and nested values as JSON.

    Sort order is preserved when the part files are read in file name order.
    """
    nested_cols = [
        c.name
        for c in df.schema
        if isinstance(c.dataType, (ArrayType, MapType, StructType))
    ]
    serialized_df = df.withColumns({name: F.to_json(name) for name in nested_cols})
    serialized_df.write.partitionBy(*partition_by).options(
        sep=separator,
        header=header,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timeZone="UTC",
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSxxx",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSS",
        partitionOverwriteMode="static",
    ).csv(path, mode="overwrite")


def _is_first_in_partition() -> Column:
    # The low 33 bits of this ID are the row index in the partition. Each task writes one part file.
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0


def _write_header_only(spark: SparkSession, header: str, path: str) -> None:
    spark.range(1, numPartitions=1).select(F.lit(header)).write.mode("overwrite").text(
        path
    )


def write_lines(
    df: DataFrame, column: str, path: str, header: str | None = None
) -> int:
    """Write a text column verbatim, one line per row, and return the row count."""
    line, observation = F.col(column), Observation()
    if header is not None:
        line = F.concat(
            F.when(_is_first_in_partition(), header + "\n").otherwise(""), line
        )
    lines = df.select(line).observe(observation, F.count("*").alias("lines"))
    lines.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)
    count = observation.get["lines"]
    if header is not None and not count:
        _write_header_only(df.sparkSession, header, path)
    return count


def _escape_quotes(text: Column) -> Column:
    return F.replace(text, F.lit('"'), F.lit('""'))


def write_lists(
    df: DataFrame, key_col: str, item_col: str, count_col: str, path: str
) -> None:
    """Write a CSV with one record per key, whose second field is a JSON array of its items.

    Each string in ``item_col`` is repeated ``count_col`` times, in sorted order. A record can
    exceed memory because it is never assembled: each key's rows are sorted, spilling to disk if
    needed, and written as fragments. Spark appends a line separator to every row, so fragments end
    just before a quote and the quote is used as the separator. The last record in a part file has
    no trailing newline.
    """
    header = f"{key_col},{item_col}"
    items_df = df.select(key_col, item_col, count_col).toDF("key", "item", "copies")
    items_df = items_df.where("copies > 0")
    if items_df.isEmpty():
        _write_header_only(df.sparkSession, header, path)
        return
    key_window = Window.partitionBy("key").orderBy("item")
    fragments_df = items_df.select(
        "*",
        F.lag("copies").over(key_window).isNull().alias("is_first"),
        F.lead("copies").over(key_window).isNull().alias("is_last"),
    ).withColumn(
        "left", F.explode(F.sequence("copies", F.lit(1), F.lit(-_ITEMS_PER_FRAGMENT)))
    )

    key, remaining = F.col("key"), F.col("left")
    quoted_key = F.when(
        key.rlike('[",\r\n]'), F.format_string('"%s"', _escape_quotes(key))
    )
    record_prefix = F.concat(
        F.lit("\n"), F.coalesce(quoted_key, key, F.lit("")), F.lit(',"[')
    )
    item_json = F.regexp_replace(F.to_json(F.array("item")), r"\A\[|\]\z", "")
    repeat_count = F.least(remaining, F.lit(_ITEMS_PER_FRAGMENT)).cast("int")
    repeated_items = F.repeat(
        F.concat(F.lit(","), _escape_quotes(item_json)), repeat_count
    )
    text = F.concat(
        F.when(
            F.col("is_first") & (remaining == F.col("copies")), record_prefix
        ).otherwise(","),
        F.substr(repeated_items, F.lit(2), F.length(repeated_items) - 2),
        F.when(F.col("is_last") & (remaining <= _ITEMS_PER_FRAGMENT), '"]').otherwise(
            ""
        ),
    )
    output_df = fragments_df.select(
        F.concat(F.when(_is_first_in_partition(), header).otherwise(""), text)
    )
    output_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(
        path, lineSep='"'
    )
