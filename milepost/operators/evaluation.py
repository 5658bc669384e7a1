"""Prevent the optimizer from duplicating expensive expressions or replanning scans."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream use.

    Predicate pushdown inlines a column's expression into the filter, so a JSON parse would run
    again for every reference. A generator acts as a pushdown barrier.
    """
    row = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def with_fixed_plan(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Freeze the physical plan of ``df``, and therefore its tasks, without persisting any data.

    ``schema`` may declare columns non-nullable if they are known to contain no nulls.
    """
    spark = df.sparkSession
    java_session = spark._jsparkSession
    java_schema = java_session.parseDataType((schema or df.schema).json())
    rdd = df._jdf.queryExecution().toRdd()
    return DataFrame(
        java_session.internalCreateDataFrame(rdd, java_schema, False), spark
    )
