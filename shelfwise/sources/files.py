"""CSV and JSON sources and sinks, always with an explicit schema.

Uploaded masters and exported reports travel as CSV or JSON.  Readers never
infer a schema: they take the table's ``StructType`` (``SCHEMAS``) so types
and column order are stable.  Writers flatten what CSV cannot hold (arrays
become ``|``-joined text; structs and maps become JSON text) and keep nested
reports as JSON documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.tables import SCHEMAS

LIST_SEPARATOR = "|"


def read_csv(spark: SparkSession, path: str, table: str | T.StructType,
             date_format: str = "yyyy-MM-dd") -> DataFrame:
    """A CSV file or folder with a header, read with the table's schema.
    Quoted fields may hold commas (for example a promotion's SKU list)."""
    schema = SCHEMAS[table] if isinstance(table, str) else table
    return (spark.read.schema(schema).option("header", True).option("dateFormat", date_format)
            .option("nullValue", "").option("emptyValue", "")
            .option("mode", "PERMISSIVE").csv(path))


def read_json(spark: SparkSession, path: str, schema: T.StructType,
              multi_line: bool = True) -> DataFrame:
    """JSON documents (one per file when ``multi_line``) with a fixed schema."""
    return spark.read.schema(schema).option("multiLine", multi_line).json(path)


def explode_map(df: DataFrame, column: str, key: str, value: str) -> DataFrame:
    """Turn a map column (for example a per-SKU accuracy map of a report)
    into one row per entry."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(column).alias(key, value))


def flatten_for_csv(df: DataFrame) -> DataFrame:
    """Arrays of scalars become ``|``-joined text; structs, maps and nested
    arrays become JSON text."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        dt = field.dataType
        if isinstance(dt, T.ArrayType) and not isinstance(
                dt.elementType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.array_join(c.cast("array<string>"), LIST_SEPARATOR)
        elif isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header (fails if ``path`` exists).  Nulls
    are empty fields and empty strings are quoted; Spark's reader returns
    both as null, which the operators treat alike (a blank field)."""
    (flatten_for_csv(df).write.mode("errorifexists").option("header", True)
     .option("nullValue", "").option("emptyValue", '""').csv(path))


def write_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, nested columns kept (fails if ``path`` exists)."""
    df.write.mode("errorifexists").json(path)
