"""Reading tables with their declared schema.

A table lives at ``<root>/<name>.parquet`` (one file or a folder of part files).
The file's own schema must match the declaration column for column; a type
difference is an error rather than a silent conversion, and columns come back
in declared order.  Nothing is inferred from the data itself.
"""

from __future__ import annotations

import re

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from campuslake import model


class SchemaMismatch(ValueError):
    """A stored file disagrees with the declared table schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}


def spark_type(dtype: str) -> T.DataType:
    """The Spark type of a declared DDL type name."""
    if dtype in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[dtype]
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", dtype)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    raise ValueError(f"unsupported declared type {dtype}")


def declared_schema(name: str, loaded: bool = False) -> T.StructType:
    """The columns of a raw batch, or of the loaded table, whose decimals may be narrower."""
    return T.StructType([
        T.StructField(c.name, T.DecimalType(*c.stored_decimal) if loaded and c.stored_decimal
                      else spark_type(c.dtype), True) for c in model.table(name).columns])


def check_schema(name: str, actual: T.StructType, loaded: bool = False) -> None:
    """Raise when ``actual`` lacks a declared column or stores it with another type."""
    expected = declared_schema(name, loaded)
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in expected.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(
                f"{f.name} is {found[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, loaded: bool = False) -> DataFrame:
    """Read one declared table, verified against its declaration.

    The schema comes from the Parquet footers of all part files (not from sampling
    rows), is checked against the declaration, and the columns are selected in
    declared order so later column pruning reaches the scan.  ``loaded`` tells that
    the table was written by a refresh, not received as a raw batch.
    """
    path = table_path(root, name)
    df = spark.read.parquet(path)
    if len(df.inputFiles()) > 1:
        try:
            df = spark.read.option("mergeSchema", True).parquet(path)
        except PySparkException as e:
            raise SchemaMismatch(f"table {name}: part files store a column with different types") from e
    check_schema(name, df.schema, loaded)
    return df.select(*model.table(name).column_names)


def read_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Read several declared tables (all of them by default)."""
    return {n: read_table(spark, root, n) for n in (names or model.LOAD_ORDER)}


# Reference SQL (DuckDB dialect): every stored event row in declared column order.
SCAN_CAMPUS_EVENT_SQL = """
SELECT event_id, title, description, category_id, venue_id, organizer_id,
       scheduled_start, scheduled_end
FROM campus_event
"""
