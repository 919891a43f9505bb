"""CSV files that give every value back exactly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A quote inside a text is doubled, outer spaces stay, and "" is an empty text while nothing is null.
EXACT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
         "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8", partition_by: str | None = None) -> None:
    """Write headed CSV files below a new folder ``path``; characters that ``encoding`` lacks become '?'."""
    writer = df.write.options(**EXACT, encoding=encoding)
    (writer.partitionBy(partition_by) if partition_by else writer).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str, encoding: str = "UTF-8") -> DataFrame:
    """Read headed CSV files whose texts may run over many lines; a file is read by one task."""
    # Spark reads an empty text as null unless it has another spelling for the time of the read.
    empty = uuid.uuid4().hex
    rows = spark.read.schema(schema).options(**EXACT, encoding=encoding, multiLine=True, emptyValue=empty).csv(path)
    return rows.select(*[F.when(F.col(c) == empty, "").otherwise(F.col(c)).alias(c) if kind == "string" else c for c, kind in rows.dtypes])
