"""Lossless CSV serialization for DataFrames.

Files follow RFC 4180 quoting. A null is an empty field and an empty string is ``""``. Arrays, maps
and structs are serialized as JSON.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from leaselens.functions.cells import col

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder of CSV files, each with a header.

    Multi-line CSV files are not splittable, so each file is capped at one million records.
    """
    json_columns = {
        field.name: F.to_json(col(field.name))
        for field in df.schema
        if _is_nested(field)
    }
    df.withColumns(json_columns).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=1_000_000
    ).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_csv`, failing on any header or record that does not match ``schema``."""
    csv_schema = StructType(
        [
            StructField(field.name, StringType()) if _is_nested(field) else field
            for field in schema
        ]
    )
    # Spark reads "" as null when nullValue is empty, so use a sentinel that does not occur in the data.
    options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    }
    df = spark.read.schema(csv_schema).options(**_CSV_OPTIONS, **options).csv(folder)
    return df.withColumns(
        {
            field.name: F.from_json(col(field.name), field.dataType)
            for field in schema
            if _is_nested(field)
        }
    )


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, (ArrayType, MapType, StructType))
