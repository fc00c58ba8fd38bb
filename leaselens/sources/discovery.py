"""Column profiling, schema inference and loading for column-oriented JSON with an unknown schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from leaselens.sources.column_json import (
    is_accepted,
    parse_documents,
    select_fields,
    to_rows,
)
from leaselens.sources.text_files import read_files

_PLAIN_TYPES = [LongType(), DoubleType(), StringType(), BooleanType()]
# Candidate types for schema inference, narrowest first.
_CANDIDATE_TYPES = [*_PLAIN_TYPES, *map(ArrayType, _PLAIN_TYPES), VariantType()]
_STRING_DOCUMENT_SCHEMA = "map<string,map<string,string>>"


def read_column_json(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read all documents under ``path`` as rows of ``file_path``, ``row_key`` and the requested columns.

    If no schema is given, it is inferred in an extra pass. An invalid file fails the job; to quarantine
    such files instead, combine :func:`parse_documents` and :func:`to_rows`.
    """
    files = read_files(spark, path).select("file_path", "body")
    schema = infer_schema(files) if schema is None else schema
    parse_error = F.raise_error(F.format_string("%s is %s", "file_path", "status"))
    documents = parse_documents(files).select(
        "file_path", F.coalesce("document", parse_error).alias("document")
    )
    rows = to_rows(documents, select_fields(schema, columns) if columns else schema)
    return rows.filter(F.col("row_key").isNotNull())


def discover_columns(files: DataFrame) -> DataFrame:
    """Return the file, cell and null counts and the value type of each column in the valid files."""
    type_checks = {
        "integer": F.col("is_integer"),
        "number": is_accepted(F.col("type"), DoubleType()),
        **{
            name: F.col("type").startswith(name.upper())
            for name in ("string", "boolean", "array", "object")
        },
    }
    by_column = _count_cells(files).groupBy("column_name")
    return by_column.agg(
        F.sum("file_count").alias("file_count"),
        F.sum("cell_count").alias("cell_count"),
        F.sum(F.when(F.col("type") == "VOID", F.col("cell_count")).otherwise(0)).alias(
            "null_count"
        ),
        _first_compatible_type(
            type_checks, without_cells="empty", otherwise="mixed"
        ).alias("value_type"),
    )


def infer_schema(files: DataFrame) -> StructType:
    """Infer a lossless schema, sorted by column name. Columns that match no other type fall back to variant."""
    overflows_long = F.col("is_integer") & (F.col("type") != "BIGINT")
    type_checks = {
        i: is_accepted(F.col("type"), dtype) & ~overflows_long
        for i, dtype in enumerate(_CANDIDATE_TYPES)
    }
    inferred = (
        _count_cells(files)
        .groupBy("column_name")
        .agg(_first_compatible_type(type_checks, without_cells=-1, otherwise=-1))
    )
    columns = inferred.orderBy("column_name").collect()
    return StructType(
        [
            StructField(name, _CANDIDATE_TYPES[type_index])
            for name, type_index in columns
        ]
    )


def _count_cells(files: DataFrame) -> DataFrame:
    """Count cells by column, variant ``type`` and ``is_integer``. Each file counts once per column, at its first cell."""
    # Integers wider than 64 bits parse as fractional types, so also parse files that may contain one as strings.
    string_document = F.from_json(
        F.when(F.col("body").rlike(r"\d{19}"), F.col("body")).otherwise("{}"),
        _STRING_DOCUMENT_SCHEMA,
    )

    def zip_with_raw_text(_name: Column, cells: Column, texts: Column) -> Column:
        raw_texts = F.coalesce(F.map_values(texts), F.array())
        return F.arrays_zip(F.map_values(cells).alias("value"), raw_texts.alias("text"))

    documents = parse_documents(files.select("body", string_document.alias("texts")))
    columns = documents.select(
        F.explode(F.map_zip_with("document", "texts", zip_with_raw_text)).alias(
            "column_name", "cells"
        )
    )
    cells = columns.select(
        "column_name", F.posexplode_outer("cells").alias("place", "cell")
    )
    is_integer_literal = (F.col("type") != "STRING") & F.coalesce(
        F.col("cell.text").rlike(r"^-?\d+$"), F.lit(False)
    )
    is_integer = ((F.col("type") == "BIGINT") | is_integer_literal).alias("is_integer")
    by_type = cells.withColumn("type", F.schema_of_variant("cell.value")).groupBy(
        "column_name", "type", is_integer
    )
    is_first_cell = F.coalesce("place", F.lit(0)) == 0
    return by_type.agg(
        F.count_if(is_first_cell).alias("file_count"),
        F.count("place").alias("cell_count"),
    )


def _first_compatible_type(
    type_checks: Mapping[object, Column], without_cells: object, otherwise: object
) -> Column:
    """Aggregate :func:`_count_cells` output to the key of the first type check that all non-null cells pass."""
    is_non_null = F.col("type") != "VOID"
    case_expr = F.when(F.count_if(is_non_null) == 0, without_cells)
    for key, is_compatible in type_checks.items():
        case_expr = case_expr.when(F.count_if(is_non_null & ~is_compatible) == 0, key)
    return case_expr.otherwise(otherwise)
