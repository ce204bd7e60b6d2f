"""Cast columns to a declared schema and infer the types of text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from petalworks.functions.literals import identifier
from petalworks.functions.text import parse_number, trim_to_null
from petalworks.operators.moments import aggregate_columns

INVALID_COLUMNS = "invalid_columns"


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of `schema`, in its order and types.

    A value that cannot be cast fails the job, even when ANSI mode is off and a plain cast
    would silently overflow or return null.
    """
    source_schema = df.schema

    def cast_field(field: StructField) -> Column | str:
        if source_schema[field.name].dataType == field.dataType:
            return field.name
        value = F.col(field.name)
        error_prefix = (
            f"{field.name} does not convert to {field.dataType.simpleString()}: "
        )
        cast_error = F.raise_error(F.concat(F.lit(error_prefix), value.cast("string")))
        converted = F.coalesce(
            value.try_cast(field.dataType), F.when(value.isNotNull(), cast_error)
        )
        return converted.alias(field.name)

    return df.select(*map(cast_field, schema))


def parse_text_columns(
    df: DataFrame, schema: StructType, strict: bool = False
) -> DataFrame:
    """Convert the text columns named in `schema` to its numeric types.

    Blank text becomes null. Other text that cannot be parsed as the target type also becomes null
    and its column is listed in `invalid_columns`; with `strict`, it fails the job instead.
    """
    parsed_struct = F.struct(
        *(parse_number(f.name, f.dataType).alias(f.name) for f in schema)
    )
    parsed_df = _trim_columns(df, schema.names).withColumn("_numbers", parsed_struct)
    parsed_columns = {name: F.col("_numbers")[name] for name in schema.names}
    invalid_names = (
        F.when(F.isnotnull(name) & F.isnull(parsed_columns[name]), name)
        for name in schema.names
    )
    validated_df = parsed_df.withColumns(
        {**parsed_columns, INVALID_COLUMNS: F.concat_ws(",", *invalid_names)}
    )
    if strict:
        error_message = F.concat(F.lit("invalid values in "), INVALID_COLUMNS)
        validated_df = validated_df.filter(
            F.isnull(F.assert_true(F.col(INVALID_COLUMNS) == "", error_message))
        )
    return validated_df.drop("_numbers")


def infer_column_types(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Infer the narrowest type that holds all non-blank values, per group and text column.

    The types widen from `void` (no values) through `bigint` and `double` to `string`.
    """

    def infer_type_rank(column: str) -> Column:
        return (
            F.when(F.isnotnull(parse_number(column, LongType())), 1)
            .when(F.isnotnull(parse_number(column, DoubleType())), 2)
            .when(F.isnotnull(column), 3)
        )

    def build_type_aggregates(column: str) -> dict[str, str]:
        type_names_sql = "array('void', 'bigint', 'double', 'string')"
        return {
            "value_count": f"count({identifier(column)})",
            "data_type": f"{type_names_sql}[coalesce(max({identifier(column)}), 0)]",
        }

    type_ranks_df = _trim_columns(df, columns).withColumns(
        {column: infer_type_rank(column) for column in columns}
    )
    return aggregate_columns(type_ranks_df, keys, columns, build_type_aggregates)


def _trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({column: trim_to_null(column) for column in columns})
