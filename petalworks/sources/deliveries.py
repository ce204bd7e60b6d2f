"""Parse raw CSV and JSON Lines files and validate each line against a declared schema.

Spark's permissive readers keep any fields of a malformed line that they can convert. These parsers
flag the line as invalid so the whole record can be quarantined. They operate on rows of
`file_name` and `line_text`, so one large file parallelizes as well as many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from petalworks.functions.literals import identifier, nested_literal
from petalworks.functions.text import is_full_match, number_pattern
from petalworks.sources.files import MissingColumnsError

IS_VALID = "is_sound"

_CORRUPT_RECORD_COLUMN = "_unparsed"
_PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_OBJECT_START_PATTERN = r"\A\s*\{"
# JSON type names, keyed by the first four characters of the `schema_of_variant` result.
_JSON_TYPE_NAMES = {
    "VOID": "null",
    "BOOL": "boolean",
    "BIGI": "integer",
    "STRI": "string",
    "ARRA": "array",
    "OBJE": "object",
}
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def read_lines(spark: SparkSession, path: str, header: str | None = None) -> DataFrame:
    """Read the files under `path` as one row per line.

    If `header` is given, the first line of each file is skipped. A mismatched header fails the
    read, since that file's columns might be in a different order.
    """
    if header is None:
        lines_df = spark.read.text(path)
    else:
        # Only the CSV reader knows which split contains a file's header. Disabling quoting and
        # using a line break as the delimiter makes it read each line as a single field.
        line_schema = f"{identifier(header)} string"
        reader = spark.read.options(header=True, enforceSchema=False)
        lines_df = reader.csv(path, line_schema, sep="\r", quote="")
    return lines_df.select("_metadata.file_name", "*").toDF("file_name", "line_text")


def parse_csv_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse non-blank CSV lines, adding the `schema` columns and the `IS_VALID` flag.

    A valid line has one field per column. Each field may be double-quoted and must be empty or a
    plain value of the column's type.
    """

    def build_field_pattern(field: StructField) -> str:
        if not isinstance(field.dataType, NumericType):
            return _CSV_FIELD_PATTERN
        optional_number = f"(?:{number_pattern(field.dataType)})?"
        return f'(?:"{optional_number}"|{optional_number})'

    options = {**_PARSER_OPTIONS, "escape": '"'}
    record = F.from_csv(
        "line_text", _with_corrupt_record_field(schema).toDDL(), options
    )
    is_well_formed = is_full_match(
        "line_text", ",".join(map(build_field_pattern, schema))
    )
    return _flatten_parsed_records(lines_df, record, is_well_formed)


def parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse non-blank JSON lines, adding the `schema` columns and the `IS_VALID` flag.

    A valid line is a single JSON object whose declared keys are absent, null or of the declared
    type. Other keys are ignored.
    """
    record = F.from_json(
        "line_text",
        _with_corrupt_record_field(schema),
        _PARSER_OPTIONS | _STRICT_JSON_OPTIONS,
    )
    return _flatten_parsed_records(
        lines_df, record, F.rlike("line_text", F.lit(_JSON_OBJECT_START_PATTERN))
    )


def require_json_keys(lines_df: DataFrame, schema: StructType) -> None:
    """Raise `MissingColumnsError` if there are JSON objects and a declared key appears in none."""
    keys_df = lines_df.select(F.json_object_keys("line_text").alias("keys"))
    key_presence = keys_df.agg(
        *(F.bool_or(F.array_contains("keys", name)) for name in schema.names)
    ).first()
    if missing_keys := [
        name
        for name, found in zip(schema.names, key_presence, strict=True)
        if found is False
    ]:
        raise MissingColumnsError("every JSON line", missing_keys)


def detect_json_schema_drift(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Report the line count, first `line_no` and `status` per file, top-level key and value type.

    Only lines containing a single JSON object are counted. The status is `undeclared`, `missing`,
    `ok` or `wrong_type`, relative to `schema`. Counts are partially aggregated before the shuffle.
    """
    declared_types = nested_literal(
        {f.name: _compatible_json_types(f) for f in schema}, "map<string,array<string>>"
    )
    allowed_types = F.try_element_at(declared_types, "field_name")
    value_type = F.col("value_type")
    status = (
        F.when(allowed_types.isNull(), "undeclared")
        .when(value_type == "absent", "missing")
        .when(F.array_contains(allowed_types, value_type), "ok")
        .otherwise("wrong_type")
    )
    return (
        lines_df.filter(F.rlike("line_text", F.lit(_JSON_OBJECT_START_PATTERN)))
        .withColumn("fields", _parse_json_fields("line_text"))
        .withColumn(
            "field_name",
            F.explode(F.array_union(*map(F.map_keys, ("fields", declared_types)))),
        )
        .withColumn("value_type", _json_type(F.try_element_at("fields", "field_name")))
        .groupBy("file_name", "field_name", "value_type")
        .agg(F.count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))
        .withColumn("status", status)
        .select(
            "file_name",
            "field_name",
            "value_type",
            "status",
            "line_count",
            "first_line_no",
        )
    )


def _parse_json_fields(column: str) -> Column:
    return F.from_json(column, "map<string,variant>", _STRICT_JSON_OPTIONS)


def _json_type(value: Column) -> Column:
    """Return a variant's JSON type. 64-bit integers are `integer`; other numbers are `number`."""
    type_prefix = F.substring(F.schema_of_variant(value), 1, 4)
    type_name = F.try_element_at(
        nested_literal(_JSON_TYPE_NAMES, "map<string,string>"), type_prefix
    )
    return F.when(value.isNull(), "absent").otherwise(
        F.coalesce(type_name, F.lit("number"))
    )


def _compatible_json_types(field: StructField) -> list[str]:
    """Return the JSON types that can be loaded into `field`."""
    if isinstance(field.dataType, IntegralType):
        return ["null", "integer"]
    if isinstance(field.dataType, NumericType):
        return ["null", "integer", "number"]
    spark_to_json_type = {
        "boolean": "boolean",
        "array": "array",
        "struct": "object",
        "map": "object",
    }
    return ["null", spark_to_json_type.get(field.dataType.typeName(), "string")]


def _with_corrupt_record_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())])


def _flatten_parsed_records(
    lines_df: DataFrame, record: Column, is_well_formed: Column
) -> DataFrame:
    parsed_df = lines_df.filter("trim(line_text) != ''").withColumn("_record", record)
    return (
        parsed_df.select(*lines_df.columns, "_record.*")
        .withColumn(IS_VALID, is_well_formed & F.isnull(_CORRUPT_RECORD_COLUMN))
        .drop(_CORRUPT_RECORD_COLUMN)
    )
