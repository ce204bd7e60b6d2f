"""Jobs that measure source data quality and quarantine invalid data."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petalworks.datasets import FLOWERS
from petalworks.operators import cleaning, conform, outliers, profiling, quality, units
from petalworks.operators.features import with_label
from petalworks.operators.layers import INGESTED_AT, SOURCE, silver_schema
from petalworks.operators.lookup import join_lookup, measure_lookup
from petalworks.plans import descriptions
from petalworks.plans.selections import (
    MEASURES,
    MM_PER_CM,
    all_plausible,
    read_clean_flowers,
    read_landed,
    read_measurements,
)
from petalworks.runtime import checkpoint
from petalworks.sources.deliveries import detect_json_schema_drift
from petalworks.sources.files import ROW_POSITION, with_row_position
from petalworks.sources.inputs import READING_SCHEMA, read_input
from petalworks.sources.namespace import open_namespace
from petalworks.sources.publish import Destination, overwrite_table, split_into_tables

ARRIVAL_ORDER = ("received_at", "measurement_id")
MIN_COMPLETENESS_RATIO = Fraction(9, 10)
RESCALE_Z_THRESHOLD = 4.0
SHEET_COLUMNS = (*MEASURES, FLOWERS.code)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the landed data for each column that silver requires."""
    return profiling.null_profile(read_landed(spark, data_dir), FLOWERS.key)


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each cleaning stage: raw, deduplicated and complete."""
    df = with_label(read_measurements(spark, data_dir), FLOWERS)
    return profiling.row_funnel(df, FLOWERS.key, required=FLOWERS.key)


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by measures and species, keeping the earliest received."""
    columns = ("measurement_id", "site_id", "received_at", *MEASURES, "target")
    df = with_label(read_measurements(spark, data_dir).select(*columns), FLOWERS)
    return cleaning.deduplicate(df, FLOWERS.key, ARRIVAL_ORDER)


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading by its completeness check pass rate and list the failed checks."""
    checks = quality.completeness_checks(FLOWERS)
    scored_df = quality.add_quality_score(read_measurements(spark, data_dir), checks)
    return scored_df.select(
        "measurement_id", quality.QUALITY_SCORE, "failed_checks"
    ).distinct()


def conform_schema(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast field sheet columns to silver's types; report invalid values, or fail if `strict`."""
    entries = read_input(spark, data_dir, "iris_field_sheets").select(
        "entry_id", *SHEET_COLUMNS
    )
    target_schema = StructType(
        [field for field in silver_schema(FLOWERS) if field.name in SHEET_COLUMNS]
    )
    return conform.parse_text_columns(entries, target_schema, strict)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per field sheet to identify columns that would fail to load."""
    entries = read_input(spark, data_dir, "iris_field_sheets")
    return conform.infer_column_types(entries, ["sheet_id"], SHEET_COLUMNS)


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Write valid rows, quarantine rejected rows with a reason, and return rejection counts."""
    namespace = open_namespace(spark, schema)
    raw_df = read_measurements(spark, data_dir)
    flagged_df = quality.add_rejection_reason(
        with_row_position(raw_df), FLOWERS, ARRIVAL_ORDER + ROW_POSITION
    )
    valid_dest = Destination(
        namespace.table("iris_kept"), raw_df.columns, descriptions.VALID_ROWS_METADATA
    )
    quarantine_dest = Destination(
        namespace.table("iris_quarantine"),
        [*raw_df.columns, "reason"],
        descriptions.REJECTED_ROWS_METADATA,
    )
    split_into_tables(flagged_df, F.isnull("reason"), valid_dest, quarantine_dest)
    grouped_rejections = namespace.read("iris_quarantine").groupBy(
        "measurement_id", "reason"
    )
    return grouped_rejections.agg(F.count("*").alias("rejected_rows"))


def batch_quality_gate(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Route batches to the accepted or quarantine table by completeness; report on each batch."""
    namespace = open_namespace(spark, schema)
    raw_df = read_measurements(spark, data_dir)
    checks = quality.completeness_checks(FLOWERS)
    batch_results = checkpoint(
        quality.evaluate_batch_quality(
            raw_df, "batch_id", "measurement_id", checks, MIN_COMPLETENESS_RATIO
        )
    )
    failed_batches = batch_results.filter("NOT accepted").selectExpr(
        "batch_id", "delivered_rows", "true is_held"
    )
    lookup_size = measure_lookup(failed_batches, "delivered_rows")
    flagged_df = join_lookup(
        with_row_position(raw_df),
        failed_batches,
        ["batch_id"],
        "delivered_rows",
        lookup_size,
    )
    accepted_dest = Destination(
        namespace.table("iris_accepted"), raw_df.columns, descriptions.ACCEPTED_METADATA
    )
    quarantine_dest = Destination(
        namespace.table("iris_held"), raw_df.columns, descriptions.QUARANTINED_METADATA
    )
    split_into_tables(flagged_df, F.isnull("is_held"), accepted_dest, quarantine_dest)
    return batch_results


def repair_unit_slips(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Convert millimetre entries to centimetres, write all readings and return the repaired ones.

    The output table `iris_repaired` retains all source columns and can be a refresh source.
    """
    namespace = open_namespace(spark, schema)
    raw_df = read_measurements(spark, data_dir)
    class_stats = outliers.compute_class_stats(
        read_clean_flowers(spark, data_dir, all_plausible), FLOWERS
    )
    repaired_df = units.rescale_rows(
        raw_df, class_stats, FLOWERS, MM_PER_CM, RESCALE_Z_THRESHOLD
    )
    overwrite_table(
        repaired_df, namespace.table("iris_repaired"), descriptions.REPAIRED_METADATA
    )
    rescaled_df = with_label(
        namespace.read("iris_repaired").filter(units.IS_RESCALED), FLOWERS
    )
    return rescaled_df.select("measurement_id", *FLOWERS.key).distinct()


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each JSON file's keys and value types with the declared schema."""
    lines = read_input(spark, data_dir, "iris_json_lines")
    return detect_json_schema_drift(lines, StructType.fromDDL(READING_SCHEMA))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings in the landed data and flag conflicting species labels."""
    landed_df = read_landed(spark, data_dir)
    return profiling.find_duplicate_groups(
        landed_df, MEASURES, FLOWERS.label, SOURCE, INGESTED_AT
    )


def label_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check landed class codes against species names, as a mismatch adds a spurious summary row."""
    return profiling.label_code_audit(read_landed(spark, data_dir), FLOWERS)


def load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records added, retained and removed by each full reload of a source."""
    return profiling.diff_loads(
        read_landed(spark, data_dir), SOURCE, INGESTED_AT, FLOWERS.key
    )
