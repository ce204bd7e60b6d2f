"""Jobs that build the bronze, silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petalworks.datasets import FLOWERS, LINE_ITEMS
from petalworks.operators.cleaning import clean_rows
from petalworks.operators.features import add_derived, encode_labels
from petalworks.operators.layers import (
    build_bronze_layer,
    summarize_classes,
    build_ml_features,
)
from petalworks.operators.moments import standardize
from petalworks.operators.ordering import order_rows
from petalworks.operators.reconciliation import reconcile_layers
from petalworks.plans import sources
from petalworks.plans.refresh import Refresh
from petalworks.plans.selections import read_samples
from petalworks.runtime import stage
from petalworks.sources.catalog import SESSION_CATALOG
from petalworks.sources.inputs import read_input
from petalworks.sources.namespace import open_namespace

MAIN_SOURCE = "iris_measurements"


def refresh_layers(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    catalog: str = SESSION_CATALOG,
    source: str = MAIN_SOURCE,
) -> DataFrame:
    """Rebuild bronze, silver and both gold tables from a source, and report their sizes."""
    refresh = Refresh(open_namespace(spark, schema, catalog), FLOWERS)
    return refresh.run(_read_validated_input(spark, data_dir, source), source)


def layer_reconciliation(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Refresh the layers, then reconcile row counts across their tables by species."""
    refresh = _create_refresh(spark, schema)
    refresh.run(_read_validated_input(spark, data_dir), MAIN_SOURCE)
    return reconcile_layers(*map(refresh.namespace.read, FLOWERS.tables), FLOWERS)


def build_bronze(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Load all raw readings into bronze, adding the species name and lineage columns."""
    return _create_refresh(spark, schema).load_bronze(
        _read_validated_input(spark, data_dir), MAIN_SOURCE
    )


def build_bronze_from_vectors(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Load feature vectors into bronze, using their leading elements as the measures."""
    source_df = read_samples(spark, data_dir)
    return _create_refresh(spark, schema).load_bronze(
        source_df, "iris_vectors", ids=["sample_id"]
    )


def build_bronze_from_csv(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Load valid CSV records into bronze and quarantine malformed ones."""
    return _create_refresh(spark, schema).load_parsed_bronze(
        sources.read_csv_readings(spark, data_dir)
    )


def build_bronze_from_json(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Load valid JSON records into bronze and quarantine malformed ones."""
    return _create_refresh(spark, schema).load_parsed_bronze(
        sources.read_json_readings(spark, data_dir)
    )


def build_bronze_from_sheets(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Load parseable field sheet entries into bronze in centimetres and quarantine the rest."""
    entries = sources.read_sheet_readings(spark, data_dir)
    return _create_refresh(spark, schema).load_parsed_bronze(
        entries, **sources.SHEET_SOURCE_OPTIONS
    )


def consolidate_sources(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Build one set of layers from all six sources, recording the lineage of each clean row."""
    refresh = _create_refresh(spark, schema)
    source_df = sources.read_all_sources(spark, data_dir, refresh.run_time)
    silver_df = refresh.consolidate(source_df, evidence=["as_delivered"])
    metadata_cols = ("target", "species", "times_seen", "origins")
    return silver_df.select(*FLOWERS.measures, *metadata_cols, *FLOWERS.standardized)


def build_silver(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Build silver from landed data: deduplicate, drop incomplete rows and add derived features."""
    return _create_refresh(spark, schema).clean_silver(
        _read_validated_input(spark, data_dir, "iris_landed")
    )


def build_gold_summary(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Write silver, then the gold species summary for reporting; return it sorted by class code."""
    return order_rows(
        _create_refresh_with_silver(spark, data_dir, schema).summarize_gold(),
        [FLOWERS.code],
    )


def build_gold_features(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Write silver, then gold features with IDs, percent ranks, one-hot labels and interactions."""
    return _create_refresh_with_silver(spark, data_dir, schema).featurize_gold()


def lineitem_gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clean line items by return flag, using the same logic as the flower summary."""
    df = add_derived(_clean_line_items(spark, data_dir), LINE_ITEMS)
    return order_rows(summarize_classes(df, LINE_ITEMS), [LINE_ITEMS.code])


def lineitem_gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ML features for clean line items, using the same logic as the flower feature table."""
    standardized_df = standardize(
        stage(_clean_line_items(spark, data_dir)), LINE_ITEMS.measures
    )
    features_df = build_ml_features(
        add_derived(standardized_df, LINE_ITEMS), LINE_ITEMS
    )
    return features_df.drop(LINE_ITEMS.code, *LINE_ITEMS.derived)


def _read_validated_input(
    spark: SparkSession, data_dir: str, table: str = MAIN_SOURCE
) -> DataFrame:
    return read_input(spark, data_dir, table, check_every_file=True)


def _create_refresh(spark: SparkSession, schema: str | None) -> Refresh:
    return Refresh(open_namespace(spark, schema), FLOWERS)


def _create_refresh_with_silver(
    spark: SparkSession, data_dir: str, schema: str | None
) -> Refresh:
    """Create a `Refresh` and write its silver table directly from the main source."""
    refresh = _create_refresh(spark, schema)
    source_df = _read_validated_input(spark, data_dir)
    bronze_df = build_bronze_layer(source_df, FLOWERS, refresh.run_time, MAIN_SOURCE)
    refresh.clean_silver(bronze_df, one_load=True)
    return refresh


def _clean_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("l_extendedprice", "l_discount", "l_quantity", "l_tax", "l_returnflag")
    line_items = (
        read_input(spark, data_dir, "lineitem").select(*columns).toDF(*LINE_ITEMS.key)
    )
    encoded_df = encode_labels(
        line_items, LINE_ITEMS.label, LINE_ITEMS.classes, LINE_ITEMS.code
    )
    return clean_rows(encoded_df, LINE_ITEMS)
