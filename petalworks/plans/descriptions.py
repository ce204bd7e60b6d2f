"""Catalog metadata for each layer's tables, generated from a dataset spec."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from petalworks.operators import layers
from petalworks.operators.quality import QUALITY_SCORE
from petalworks.sources.catalog import TableNotes
from petalworks.spec import DatasetSpec, indicator_name, standardized_name

MALFORMED_METADATA = TableNotes(
    "Delivered text that does not fit the declared schema, unchanged."
)
VALID_ROWS_METADATA = TableNotes("The source rows that make up silver.")
REJECTED_ROWS_METADATA = TableNotes(
    "The source rows that cleaning drops, each with the first reason."
)
REPAIRED_METADATA = TableNotes(
    "All delivered rows, with those entered in millimetres put into centimetres."
)
ACCEPTED_METADATA = TableNotes(
    "All rows of the uploads in which enough readings are complete."
)
QUARANTINED_METADATA = TableNotes(
    "All rows of the uploads in which too few readings are complete."
)


def build_bronze_metadata(spec: DatasetSpec) -> TableNotes:
    """Build the bronze table metadata.

    Other teams load into bronze, so failing to set a comment fails the run.
    """
    return TableNotes(
        comment=f"Every delivered {spec.name} row, uncleaned, with its class name and lineage.",
        columns={
            **_describe_source_columns(spec),
            layers.INGESTED_AT: "When the row was loaded",
            layers.SOURCE: "Where the row came from",
            layers.SOURCE_VERSION: "Release of the source that held the row",
        },
        properties={"layer": "bronze"},
    )


def build_silver_metadata(spec: DatasetSpec) -> TableNotes:
    return TableNotes(
        comment=f"One row per complete, distinct combination of {', '.join(spec.key)}.",
        columns={
            **_describe_silver_features(spec),
            layers.INGESTED_AT: "When the first copy of the row was loaded",
            layers.CLEANED_AT: "Start of the run that cleaned the row",
            QUALITY_SCORE: "Share of the completeness checks passed",
            layers.CLEANING_VERSION: "Release of the cleaning rules",
            layers.SOURCE: "Where the first copy of the row came from",
        },
        properties={"layer": "silver"},
        strict=False,
    )


def build_summary_metadata(spec: DatasetSpec) -> TableNotes:
    return TableNotes(
        comment=f"Size, means, deviations and ranges of the clean rows per {spec.label}.",
        columns={"record_count": "Number of clean rows in the class"},
        properties={"layer": "gold"},
        strict=False,
    )


def build_features_metadata(spec: DatasetSpec) -> TableNotes:
    return TableNotes(
        comment=f"The clean {spec.name} rows with ids, ranks and combined features for learning.",
        columns={
            "record_id": f"Position of the row by {', '.join(spec.key)}, from 1 without gaps",
            **_describe_silver_features(spec),
            **_describe_formulas(spec.totals, "+", ", rounded"),
            **_describe_formulas(spec.interactions, "*", ", rounded"),
            **{
                name: f"Percent rank of {measure} within the class; reveals the class"
                for measure, name in spec.percentiles.items()
            },
            **{
                indicator_name(label): f"1 for {label}, else 0" for label in spec.labels
            },
            layers.PUBLISHED_AT: "Start of the run that built the row",
            layers.FEATURES_VERSION: "Release of the feature definitions",
            layers.ML_READY: "The row has been through cleaning and feature building",
        },
        properties={"layer": "gold"},
        strict=False,
    )


def _describe_source_columns(spec: DatasetSpec) -> dict[str, str]:
    codes = ", ".join(f"{code} for {name}" for code, name in spec.classes.items())
    return {
        **{
            measure: f"Measured {measure.replace('_', ' ')}"
            for measure in spec.measures
        },
        spec.code: f"Class code: {codes}",
        spec.label: "Class name",
    }


def _describe_silver_features(spec: DatasetSpec) -> dict[str, str]:
    return {
        **_describe_source_columns(spec),
        **{
            standardized_name(m): f"{m} in deviations from its mean"
            for m in spec.measures
        },
        **_describe_formulas(spec.products, "*"),
        **_describe_formulas(spec.ratios, "/", "; null for a zero divisor"),
    }


def _describe_formulas(
    operands: Mapping[str, Sequence[str]], operator: str, suffix: str = ""
) -> dict[str, str]:
    return {
        name: f" {operator} ".join(columns) + suffix
        for name, columns in operands.items()
    }
