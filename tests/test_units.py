"""Tests for converting millimetre readings and field sheets, using hand-written expected rows."""

from __future__ import annotations

from petalworks import FLOWERS
from petalworks.functions.literals import create_literal_df
from petalworks.operators.units import rescale_rows
from petalworks.plans import layers
from petalworks.sources.inputs import READING_SCHEMA, SCHEMAS
from tests.support import NAN, assert_rows_equal


def test_unit_errors_are_corrected_despite_missing_values_or_unknown_class(spark):
    species_stats = [
        ("setosa", [5.0, 3.4, 1.5, 0.2], [0.3, 0.3, 0.2, 0.1]),
        ("virginica", [6.5, 3.0, 5.5, 2.0], [0.6, 0.3, 0.5, 0.3]),
    ]
    stats_schema = "species string, means array<double>, stddevs array<double>"
    stats_df = create_literal_df(spark, species_stats, stats_schema)
    corrections = {
        (50.0, 34.0, 15.0, 2.0, 0): (5.0, 3.4, 1.5, 0.2, 0),
        (51.0, None, 14.0, 2.0, 0): (5.1, None, 1.4, 0.2, 0),
        (65.0, 30.0, 55.0, 20.0, None): (6.5, 3.0, 5.5, 2.0, None),
        (66.0, -1.0, 0.0, 21.0, 99): (6.6, -1.0, 0.0, 2.1, 99),
        (64.0, 29.0, 54.0, 19.0, 0): (6.4, 2.9, 5.4, 1.9, 0),
    }
    unchanged_rows = [
        (5.0, 3.4, 1.5, 0.2, 0),
        (50.0, 3.4, 1.5, 0.2, 0),
        (500.0, 340.0, 150.0, 20.0, 0),
        (None, None, None, 2.0, 0),
        (None, NAN, None, None, None),
    ]
    readings_df = create_literal_df(
        spark, [*corrections, *unchanged_rows], READING_SCHEMA
    )
    assert_rows_equal(
        rescale_rows(readings_df, stats_df, FLOWERS, factor=10, limit=4),
        [(*row, True) for row in corrections.values()]
        + [(*row, False) for row in unchanged_rows],
    )


def test_millimetre_sheets_are_converted_and_invalid_entries_quarantined(
    spark, namespace, tmp_path
):
    # The values with a decimal comma or a unit suffix are intentionally malformed.
    entries = [
        (1, 7, "51", "35", "14", "2", "0", None),
        (2, 7, "", "-10", "13", "3", "0", None),
        (3, 7, "63", "33", "60", "25", "2", None),
        (4, 8, " 5.1", "3.5", "1.4", ".2", "0", None),
        (5, 8, "49", "30", "14", "2", "0", None),
        (6, 8, "5,1", "3.5", "1.4 cm", "0.2", "0", None),
    ]
    sheets_df = create_literal_df(spark, entries, SCHEMAS["iris_field_sheets"])
    sheets_df.write.parquet(str(tmp_path / "iris_field_sheets.parquet"))
    bronze_df = layers.build_bronze_from_sheets(spark, str(tmp_path), namespace.schema)
    assert_rows_equal(
        bronze_df.select("entry_id", *FLOWERS.key, "_source"),
        [
            (1, 5.1, 3.5, 1.4, 0.2, "setosa", "sheet_7"),
            (2, None, -1.0, 1.3, 0.3, "setosa", "sheet_7"),
            (3, 6.3, 3.3, 6.0, 2.5, "virginica", "sheet_7"),
            (4, 5.1, 3.5, 1.4, 0.2, "setosa", "sheet_8"),
            (5, 49.0, 30.0, 14.0, 2.0, "setosa", "sheet_8"),
        ],
    )
    raw_entry_json = (
        '{"sepal_length_cm":"5,1","sepal_width_cm":"3.5","petal_length_cm":"1.4 cm",'
        '"petal_width_cm":"0.2","target":"0"}'
    )
    assert_rows_equal(
        namespace.read("bronze_iris_quarantine"),
        [(6, "sheet_8", "sepal_length_cm,petal_length_cm", raw_entry_json)],
    )
