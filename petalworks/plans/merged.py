"""Names and compaction of the incremental tables written by the built-in jobs."""

from __future__ import annotations

from petalworks.datasets import FLOWERS
from petalworks.incremental.corrections import open_version_table
from petalworks.incremental.history import ReadingHistory
from petalworks.incremental.loads import open_silver_table
from petalworks.incremental.summary import CorrectedSummary
from petalworks.sources.namespace import Namespace

SILVER = "silver_iris_merged"
READINGS = "iris_readings"
HISTORY = "iris_reading_history"
STREAMED_CORRECTIONS = "latest_corrections"


def compact_incremental_tables(namespace: Namespace) -> None:
    """Compact each existing incremental table into one increment, so reads need only a scan."""
    spark = namespace.spark
    qualify_name = namespace.table
    incremental_tables = {
        SILVER: open_silver_table(spark, qualify_name(SILVER), FLOWERS),
        READINGS: open_version_table(spark, qualify_name(READINGS), FLOWERS),
        STREAMED_CORRECTIONS: open_version_table(
            spark, qualify_name(STREAMED_CORRECTIONS), FLOWERS
        ),
        HISTORY: ReadingHistory(spark, qualify_name(HISTORY), FLOWERS),
        CorrectedSummary.rows_table: CorrectedSummary(namespace, FLOWERS),
    }
    for table_name in incremental_tables.keys() & namespace.attach():
        incremental_tables[table_name].fold()
