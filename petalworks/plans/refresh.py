"""Rebuild a dataset's four medallion tables and their catalog metadata."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalworks.operators import layers
from petalworks.operators.layers import ORIGIN, SOURCE
from petalworks.operators.moments import ScalingStats
from petalworks.plans import descriptions
from petalworks.runtime import temporary_stages
from petalworks.sources.catalog import (
    TableNotes,
    log_table,
    table_properties,
    table_sizes,
)
from petalworks.sources.deliveries import IS_VALID
from petalworks.sources.namespace import Namespace
from petalworks.sources.publish import Destination, overwrite_table, split_into_tables
from petalworks.sources.registry import table_exists
from petalworks.spec import DatasetSpec

RUN_PROPERTY = "petalworks.run_time"
REPORT_PROPERTY = "petalworks.cleaning_report"

_SINGLE_SOURCE_PROPERTY = "petalworks.only_source"


class LayerRefreshError(RuntimeError):
    """Raised when a layer fails to rebuild. `table` and all downstream tables are unchanged."""

    def __init__(self, table: str) -> None:
        super().__init__(
            f"could not rebuild {table}; it and the tables after it are unchanged"
        )
        self.table = table


@dataclass(frozen=True)
class Refresh:
    """A refresh of a namespace's layers. Each layer reads only its persisted upstream table.

    Any layer can also run as a separate application. Tables use their schema's default format
    unless `table_format` overrides it.
    """

    namespace: Namespace
    spec: DatasetSpec
    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))
    table_format: str | None = None

    def run(self, source_df: DataFrame, source_name: str) -> DataFrame:
        """Rebuild all four tables from `source_df` and return their sizes."""
        self.load_bronze(source_df, source_name)
        self.clean_silver()
        self.build_gold()
        return self.sizes()

    def consolidate(self, df: DataFrame, evidence: Sequence[str]) -> DataFrame:
        """Rebuild all four tables from multi-source bronze rows and return the silver table.

        Rows not flagged `is_sound` are quarantined with their origin and `evidence` columns.
        """
        bronze_columns = df.drop(*evidence, IS_VALID).columns
        self._split_bronze(df, bronze_columns, [ORIGIN, SOURCE, *evidence])
        with self._rebuilding(self.spec.silver_table):
            bronze_df = self.namespace.read(self.spec.bronze_table)
            cleaning_result = layers.build_consolidated_silver_layer(
                bronze_df, self.spec, self.run_time
            )
            silver_df = self._store_silver(*cleaning_result)
        self.build_gold()
        return silver_df

    def resume(self) -> DataFrame:
        """Resume the run that wrote the current bronze table and return the table sizes.

        Each table records which run wrote it. Only missing or stale tables are rebuilt, using
        the interrupted run's timestamp so the result matches an uninterrupted run.
        """
        bronze_run_time = self._written_by(self.spec.bronze_table)
        if bronze_run_time is None:
            raise ValueError(
                f"no run has stored {self.namespace.table(self.spec.bronze_table)}"
            )
        run = replace(self, run_time=datetime.fromisoformat(bronze_run_time))
        steps = (run.clean_silver, run.summarize_gold, run.featurize_gold)
        for table, step in zip(self.spec.tables[1:], steps, strict=True):
            if self._written_by(table) != bronze_run_time:
                step()
        return self.sizes()

    def sizes(self) -> DataFrame:
        """Return the row and column counts of the four tables."""
        return table_sizes(
            self.namespace.spark, list(map(self.namespace.table, self.spec.tables))
        )

    def load_bronze(
        self, source_df: DataFrame, source_name: str, ids: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the bronze table from `source_df` and return the written rows."""
        with self._rebuilding(self.spec.bronze_table) as table:
            bronze_df = layers.build_bronze_layer(
                source_df, self.spec, self.run_time, source_name, ids=ids
            )
            metadata = descriptions.build_bronze_metadata(self.spec).updated(
                {_SINGLE_SOURCE_PROPERTY: source_name}
            )
            return self.store(table, bronze_df, metadata)

    def load_parsed_bronze(
        self,
        parsed_df: DataFrame,
        origin: str = "file_name",
        evidence: Sequence[str] = ("line_text",),
        ids: Sequence[str] = (),
        tables: tuple[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite bronze with the parsed rows flagged `is_sound` and return the written rows.

        The `origin` column identifies each row's source. In the same pass, the invalid rows' `ids`,
        `origin` and `evidence` columns overwrite `<bronze table>_quarantine`. `tables` overrides
        the bronze and quarantine table names.
        """
        audit_columns = [origin, *evidence]
        df = layers.build_bronze_layer(
            parsed_df,
            self.spec,
            self.run_time,
            F.col(origin),
            ids=[*ids, *audit_columns, IS_VALID],
        )
        return self._split_bronze(
            df,
            df.drop(*audit_columns, IS_VALID).columns,
            [*ids, *audit_columns],
            tables,
        )

    def clean_silver(
        self, bronze_df: DataFrame | None = None, one_load: bool = False
    ) -> DataFrame:
        """Rebuild and return the silver table from `bronze_df` (default: the bronze table)."""
        with self._rebuilding(self.spec.silver_table):
            if bronze_df is None:
                bronze_df = self.namespace.read(self.spec.bronze_table)
                one_load = _SINGLE_SOURCE_PROPERTY in self._properties(
                    self.spec.bronze_table
                )
            cleaning_result = layers.build_silver_layer(
                bronze_df, self.spec, self.run_time, one_load
            )
            return self._store_silver(*cleaning_result)

    def build_gold(self) -> None:
        """Rebuild both gold tables from the silver table."""
        self.summarize_gold()
        self.featurize_gold()

    def summarize_gold(self) -> DataFrame:
        """Rebuild the gold summary table from the silver table and return the written rows."""
        with self._rebuilding(self.spec.summary_table) as table:
            silver_df = self.namespace.read(self.spec.silver_table)
            summary_df = layers.build_summary_layer(silver_df, self.spec, self.run_time)
            return self.store(
                table, summary_df, descriptions.build_summary_metadata(self.spec)
            )

    def featurize_gold(self) -> DataFrame:
        """Rebuild the gold feature table from the silver table and return the written rows."""
        with self._rebuilding(self.spec.features_table) as table:
            silver_df = self.namespace.read(self.spec.silver_table)
            features_df = layers.build_features_layer(
                silver_df, self.spec, self.run_time, self._silver_scales()
            )
            return self.store(
                table, features_df, descriptions.build_features_metadata(self.spec)
            )

    def store(self, table: str, df: DataFrame, metadata: TableNotes) -> DataFrame:
        """Overwrite a table and its metadata, log its size, and return the written rows."""
        qualified_name = self.namespace.table(table)
        overwrite_table(df, qualified_name, self._signed(metadata), self.table_format)
        log_table(self.namespace.spark, qualified_name)
        return self.namespace.read(table)

    def _split_bronze(
        self,
        df: DataFrame,
        bronze_columns: Sequence[str],
        quarantine_columns: Sequence[str],
        tables: tuple[str, str] | None = None,
    ) -> DataFrame:
        default_table = self.spec.bronze_table
        bronze_table, quarantine_table = tables or (
            default_table,
            f"{default_table}_quarantine",
        )
        with self._rebuilding(bronze_table):
            qualify = self.namespace.table
            metadata = self._signed(descriptions.build_bronze_metadata(self.spec))
            bronze = Destination(qualify(bronze_table), bronze_columns, metadata)
            quarantine = Destination(
                qualify(quarantine_table),
                quarantine_columns,
                descriptions.MALFORMED_METADATA,
            )
            split_into_tables(
                df, F.col(IS_VALID), bronze, quarantine, self.table_format
            )
        for destination in (bronze, quarantine):
            log_table(self.namespace.spark, destination.name)
        return self.namespace.read(bronze_table)

    def _store_silver(self, df: DataFrame, report: layers.CleaningReport) -> DataFrame:
        report.log()
        report_properties = {REPORT_PROPERTY: json.dumps(asdict(report))}
        metadata = descriptions.build_silver_metadata(self.spec).updated(
            report_properties
        )
        return self.store(self.spec.silver_table, df, metadata)

    def _silver_scales(self) -> dict[str, ScalingStats]:
        report = json.loads(
            self._properties(self.spec.silver_table).get(REPORT_PROPERTY, "{}")
        )
        return {
            measure: ScalingStats(*stats)
            for measure, stats in report.get("scales", {}).items()
        }

    def _signed(self, metadata: TableNotes) -> TableNotes:
        return metadata.updated({RUN_PROPERTY: self.run_time.isoformat()})

    def _written_by(self, table: str) -> str | None:
        return self._properties(table).get(RUN_PROPERTY)

    def _properties(self, table: str) -> dict[str, str]:
        spark = self.namespace.spark
        qualified_name = self.namespace.table(table)
        return (
            table_properties(spark, qualified_name)
            if table_exists(spark, qualified_name)
            else {}
        )

    @contextmanager
    def _rebuilding(self, table: str) -> Iterator[str]:
        try:
            with temporary_stages(self.namespace.spark):
                yield table
        except Exception as error:
            raise LayerRefreshError(table) from error
