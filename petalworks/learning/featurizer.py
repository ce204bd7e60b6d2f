"""Compute the gold table's features for new rows without refitting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from petalworks.operators.distribution import moments_from_counts, value_counts
from petalworks.operators.features import nullify_non_finite, one_hot
from petalworks.operators.moments import collect_scales, standardize
from petalworks.operators.ranking import percent_rank_against
from petalworks.sources.catalog import TableNotes
from petalworks.sources.namespace import Namespace
from petalworks.sources.publish import overwrite_table
from petalworks.spec import DatasetSpec


@dataclass(frozen=True)
class Featurizer:
    """A feature transformer backed by two tables of statistics fitted on clean rows."""

    namespace: Namespace
    spec: DatasetSpec
    counts_table: str = "fitted_value_counts"
    scales_table: str = "fitted_scales"

    def fit(self, clean_df: DataFrame) -> None:
        """Compute and store the statistics of rows with finite measures in a single scan."""
        overwrite_table(
            value_counts(clean_df, [self.spec.label], self.spec.measures),
            self.namespace.table(self.counts_table),
            TableNotes(
                "How many clean rows of each class have each value of each measure."
            ),
        )
        overwrite_table(
            moments_from_counts(self.namespace.read(self.counts_table)),
            self.namespace.table(self.scales_table),
            TableNotes(
                "Mean and sample deviation of each measure over all clean rows."
            ),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add z-scores, percent ranks within the class, and one-hot encoded class columns.

        Each row is ranked as if it were the only one added to the fitted data. Non-finite
        measures become null, as do their features.
        """
        spec = self.spec
        scales = collect_scales(self.namespace.read(self.scales_table))
        counts_df = self.namespace.read(self.counts_table)
        return (
            nullify_non_finite(df, spec.measures)
            .transform(standardize, spec.measures, scales)
            .transform(percent_rank_against, counts_df, [spec.label], spec.percentiles)
            .transform(one_hot, spec.label, spec.labels)
        )
