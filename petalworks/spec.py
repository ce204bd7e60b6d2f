"""The dataset specification used to build the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


def standardized_name(column: str) -> str:
    """Return the name of the z-score column for `column`."""
    return f"{column}_standardized"


def indicator_name(category: str) -> str:
    """Return the name of the one-hot indicator column for `category`."""
    return f"is_{category.lower()}"


@dataclass(frozen=True)
class DatasetSpec:
    """Column roles and derived feature definitions for a dataset.

    Attributes:
        name: Base name used in the table names.
        measures: Numeric columns, in output order.
        code: Integer class column of the source.
        label: Class name column, decoded from `code`.
        classes: Mapping from each known code to its class name.
        products: Silver columns that multiply two measures.
        ratios: Silver columns that divide one measure by another.
        interactions: Gold columns that multiply two silver columns.
        totals: Gold columns that sum silver columns.
        unit_suffix: Suffix stripped from a measure's name when naming unitless columns.
    """

    name: str
    measures: tuple[str, ...]
    code: str
    label: str
    classes: Mapping[int, str]
    products: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    ratios: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    interactions: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    totals: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    unit_suffix: str = ""

    def __post_init__(self) -> None:
        if not self.measures or not self.classes:
            raise ValueError("a dataset needs at least one measure and one class")
        if len(set(self.indicators)) != len(self.classes):
            raise ValueError("class names must differ by more than case")

    @property
    def key(self) -> tuple[str, ...]:
        """Key columns that identify a cleaned row. None of them may be null in silver."""
        return (*self.measures, self.label)

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(self.classes.values())

    @property
    def derived(self) -> tuple[str, ...]:
        return (*self.products, *self.ratios)

    @property
    def features(self) -> tuple[str, ...]:
        """The numeric silver columns, excluding z-scores."""
        return (*self.measures, *self.derived)

    @property
    def standardized(self) -> tuple[str, ...]:
        return tuple(standardized_name(measure) for measure in self.measures)

    @property
    def indicators(self) -> tuple[str, ...]:
        return tuple(indicator_name(label) for label in self.labels)

    @property
    def percentiles(self) -> dict[str, str]:
        """Mapping from each measure to the name of its percent rank column."""
        return {
            m: f"{m.removesuffix(self.unit_suffix)}_percentile" for m in self.measures
        }

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name}"

    @property
    def summary_table(self) -> str:
        return f"gold_{self.label}_summary"

    @property
    def features_table(self) -> str:
        return f"gold_{self.name}_features"

    @property
    def tables(self) -> tuple[str, ...]:
        """The four table names, in build order."""
        return (
            self.bronze_table,
            self.silver_table,
            self.summary_table,
            self.features_table,
        )
