"""Transform raw labelled measurements into bronze, silver and gold tables on Spark."""

from petalworks.datasets import FLOWERS, LINE_ITEMS
from petalworks.spec import DatasetSpec

__all__ = ["FLOWERS", "LINE_ITEMS", "DatasetSpec"]
