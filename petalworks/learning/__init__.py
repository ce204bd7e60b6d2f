"""Models trained on the feature table. Spark aggregates rows; the driver holds only parameters."""
