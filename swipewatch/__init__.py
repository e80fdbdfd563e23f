"""Card-transaction risk analytics on Spark: features, fraud models, drift detection and monitoring."""

__version__ = "0.1.0"
