"""Weekly artist panels, growth features and growth models on Apache Spark."""

__version__ = "0.1.0"
