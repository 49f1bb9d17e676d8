"""Profiling, cleaning, numeric features and retail reporting on PySpark."""

__version__ = "0.2.0"
