"""Leakage-aware analysis and modelling of motor-race laps on Apache Spark."""

__version__ = "0.2.0"
