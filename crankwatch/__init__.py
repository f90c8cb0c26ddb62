"""PySpark batch, streaming and machine learning jobs for genset fleet telemetry."""

__version__ = "0.1.0"
