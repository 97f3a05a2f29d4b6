"""Web access log ingestion, storage maintenance and traffic reporting on Spark."""

__version__ = "0.1.0"
