"""A star-schema warehouse on PySpark: ingest, audit, model, validate, publish and analyse."""

__version__ = "0.1.0"
