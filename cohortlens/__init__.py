"""Student-assessment reporting on Spark, from zipped CSV files to warehouse tables."""

__version__ = "0.1.0"
