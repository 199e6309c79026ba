"""claimlens: prescription-claims reporting on Spark.

Loads a city dimension and landed prescription rows, cleans them, builds city
and prescriber reports, and publishes them as Parquet-backed tables; also lands
staged files (batch and streaming), tracks restated versions and profiles data
quality. Every step is a function from DataFrames to DataFrames built from
Spark's own operators.
"""

__version__ = "0.1.0"
