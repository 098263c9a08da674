"""Customer card analytics on Spark.

Loads spreadsheet-style extracts into typed Parquet tables, profiles and
cleans them, ranks each customer's favourite spending categories and finds
each customer's longest streak at one balance level.  Every operator is a
``DataFrame -> DataFrame`` transformation that Spark plans and runs.
"""

__version__ = "0.1.0"
