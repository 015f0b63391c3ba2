"""tableflow: batch and streaming ETL for a song catalog on Apache Spark.

The package stages export files, parses them into a typed catalog table,
answers the catalog queries, prepares model features and computes chart
data. Every operator is a function from DataFrames to a DataFrame, so
Catalyst plans the whole pipeline and the work runs on the executors.
"""

__version__ = "0.1.0"
