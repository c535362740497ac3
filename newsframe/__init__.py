"""newsframe: news analytics composed from Spark DataFrame, SQL and pyspark.ml operations.

Every job takes a SparkSession plus paths and returns a lazy DataFrame; nothing is
computed on the driver except small word lists and fitted model parameters.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
