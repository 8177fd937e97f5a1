"""Customer and clickstream analytics on Spark.

Every public function takes and returns Spark DataFrames (or takes a
SparkSession and a folder of Parquet tables), so the work runs as Spark
jobs: sessionization of pageview feeds, rolling payment averages, panel
profiling and cleaning, churn and lifetime-value analysis, and the
statistics behind them.
"""

__version__ = "0.1.0"
