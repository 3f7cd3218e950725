"""Built-in queries: functions that take a SparkSession and a directory of input tables."""
