"""Jobs and reports: each takes a SparkSession and a data folder and returns a DataFrame."""
