"""End-to-end jobs: each public function takes a SparkSession and the folder
holding the collection tables and returns the result as a DataFrame."""
