"""Named jobs over a folder of input tables.

Each public function takes a SparkSession and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame; nothing runs until an action.
"""
