"""Jobs: each public function takes (spark, folder) and returns a DataFrame.

``folder`` holds the engine's input tables as ``<name>.parquet``.
"""
