"""Whole jobs over a folder of tables, and the reports built on them.

Each public function takes a SparkSession and the folder holding the
input tables (``<folder>/<table>.parquet``) and returns a DataFrame.
Jobs that must persist results write under the session's work folder
(see ``autolot.workspace``) and return a scan of what they wrote.
"""
