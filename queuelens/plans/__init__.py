"""Runnable jobs.

Each job takes a Spark session and the folder holding the input tables
(``<root>/<table>.parquet``) and returns a DataFrame.  Jobs that write
tables put them in a fresh folder under the session's checkpoint folder
unless the caller names an output location.
"""
