"""End-to-end jobs.

Each job takes a Spark session and the folder that holds the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs whose purpose
includes a write (a compacted store, a model, a stream's sink) perform it
under a fresh folder of the session's checkpoint root and return the
written result read back, so what a caller sees is what was committed.
"""
