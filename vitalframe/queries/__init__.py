"""Ready-to-run jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding one Parquet dataset per table
(``<source_dir>/<table>.parquet``).  Jobs that write (loads, exports, streams,
model builds) place their output under the session's checkpoint folder.
"""
