"""Jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

Parameters that a report depends on (dates, thresholds, seeds) are keyword
arguments with the values the reports are published with.
"""
