"""tidepool: composable PySpark jobs for daily indicator panels, warehouse reports,
document and keyed-table changes, commerce, text search, model training and streams.

Every public job is a plain function from DataFrames (or a table folder) to a
DataFrame, so it composes with ``DataFrame.transform`` and lets Catalyst plan the
whole job at once.
"""

__version__ = "0.1.0"
