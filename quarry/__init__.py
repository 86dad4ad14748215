"""quarry: analytics jobs over ratings, text, weather, purchase, graph and post-stream data.

Every operator is a function from DataFrames to a DataFrame, built on Spark SQL column
expressions, joins, aggregations and windows so that Catalyst plans it and the work spreads
over the cluster. Jobs in ``quarry.plans`` read the named Parquet tables from a folder, run
the operators and write their reports and tables.
"""

__version__ = "0.1.0"
