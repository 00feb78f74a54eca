"""reelframe: catalog analytics on Spark.

Operators and jobs for catalog-style tables whose rows carry delimited
lists, embedded genre records, loosely formatted dates and quantities, and
change feeds.  Every function takes and returns Spark DataFrames; work runs
as Spark SQL plans so it scales with the cluster.
"""

__version__ = "0.1.0"
