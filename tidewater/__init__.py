"""tidewater: marketplace, listings, experiment and classification analytics on Spark.

Every job is a function from DataFrames (or table paths) to DataFrames, built
from Spark's DataFrame API so that Catalyst plans the scans, shuffles and joins.
"""

__version__ = "0.1.0"
