"""cirrus: Spark jobs for word statistics, cell-tower clustering, benchmark logs and request logs.

Every operator is a plain function from DataFrames to DataFrames; the jobs in
``cirrus.plans`` wire them to tables stored as Parquet or CSV.
"""

__version__ = "0.1.0"
