"""tabsense: profile, type and clean collections of messy tables on Spark.

Every operator is a function from DataFrames to DataFrames; jobs in
``tabsense.plans`` wire them to Parquet tables in a folder.
"""

__version__ = "0.1.0"
