"""Listing valuation on Spark.

Turns stored classified horse ads into clean listing tables, features, tree
models and price advice.  Every job is a function from DataFrames to a
DataFrame; the query functions in :mod:`steedval.plans.queries` wire them to a
folder of Parquet tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
