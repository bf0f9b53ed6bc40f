"""stockwave: warehouse stock and retweet-cascade analytics as Spark DataFrame jobs.

The library is a set of lazy functions from DataFrames to DataFrames. Readers
take a path, analytics take and return DataFrames, and the entry points in
:mod:`stockwave.plans.jobs` bind both to a folder of tables.
"""

__version__ = "0.1.0"
