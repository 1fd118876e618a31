"""tablesmith: profile, validate, repair, synthesize and score tables on Spark.

Every operator is a function over DataFrames built from Spark SQL expressions,
joins, aggregations and windows, seeded so that the same input gives the same
output however it is partitioned.
"""

__version__ = "0.1.0"
