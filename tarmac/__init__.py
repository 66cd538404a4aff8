"""tarmac: airport ground-operations analytics on Spark.

Every analytic is a DataFrame-to-DataFrame function built from Spark's
built-in expressions, so a single job covers many airports and days and
Catalyst plans the joins, aggregations and windows.  Job functions of the
form ``name_job(spark, path, ...)`` read the input tables under ``path``
and return the result DataFrame.
"""

__version__ = "0.1.0"
