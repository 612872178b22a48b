"""Support-desk analytics on Apache Spark.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``sources`` reads and publishes
tables, ``streaming`` keeps stored tables up to date, and ``plans`` combines all of these into runnable jobs.
"""

__version__ = "0.1.0"
