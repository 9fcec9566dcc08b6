"""Credit-risk feature engineering and modelling on Spark.

``functions`` builds SQL expressions, ``operators`` provides DataFrame transformations, ``models``
fits and applies boosted trees, and ``sources`` reads and writes tables. Only ``plans`` (batch
jobs) and ``streaming`` (streaming jobs) apply these to a lender's tables.
"""

__version__ = "0.1.0"
