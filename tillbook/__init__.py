"""Retail sales and customer-retention analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``jobs`` batch jobs that write to an output directory, ``streaming`` jobs
that update tables incrementally, ``models`` machine learning models, and ``plans`` the named
reports that run on a directory of shop tables.
"""

__version__ = "0.1.0"
