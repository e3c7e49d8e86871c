"""Spatial tagging on Spark: label locations with the boundaries that contain them.

``functions`` builds column expressions, ``operators`` provides DataFrame transformations,
``sources`` handles I/O, ``plans`` contains the batch jobs and ``streaming`` the streaming jobs.
"""

__version__ = "0.1.0"
