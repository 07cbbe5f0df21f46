"""gridops: neighbourhood analytics on grid-keyed tables, built on Spark DataFrames.

``gridops.functions`` holds column expressions, ``gridops.operators`` the
DataFrame operators, ``gridops.sources`` the table readers, ``gridops.plans``
the jobs over a data folder and ``gridops.streaming`` the streaming jobs.
"""

__version__ = "0.1.0"
