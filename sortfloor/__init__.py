"""sortfloor: wafer-sort test analytics on Spark.

The package turns tester exports into the tables a yield engineer works from:
load history, bin yields per lot, wafer and tester site, statistical upper
limits, and a disposition report that explains every out-of-limit bin with the
sites behind it, the dies a retest is likely to recover and the spatial
defect pattern on the wafer.  It also decodes STDF V4 tester logs and trains
and applies the two classifiers the report relies on.

Everything is written as DataFrame transformations so that Spark plans,
partitions and shuffles the work; Python runs inside tasks only where a
per-map image computation or a record decoder needs it.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
