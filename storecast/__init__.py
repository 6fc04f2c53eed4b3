"""storecast: retail and weather ELT on Spark.

The package lands retail snapshots and daily weather, exposes landed files as
typed tables, checks their keys, joins customers to weather by calendar day and
keeps a change-tracking table current with a hash-based upsert.  Everything is
expressed with the DataFrame API so that Catalyst plans the work and the same
code runs on a laptop session or a large cluster.
"""

__version__ = "0.1.0"
