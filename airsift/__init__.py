"""airsift: air-quality readings from raw API snapshots to gold statistics, on Spark.

The library turns stored API responses and landed JSON snapshot files into a typed
bronze table of station readings, publishes a silver view of them, and maintains
detail, hourly, daily and weekly gold tables with cursor, lookback and keyed-upsert
refreshes. Data-quality assertions, monitoring reports, streaming variants of the
loaders and a few learned models sit on top. Every operator is a DataFrame to
DataFrame function, so Catalyst plans, prunes and pushes down the whole chain.
"""

__version__ = "0.1.0"
