"""voltlake: electricity-market and weather feed analytics on Apache Spark.

The package turns archived provider payloads (day-ahead price XML, grid
measurement JSON pages, weather WFS XML) into keyed raw tables, publishes
silver views and hourly gold tables on top of them, checks data quality, and
keeps everything current with Structured Streaming.  Every job is a Spark
DataFrame plan; Python runs on executors only to call provider endpoints.
"""

__version__ = "0.1.0"
