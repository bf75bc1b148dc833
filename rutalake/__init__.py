"""rutalake: sales and delivery-fleet analytics on Apache Spark.

Two data flows share one library of DataFrame operators:

* sales, batch: raw exported text -> typed, deduplicated, quality-gated silver
  tables -> a star schema in Parquet -> a typed warehouse load, plus reports;
* telemetry, streaming: base64 JSON messages from trucks -> decoded and
  classified records -> cold-chain alerts and dead letters, plus fleet reports.

Importing the package never starts a Spark session; every entry point takes
the session and the paths it works on as arguments.
"""

__version__ = "0.1.0"
