"""martwright: turns raw marketplace exports into a checked star schema with Spark.

Layers, each a set of DataFrame -> DataFrame functions:

* ``sources``   reading raw exports (Parquet folders, CSV folders, JDBC) and storing tables
* ``functions`` column expressions shared by every layer (zip padding, title case, keys, ...)
* ``operators`` reusable distributed building blocks (gap-free keys, checks, sketches, graphs)
* ``plans``     the jobs: staging, dimensions, facts, quality reports, analytics, refreshes
* ``streaming`` Structured Streaming versions of the ingest and sales jobs

Every job is declared with the DataFrame API and left to Catalyst and adaptive
execution to plan; nothing is collected to the driver except bounded summaries.
"""

__version__ = "0.1.0"
