"""opsframe: operational analytics on Spark.

Plain ``DataFrame -> DataFrame`` functions for keyed catalog tables, shop
tables and their constraints, request logs turned into metrics, threshold,
run-length, anomaly and composite alarms, resource inventories, and audits
of recorded network flows and secret access against rule tables.

Layout:

* ``sources``   readers and decoders (tables, paged listings, log lines, tagged JSON)
* ``functions`` column helpers (addresses, dimension keys, globs, positions)
* ``operators`` the table operators themselves
* ``plans``     jobs of ``(spark, root)`` that read named tables under ``root``
* ``streaming`` Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
