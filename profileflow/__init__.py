"""profileflow: user-profile ingest and analytics on Spark.

The package turns landed profile-API responses, a message topic of flat
profiles, JSON dump files and a keyed ``users`` table into validated,
deduplicated Spark DataFrames and reports. Every transform is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
the same code runs in batch jobs and in Structured Streaming.

Layout:

* ``functions``  column expressions (JSON leaves, ids, addresses, timestamps)
* ``sources``    readers for the landed tables, the topic, dumps and users
* ``operators``  validation, flattening, decoding, keys, reports, sketches
* ``sinks``      topic publishing, dump writing, the keyed users table
* ``streaming``  stream jobs: topic to users, running reports, windows
* ``plans``      the named jobs, each a function of ``(spark, data_dir)``
"""

__version__ = "0.1.0"
