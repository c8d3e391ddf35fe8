"""Named jobs. Each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is the folder holding the landed tables as Parquet
(``users.parquet``, ``topic_messages.parquet``, ...). Jobs that write
(tables, topic folders, exports, checkpoints) do so under the session's
``spark.checkpoint.dir``.
"""
