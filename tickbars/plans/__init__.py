"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the stored tables as ``<name>.parquet``: ``tick_history``,
``bar_history``, ``watchlist``, ``trade_envelopes``, ``topic_records`` and
``feed_frames``. Jobs that write tables put them in a fresh folder under the
session's ``spark.checkpoint.dir``.
"""
