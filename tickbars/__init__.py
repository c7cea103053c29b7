"""tickbars: a PySpark engine for a market trade feed.

Frames of JSON trades are checked against the envelope schema and encoded as
schemaless Avro datums on a topic; the topic is decoded into ticks, ticks are
aggregated into OHLCV bars, and both are kept in date-partitioned tables that
the dashboard queries read. See ``tickbars.plans`` for ready jobs and
``tickbars.operators`` for the DataFrame operators they are built from.
"""

__version__ = "0.1.0"
