"""Replay of stored topic records in pieces, as a live stream would have met them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.functions.timecols import as_timestamp, utc_date
from tickbars.schemas import RECORD
from tickbars.sources.topics import Topic, write_topic


def caught_up(query: StreamingQuery) -> None:
    """Wait until a job that was started to catch up has ended, and raise what stopped it, if anything did."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def replay(records: DataFrame, topic: Topic, start: Callable[[], StreamingQuery], between: Callable[[], object] | None = None) -> None:
    """Append ``records`` to an offline topic piece by piece, and let a job catch up with each.

    The pieces are the values of the column ``segment`` in ascending order or, without
    that column, the UTC days of the send time. ``start`` starts the job on its checkpoint with an
    ``availableNow`` trigger, so each piece is one micro-batch and a watermark that it moves is in
    effect before the next. ``between`` is called after each piece.
    """
    if "segment" in records.columns:
        segments = sorted(row.segment for row in records.select("segment").distinct().collect())
        pieces = [F.col("segment") == segment for segment in segments]
    else:
        days = sorted(row.day for row in records.select(utc_date("timestamp").alias("day")).distinct().collect())
        sent = F.col("timestamp")  # compared as it is stored, so that each piece reads only its part of the table
        pieces = [(sent >= as_timestamp(str(day))) & (sent < as_timestamp(str(day + dt.timedelta(days=1)))) for day in days]
    for piece in pieces:
        write_topic(records.where(piece).select(*RECORD.names), topic)
        caught_up(start())
        if between is not None:
            between()
