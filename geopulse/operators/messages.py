"""Messages that carry either one string or a collection of strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_messages(messages: DataFrame, text: str = "text", items: str = "items", key: str = "msg_id") -> DataFrame:
    """One row per string: ``key, idx, value``.

    A message with text yields its text at ``idx`` 0 and its items are
    ignored; otherwise each item yields a row at its 0-based position (a null
    item gives a null value).  Null text with null or empty items yields
    nothing.  Works on tables and streams alike.
    """
    strings = F.when(F.col(text).isNotNull(), F.array(F.col(text))).otherwise(F.col(items))
    return messages.select(key, F.posexplode(strings).alias("idx", "value")).select(
        key, F.col("idx").cast("int"), "value"
    )
