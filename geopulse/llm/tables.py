"""Small helpers that the text jobs share: matching by id and word splitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a longest run of characters other than the space and U+0009 to U+000D.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"


#: Ids that are few enough (8 MB) to be sent to every task.
FEW_IDS = 1_000_000


def matched(rows: DataFrame, ids: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """``rows`` whose ``key`` is among the stored ``ids`` (or not, with ``left_anti``).

    Up to ``FEW_IDS`` ids go to the rows; beyond that, both are shuffled.
    """
    return rows.join(F.broadcast(ids) if ids.count() <= FEW_IDS else ids, key, how)


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for a null or blank text."""
    inner = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(inner) > 0, F.split(inner, r"[\x20\x09-\x0D]+")).otherwise(
        F.array().cast("array<string>")
    )


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
