"""Building the replayable test feeds from the weekly extracts.

The event feed is the event extract drawn with replacement and rendered as
8-field lines; the enriched feed pairs the n-th event row with the n-th
profile row (whoever the subscribers are), draws pairs with replacement and
renders 16-field lines.  Null cells are written as ``nan``, the way the
resampling feeder writes them.  Draws depend only on the seed and the draw
number, so the feed is the same under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions import lines as L
from geopulse.functions.encode import encode_line
from geopulse.operators.positions import with_positions
from geopulse.operators.sampling import sample_positioned


def event_feed_lines(extract: DataFrame, n: int | None, seed: int) -> DataFrame:
    """``draw_id, pos, line`` for ``n`` draws (default: one per extract row)."""
    positioned, rows = with_positions(extract, "row_no")
    drawn = sample_positioned(positioned, rows, rows if n is None else n, seed)
    return drawn.select("draw_id", "pos", encode_line(L.EVENT_FIELDS).alias("line"))


def enriched_feed_lines(events: DataFrame, profiles: DataFrame, n: int | None, seed: int) -> DataFrame:
    """``draw_id, pos, line`` drawing from events paired with profiles by row position.

    ``profiles`` loses its ``dataset`` label before pairing; there are as
    many pairs as rows in the shorter table.
    """
    ev, ev_rows = with_positions(events.select("row_no", *L.EVENT_FIELDS), "row_no")
    prof_cols = [c for c in profiles.columns if c != "dataset"]
    pr, pr_rows = with_positions(profiles.select(*prof_cols), "row_no")
    pairs = ev.drop("row_no").join(pr.select("pos", *L.PROFILE_FIELDS), "pos", "inner")
    count = min(ev_rows, pr_rows)
    drawn = sample_positioned(pairs, count, count if n is None else n, seed)
    return drawn.select("draw_id", "pos", encode_line(L.ENRICHED_FIELDS).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as a text folder, ready to be replayed into a stream."""
    lines.select(F.col("line").alias("value")).write.text(path)
