"""High-water mark tracking for sources with a `fecha_registro` arrival timestamp."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.dates import is_on_or_after


class HighWaterMark(NamedTuple):
    """The latest processed arrival timestamp and the number of rows with that timestamp.

    The row count detects rows that arrive later with the same timestamp.
    """

    moment: str
    rows: int = 0

    def advanced(self, source_df: DataFrame) -> "HighWaterMark":
        """Return the new mark for `source_df`, scanning only rows at or after the current mark."""
        recent_rows = source_df.filter(self._onwards())
        latest = (
            recent_rows.groupBy("fecha_registro")
            .count()
            .orderBy(F.desc("fecha_registro"))
            .first()
        )
        return HighWaterMark(latest[0].isoformat(), latest[1]) if latest else self

    def unread(self, latest_mark: "HighWaterMark") -> Column:
        """Return a predicate for rows at or after this mark; always false if it is unchanged."""
        return self._onwards() & F.lit(latest_mark != self)

    def _onwards(self) -> Column:
        return is_on_or_after("fecha_registro", datetime.fromisoformat(self.moment))
