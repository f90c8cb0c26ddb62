"""Time intervals. All timestamps in this package are Unix epoch milliseconds (UTC)."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


@dataclass(frozen=True)
class Period:
    """A half-open time interval from ``start_ms`` (inclusive) to ``stop_ms`` (exclusive)."""

    start_ms: int
    stop_ms: int

    def __post_init__(self) -> None:
        if self.stop_ms <= self.start_ms:
            raise ValueError(f"a period must stop after it starts, got {self}")

    @classmethod
    def after(cls, time_ms: int) -> "Period":
        """Return the period covering all 64-bit timestamps strictly after ``time_ms``."""
        return cls(time_ms + 1, 2**63)

    @property
    def length_ms(self) -> int:
        return self.stop_ms - self.start_ms

    def require_whole_days(self) -> None:
        if self.start_ms % DAY_MS or self.stop_ms % DAY_MS:
            raise ValueError(f"{self} does not start and stop at midnight UTC")

    def contains(self, column: str) -> Column:
        return F.col(column).between(self.start_ms, self.stop_ms - 1)

    def touches_day(self, column: str) -> Column:
        epoch_day = F.unix_date(F.col(column).cast("date"))
        return epoch_day.between(self.start_ms // DAY_MS, (self.stop_ms - 1) // DAY_MS)

    def clamp(self, timestamp: Column | str) -> Column:
        """Clamp a timestamp to the period's bounds."""
        return F.least(F.greatest(timestamp, F.lit(self.start_ms)), F.lit(self.stop_ms))


# Defaults for jobs run without a reporting period or clock: 2020-04-20 to 2020-05-04.
DEFAULT_PERIOD = Period(1_587_340_800_000, 1_588_550_400_000)
DEFAULT_CLOCK_MS = DEFAULT_PERIOD.stop_ms

# The durations job runs every 30 minutes with a slightly longer lookback, so its runs overlap.
BATCH_INTERVAL_MS = 30 * MINUTE_MS
LOOKBACK_MS = 2_000 * SECOND_MS
