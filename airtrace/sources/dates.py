"""UTC date ranges, used to backfill a long history in chunks."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from airtrace.functions.time import DAY

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class Dates:
    """An inclusive range of dates from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"{self.last} is before {self.first}")

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a range such as `2025-03-10..2025-03-12`, or a single date."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    def __contains__(self, iso_date: str) -> bool:
        return self.first.isoformat() <= iso_date <= self.last.isoformat()

    @property
    def epoch_seconds(self) -> tuple[int, int]:
        """The range as a half-open interval [start, end) in epoch seconds."""
        return (self.first - _EPOCH).days * DAY, ((self.last - _EPOCH).days + 1) * DAY
