"""Business rules for a refresh. They are saved with the snapshot so that later jobs apply the same rules."""

from dataclasses import dataclass
from datetime import date

from spokewise.curation.passes import PASS_TYPES
from spokewise.curation.trips import REPORTING_YEAR
from spokewise.curation.users import CLOCK_OFFSET_HOURS, REGISTERED_STATES


@dataclass(frozen=True)
class Rules:
    """Settings for the reporting year, account clock offset, registered account states and included pass products.

    With ``half_open``, a full week in the headline metrics covers exactly seven days, excluding the next Monday.
    """

    year: int = REPORTING_YEAR
    clock_ahead_hours: int = CLOCK_OFFSET_HOURS
    registered_states: tuple[int, ...] = REGISTERED_STATES
    pass_types: tuple[str, ...] = PASS_TYPES
    half_open: bool = False

    def __post_init__(self) -> None:
        for name in ("registered_states", "pass_types"):
            object.__setattr__(self, name, tuple(getattr(self, name)))

    @property
    def first_day(self) -> date:
        return date(self.year, 1, 1)


DEFAULT_RULES = Rules()
