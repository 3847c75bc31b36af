"""Parameters and key columns for the extubation study."""

from dataclasses import dataclass
from datetime import timedelta

from anchorline.functions.times import DAY, HOUR
from anchorline.sources.schemas import TIMESTAMP_TYPE, typed_columns

# Key hierarchy: patient, hospital admission, ICU stay.
ID_COLUMNS = ["subject_id", "hadm_id", "stay_id"]
ANCHOR_SCHEMA = typed_columns("bigint", ID_COLUMNS) | {"extubate_time": TIMESTAMP_TYPE}
ANCHOR_COLUMNS = list(ANCHOR_SCHEMA)
# Upsert by admission, because one procedure can renumber or relabel every extubation in that admission.
ADMISSION_TABLE_OPTIONS = {"key": ("hadm_id",), "place": "hadm_id"}

LOOKBACK = 4 * HOUR
FLUID_LOOKBACK = 24 * HOUR
HORIZON = 28 * DAY
MIN_AGE = 18
NONINVASIVE = "NonInvasiveVent"
HIGH_FLOW = "HighFlow"


@dataclass(frozen=True)
class Study:
    """Study configuration: the measurement lookback window, minimum patient age and reintubation follow-up horizon.

    ``support`` lists the ventilation statuses that count as non-invasive support.
    """

    lookback: timedelta = LOOKBACK
    min_age: float = MIN_AGE
    horizon: timedelta = HORIZON
    support: tuple[str, ...] = (NONINVASIVE,)

    def __post_init__(self):
        if min(self.lookback, self.horizon) <= timedelta(0):
            raise ValueError("lookback and horizon must be positive")
