"""Default dates used when the caller does not provide any.

They are fixed rather than read from the system clock, so that job results are reproducible.
"""

from datetime import date

# The date of the CRM export, used as the as-of date for deal age and rep tenure.
EXPORT_DATE = date(2025, 6, 30)

# The last day of the change feed that follows the export.
FEED_END = date(2025, 12, 31)

# The first day that the export covers.
HISTORY_START = date(2021, 1, 1)

# Models are trained on deals closed up to this date and tested on later ones.
TRAINING_CUTOFF = date(2024, 12, 31)

# The quarter-end cutoffs used to backtest deal scoring.
BACKTEST_CUTOFFS = (
    date(2024, 3, 31),
    date(2024, 6, 30),
    date(2024, 9, 30),
    date(2024, 12, 31),
)
