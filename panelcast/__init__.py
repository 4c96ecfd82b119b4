"""Project drug sales from a panel of facilities to the national level with Spark."""

from panelcast.functions.periods import Months
from panelcast.study import Codes, Study

__all__ = ["Codes", "Months", "Study"]
