"""Nominal operating ranges and baseline curves for a healthy grid."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridsentry.functions.times import HOUR, MINUTE, micros

NOMINAL_VOLTS = 230

# Normal operating range of each measurement, with inclusive bounds.
NOMINAL_RANGES = {
    "voltage": (Decimal("225"), Decimal("235")),
    "current": (Decimal("10"), Decimal("30")),
    "temperature": (Decimal("35"), Decimal("55")),
    "power_factor": (Decimal("0.85"), Decimal("0.98")),
    "frequency": (Decimal("49.8"), Decimal("50.2")),
}


class Spike(NamedTuple):
    """A pulse of amplitude ``height`` and duration ``length`` at the start of every ``period``."""

    height: int
    period: timedelta
    length: timedelta

    def is_on(self, time: Column | str) -> Column:
        """Return whether the spike is active at ``time``."""
        return F.pmod(F.unix_micros(time), F.lit(micros(self.period))) < micros(
            self.length
        )


# Spikes injected into a test sensor's readings to verify that alerting works.
TEST_SPIKES = {
    "voltage": Spike(height=25, period=8 * HOUR, length=MINUTE),
    "temperature": Spike(height=18, period=12 * HOUR, length=2 * MINUTE),
}


def nominal_curves(time: Column | str) -> dict[str, Column]:
    """Return each metric's nominal value at ``time``, with voltage drift and a daily load cycle."""
    epoch_seconds = F.unix_micros(time) / 1e6
    daily_cycle = 8 * F.sin(F.pi() * epoch_seconds / 43200)
    return {
        "voltage": NOMINAL_VOLTS
        + 5 * F.sin(epoch_seconds / 3600)
        + 2 * F.sin(epoch_seconds / 900),
        "current": 15 + daily_cycle,
        "temperature": 40 + daily_cycle,
    }
