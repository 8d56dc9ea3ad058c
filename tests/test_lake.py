"""One lasting lake: late files, any split into runs and broken-off runs end in the same tables."""

import json
import os
from datetime import date

import pytest
from airsift.plans import marts as P


def _file(hour, *readings):
    """A made-up snapshot file: (station, day and time in January 2024, NO2) per reading."""
    path = f"raw/testville/2024/01/08/{hour:02d}/testville_20240108_{hour:02d}0001.json"
    records = [{"objectid": s, "nombre": f"Station {s}", "fecha_carg": f"2024-01-{t}+00:00", "no2": v}
               for s, t, v in readings]
    return path, json.dumps(records) + "\n"


FILES = [
    _file(9, (1, "08T09:00:00", 10.0), (2, "08T09:00:00", 5.0)),
    _file(10, (1, "08T10:00:00", 30.0), ("no number", "08T10:00:00", 7.0)),
    # A repeated reading and one that comes a week late.
    _file(11, (1, "08T10:00:00", 30.0), (2, "01T09:30:00", 50.0)),
]


def test_weeks_hold_whole_sunday_weeks():
    from datetime import date

    assert P.weeks_of([date(2024, 1, 7)]) == [date(2024, 1, d) for d in range(7, 14)]
    assert P.weeks_of([date(2024, 1, 6)])[0] == date(2023, 12, 31)
    assert P.weeks_of([date.max])[-1] == date.max and P.weeks_of([date.min])[0] == date.min
