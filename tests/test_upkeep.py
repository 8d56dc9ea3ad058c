"""The upkeep commands on lasting tables, run one after the other as a schedule would."""

import json

import pytest

from airsift import upkeep


def _reading(station, stamp, no2):
    return {"objectid": station, "nombre": f"Station {station}", "fecha_carg": f"2024-01-{stamp}+00:00", "no2": no2}


def test_a_load_names_an_hour_or_a_checkpoint(spark):
    with pytest.raises(SystemExit):
        upkeep.run(spark, ["load", "raw", "bronze", "rejects"])
