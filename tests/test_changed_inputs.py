"""Studies whose inputs change between runs, and devices that are erased, against full runs over the same inputs."""
import tempfile
from datetime import date, datetime

import pytest

from mobiflow import schemas
from mobiflow.operators import trajectories as tr

from .conftest import rows


def test_files_of_a_second_follow_by_name(spark):
    """As text, ``_10`` and ``_100`` come before ``_2``, and a name without a number before all."""
    at = datetime(2015, 3, 2, 8, 0, 0)
    names = ["_100", "_2", "", "_10"]
    pings = [(3, date(2015, 3, 2), 1, at, f"new_geo_data_0302{n}.csv", 9 - i, 8, float(i), 0.0) for i, n in enumerate(names)]
    hourly = tr._hourly(spark.createDataFrame(pings, schemas.PINGS)).first()
    assert (hourly["first"].p.lat, hourly["last"].p.lat) == (2.0, 1.0)
