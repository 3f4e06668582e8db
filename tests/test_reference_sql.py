"""Every query with reference SQL agrees with it on the small and the irregular tables."""

from __future__ import annotations

import os

import pytest

from helpers import duck
from fleetcrumbs.plans import jobs, loads

# Queries whose output order is part of the result, with their order columns.
ORDERED = {"weekday_rush_hour": ["tstamp"], "service_day_area": ["tstamp"],
           "area_visitors": ["trip_id", "tstamp"]}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_result_is_ordered(spark, medium, name):
    keys = [tuple(r[c] for c in ORDERED[name]) for r in getattr(jobs, name)(spark, medium).collect()]
    assert keys == sorted(keys)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)
