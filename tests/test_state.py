"""State kept from one run to the next: marks, archives, table versions and the results log."""

import datetime as dt

import pytest

from clinimerge.plans import checks, ingest


def test_validation_log_ids_go_on(spark, small, scratch):
    first, second = ([r["id"] for r in checks.log_validation_results(spark, small, f"{scratch}/log").collect()] for _ in range(2))
    assert len(first) == len(second) and min(second) == max(first) + 1
