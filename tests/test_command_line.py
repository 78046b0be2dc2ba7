"""Options of the command line reach the jobs that take them."""

from __future__ import annotations

import pytest

from ledgerflow import jobs
from ledgerflow.__main__ import job_options
from ledgerflow.config import MAINNET_CONFIG


def test_network_and_table_are_passed_on():
    assert job_options(jobs.balances_mart, "mainnet", "/warehouse/mart") == {"cfg": MAINNET_CONFIG, "table": "/warehouse/mart"}
    assert job_options(jobs.recent_blocks, None, None) == {}


def test_an_option_that_the_job_does_not_take_is_refused():
    with pytest.raises(ValueError, match="--table"):
        job_options(jobs.position_events, None, "/warehouse/mart")
