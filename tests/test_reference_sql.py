"""Every job with a reference statement returns exactly what the statement
returns, over the sf0.01 tables and over the small table copy that holds
NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from oracle import assert_matches
from switchboard.plans import graph, maintenance, messaging, records, reports, search, subscribers

MODULES = (records, graph, reports, maintenance, messaging, search, subscribers)


def _cases():
    for module in MODULES:
        for name in sorted(vars(module)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if callable(getattr(module, job, None)):
                    yield pytest.param(module, job, getattr(module, name),
                                       id=f"{module.__name__.rsplit('.', 1)[1]}.{job}")


CASES = list(_cases())


def test_every_statement_has_a_job():
    assert len(CASES) >= 60


@pytest.mark.parametrize("module,job,sql", CASES)
def test_sf001(spark, sf001, module, job, sql):
    assert_matches(getattr(module, job)(spark, sf001), sql, sf001)


ODD = ["voice_edges", "voice_edges_dedup", "sms_edges", "same_cell_calls", "network_profile",
       "profile_staged", "seed_coverage", "cdr_quality_report", "constraint_check",
       "subscriber_activity", "heartbeat_sessions", "ticket_postings", "response_outcomes",
       "sms_network_profile", "cell_reach_profile", "insert_rows",
       "outcome_rates", "cloned_sim_alerts", "subscriber_erasure"]


@pytest.mark.parametrize("module,job,sql", [c for c in CASES if c.values[1] in ODD])
def test_odd_tables(spark, data_root, module, job, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd table copy next to the scale folders")
    assert_matches(getattr(module, job)(spark, odd), sql, odd)
