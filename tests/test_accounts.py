"""Account edits, merges and compare-and-set updates against a step-by-step
Python replay of the edit log."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
from switchboard.plans import graph
from switchboard.plans import maintenance as jobs
from switchboard.sources import read_table, versioned

FIELDS = ["holder_name", "city", "plan", "balance"]


def _none(v):
    return None if pd.isna(v) else v


def load(tables_dir):
    acc = pd.read_parquet(os.path.join(tables_dir, "accounts.parquet"))
    ed = pd.read_parquet(os.path.join(tables_dir, "account_edits.parquet"))
    accounts = {int(r.account_id): {c: _none(getattr(r, c)) for c in
                                    ["msisdn", *FIELDS, "version", "updated_at"]}
                for r in acc.itertuples()}
    edits = []
    for r in ed.drop_duplicates("edit_id").itertuples():
        e = {c: _none(getattr(r, c)) for c in ed.columns}
        e["op"] = e["op"].strip(" ").lower()
        for c in ("holder_name", "city", "plan"):
            if e[c] is not None:
                e[c] = e[c].strip(" ")
        if e["plan"] is not None:
            e["plan"] = e["plan"].lower()
        edits.append(e)
    edits.sort(key=lambda e: (e["edit_ts"], e["edit_id"]))
    return accounts, edits


def replay(accounts, edits):
    state = {k: dict(v) for k, v in accounts.items()}
    for e in edits:
        acc = e["account_id"]
        if e["op"] == "insert" and acc not in state:
            state[acc] = {"msisdn": None, "holder_name": e["holder_name"], "city": e["city"],
                          "plan": e["plan"],
                          "balance": e["balance"] if e["balance"] is not None else Decimal("0.00"),
                          "version": 1, "updated_at": e["edit_ts"]}
        elif e["op"] == "update" and acc in state:
            for f in FIELDS:
                if e[f] is not None:
                    state[acc][f] = e[f]
            state[acc]["version"] += 1
            state[acc]["updated_at"] = e["edit_ts"]
        elif e["op"] == "delete" and acc in state:
            del state[acc]
    return state


def as_rows(state):
    return {k: tuple(v[c] for c in ["msisdn", *FIELDS, "version"]) + (pd.Timestamp(v["updated_at"]),)
            for k, v in state.items()}


def spark_rows(df):
    return {r.account_id: (r.msisdn, r.holder_name, r.city, r.plan, r.balance, r.version,
                           pd.Timestamp(r.updated_at)) for r in df.collect()}


def test_outputs_are_found_by_name(spark, sf0001, scratch_dir):
    first = jobs.edge_table_build(spark, sf0001, f"{scratch_dir}/edges").count()
    jobs.apply_changes(spark, sf0001, f"{scratch_dir}/accounts")
    jobs.apply_changes(spark, sf0001, f"{scratch_dir}/accounts")
    profile = graph.rolling_network_profile(spark, sf0001, out=f"{scratch_dir}/rolling")
    assert versioned.read_current(spark, f"{scratch_dir}/edges").count() == first
    assert "edit_id" in versioned.read_current(spark, f"{scratch_dir}/accounts/change_log").columns
    assert versioned.read_current(spark, f"{scratch_dir}/rolling/last_day=2026-09-30/profile").count() == profile.count()


def test_altering_a_table_keeps_its_backup(spark, sf0001, scratch_dir):
    jobs.alter_table(spark, sf0001, scratch_dir)
    backup, current = (spark.read.parquet(p) for p in versioned.versions(spark, scratch_dir))
    before = read_table(spark, sf0001, "accounts")
    assert backup.columns == before.columns != current.columns
    assert sorted(map(repr, backup.collect())) == sorted(map(repr, before.collect()))
