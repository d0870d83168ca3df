"""Values survive a trip through CSV unchanged."""

from __future__ import annotations

import datetime as dt

from switchboard.sources import EXACT_CSV, read_path
from switchboard.sources.tables import CDR


def test_csv_gives_every_value_back(spark, scratch_dir):
    # Made-up texts that CSV readers like to change.
    texts = [None, "", " ", " a ", "\t", 'say "hi"', '"', '""', "a,b", "back\\slash", "\\", '\\"', "two\nlines", "cr\rlf\r\n", "\\N", "null", "é漢", "#x"]
    moment = dt.datetime(2026, 9, 18, 1, 2, 3, 45)
    rows = [(i if i else None, t, t, texts[-i - 1], *[t] * 10, moment if i else None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, CDR).write.options(**EXACT_CSV).csv(f"{scratch_dir}/csv")
    back = read_path(spark, f"{scratch_dir}/csv", "cdr", "csv", **EXACT_CSV)
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))
