"""The command-line catalog names every query once, each a callable of (spark, data_dir)."""

from __future__ import annotations

import inspect

from stockledger.plans.catalog import QUERIES
from stockledger.plans.sql import reference_sql


def test_every_query_with_sql_is_in_the_catalog():
    assert set(reference_sql()) <= set(QUERIES)


def test_catalog_entries_take_spark_and_data_dir():
    for name, fn in QUERIES.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "data_dir"], name


def test_command_line_lists_and_writes(spark, data_dirs, capsys):
    import tempfile

    from stockledger.__main__ import main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "target_attainment" in listed and len(listed) == len(QUERIES)
    out = tempfile.mkdtemp(prefix="run-cli-", dir="/tmp") + "/attainment"
    assert main(["target_attainment", data_dirs["sf0.001"], "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
