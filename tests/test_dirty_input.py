"""Parsers and writers on dirty input.  All rows here are made up for the tests."""

from __future__ import annotations

import pytest

from surgeguard import session
from surgeguard.sinks import files
from surgeguard.sources import label_log, tables

BODY = '[{"name":"network","columns":["time","sequence_number"],"points":[[%s,1]]}]'


def _answers(spark, bodies):
    return spark.createDataFrame([(i, 1, b) for i, b in enumerate(bodies)], "response_id long, run_id long, body string").selectExpr("*", "timestamp'2026-03-02' as fetched_at")


def test_label_lines_with_tabs_and_wild_epochs(spark):
    lines = spark.createDataFrame([(1, 1, "\t10,\t30 ,0\r"), (1, 2, "99999999999999999,1,0")], "run_id long, line_no int, line string")
    good, bad = label_log.parse(lines)
    assert [(r["epoch_s"], r["users"]) for r in good.collect()] == [(10, 30)]
    assert [r["line_no"] for r in bad.collect()] == [2]


def test_padded_cells_survive_an_export(spark, tmp_path):
    from datetime import datetime, timezone

    path = files.write_single_csv(spark.createDataFrame([(" a ", 1)], "x string, y int"), str(tmp_path), "padded", datetime(2026, 3, 2, tzinfo=timezone.utc))
    assert open(path.removeprefix("file:")).read() == "x,y\n a ,1\n"


def test_tables_are_found_by_any_path(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "t.parquet"))
    assert tables.exists(spark, f"file://{tmp_path}/t.parquet") and tables.exists(spark, f"{tmp_path}/t.parquet")
    assert not tables.exists(spark, f"file://{tmp_path}/none.parquet")


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError):
        session.shared_dir(Session())
