"""Decoding store answers, CSV files and label logs, with small inputs built
here, plus round trips of the file exports on the test tables."""

from __future__ import annotations

import csv
import glob
import io
import json
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from surgeguard import schemas
from surgeguard.operators import select as sel
from surgeguard.plans import export
from surgeguard.sinks import files
from surgeguard.sources import label_log
from surgeguard.sources.tables import MissingSourceError, read_table

T = datetime(2015, 8, 1, 0, 30, tzinfo=timezone.utc)

# Store answers made up for the test.
DOC = '[{"name": "network", "columns": ["time", "sequence_number", "network_in_bytes", "network_out_bytes"], "points": [[1438387205000, 2, 41000, 98000], [1438387200000, 1, 16000, null]]}]'
REORDERED = '[{"name": "network", "columns": ["network_out_bytes", "time", "network_in_bytes", "sequence_number"], "points": [[98000, 1438387205000, 41000, 2], [null, 1438387200000, 16000, 1]]}]'
PRETTY = json.dumps(json.loads(DOC), indent=2)
TWO = '[{"name": "network", "columns": ["time", "hostname"], "points": [[1, "a"]]}, {"name": "stats", "columns": ["time", "cpu_usage", "memory_usage"], "points": [[2, "0.5", 41000.5], [3, 1.25, "n/a"]]}]'


def _responses(spark, bodies):
    rows = [(i, 7, "db", "q", T.replace(tzinfo=None), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.SERIES_RESPONSES)


def test_csv_quoting_and_nulls(spark):
    # Cells made up for the test: a comma, a quote, a line break, an empty
    # first cell and a null.
    rows = [(1, "a,b", 'say "hi"', "x\ny"), (2, "", None, "plain")]
    df = spark.createDataFrame(rows, "id long, c1 string, c2 string, c3 string")
    d = tempfile.mkdtemp(dir="/tmp")
    path = files.write_single_csv(df, d, "quoting", T)
    assert os.path.basename(path) == "201508010030-quoting.csv"
    with open(path, newline="") as f:
        text = f.read()
    assert text.splitlines()[0] == "id,c1,c2,c3"
    parsed = list(csv.reader(io.StringIO(text)))
    assert parsed[1:] == [["1", "a,b", 'say "hi"', "x\ny"], ["2", "", "", "plain"]]
    assert '"say ""hi"""' in text


def test_csv_export_requires_parameters(spark):
    df = spark.range(3)
    with pytest.raises(ValueError):
        files.write_single_csv(df, None, "x", T)
    with pytest.raises(ValueError):
        files.write_single_csv(df, "/tmp", "x", None)


@pytest.mark.parametrize("wrong", [{"directory": ""}, {"name": None}, {"run_time": None}, {"series": "cpu"}, {"columns": ["cpu"]}, {"columns": []}, {"conditions": {"cpu": 1}}, {"newest": 0}])
def test_selection_export_fails_on_missing_and_unknown_names(spark, wrong):
    d = tempfile.mkdtemp(dir="/tmp")
    asked = {"series": "network", "columns": ["hostname"], "conditions": {}, "directory": d, "name": "x", "run_time": T} | wrong
    with pytest.raises((ValueError, MissingSourceError)):
        export.selection_export(spark, data_dir("sf0.001"), **asked)
    assert not os.listdir(d)
    with pytest.raises(TypeError):
        export.csv_export(spark, data_dir("sf0.001"), hostname="node-00001", name="x", run_time=T)


def test_selection_export_takes_the_newest_rows(spark):
    d = tempfile.mkdtemp(dir="/tmp")
    got = export.selection_export(spark, data_dir("odd"), series="stats", columns=["cpu_usage", "ts"], conditions={"run_id": 1}, directory=d, name="x", run_time=T, newest=7)
    assert got.columns == ["ts", "sequence_number", "cpu_usage"]
    rows = read_table(spark, data_dir("odd"), "container_stats").where("run_id = 1").orderBy(F.desc("ts"), F.desc("sequence_number")).limit(7)
    assert sorted(int(r["sequence_number"]) for r in got.collect()) == sorted(r["sequence_number"] for r in rows.collect())


def test_missing_source_fails(spark):
    with pytest.raises(MissingSourceError):
        read_table(spark, "/tmp/no-such-folder", "net_samples")
    with pytest.raises(MissingSourceError):
        export.series_scan(spark, data_dir("sf0.001"), "cpu")


def test_csv_export_round_trip(spark):
    d = tempfile.mkdtemp(dir="/tmp")
    got = export.csv_export(spark, data_dir("odd"), hostname="node-00001", name="network-node-00001", directory=d, run_time=T)
    assert glob.glob(f"{d}/*.csv") == [f"{d}/201508010030-network-node-00001.csv"]
    want = sel.filter_tags(read_table(spark, data_dir("odd"), "net_samples"), hostname="node-00001")
    assert got.count() == want.count()
    first = got.where(F.col("ts").isNotNull()).first()
    assert first["ts"].endswith("Z") and "T" in first["ts"]


@pytest.mark.parametrize("write", [export.csv_export, export.dns_stats_export])
def test_many_tasks_write_and_read_one_csv_file(spark, monkeypatch, tmp_path, write):
    asked = {"hostname": "node-00001", "name": "x", "run_time": T}
    monkeypatch.setattr(files, "PIECE_BYTES", 40_000)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000b")
    try:
        got = write(spark, data_dir("sf0.01"), directory=str(tmp_path / "plain"), **asked)
        assert got.rdd.getNumPartitions() > 1
        rows = sorted(map(str, got.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    monkeypatch.setattr(files, "_plain_path", lambda *_: None)
    assert rows == sorted(map(str, write(spark, data_dir("sf0.01"), directory=str(tmp_path / "store"), **asked).collect()))
    plain, store = (sorted(next(iter(_tree(tmp_path / d).values())).split(b"\n")) for d in ("plain", "store"))
    assert plain == store and len(plain) == len(rows) + 2


def test_cells_with_line_breaks_are_read_back_whole(spark, tmp_path):
    # Cells made up for the test.
    rows = [("1", 'a "b"\nc', "x"), ("2", "d\re", None), ("3", 'f"', "y,z")]
    for n in (1, 2, 3):
        df = spark.createDataFrame(rows[-n:], "id string, c1 string, c2 string")
        path = files.write_single_csv(df, str(tmp_path), f"breaks{n}", T)
        assert sorted(map(tuple, files.read_csv_text(spark, path, df.columns).collect())) == rows[-n:]


@pytest.mark.parametrize("piece", [64, 1000])
def test_many_tasks_read_cells_with_line_breaks(spark, monkeypatch, tmp_path, piece):
    # Cells made up for the test.
    cells = ["plain", "a\nb", 'say ""\n\n"x"', "\r\n", '"', "é,\n", None, "\n" + "long " * 30, " c\rd ", "0", "\\", '\\"\n']
    rows = [(str(k), cells[k % 12], cells[k * 5 % 12]) for k in range(36)]
    df = spark.createDataFrame(rows, "id string, `c 1` string, c2 string").coalesce(2)
    path = files.write_single_csv(df, str(tmp_path), "breaks", T)
    monkeypatch.setattr(files, "PIECE_BYTES", piece)
    got = files.read_csv_text(spark, path, df.columns)
    assert got.rdd.getNumPartitions() == -(-os.path.getsize(path) // piece) > 1
    monkeypatch.setattr(files, "_plain_path", lambda *_: None)
    by_one_task = files.read_csv_text(spark, path, df.columns)
    assert got.columns == by_one_task.columns == df.columns
    for back in (got, by_one_task):
        assert sorted(map(str, map(tuple, back.collect()))) == sorted(map(str, rows))


def test_dns_stats_export_selects_by_regex(spark):
    d = tempfile.mkdtemp(dir="/tmp")
    got = export.dns_stats_export(spark, data_dir("odd"), hostname="node-00001", name="dns", directory=d, run_time=T)
    names = {r[0] for r in got.select("container_name").distinct().collect()}
    assert names and all("dns-s" in n for n in names)
    assert not any(n.startswith("dnsperf") or n.startswith("dns-results") or n.startswith("DNS") for n in names)


def test_regex_is_not_a_glob(spark):
    names = ["dns-sl4", "dns-sl4.1", "old-dns-s4", "dnsperf-sl4", "dns-results-sl4", "DNS-SL4", "collector", None]
    df = spark.createDataFrame([(n,) for n in names], "container_name string")
    kept = sorted(r[0] for r in sel.filter_regex(df, "container_name", sel.DNS_CONTAINER_PATTERN).collect())
    assert kept == ["dns-sl4", "dns-sl4.1", "old-dns-s4"]


def test_run_export_writes_one_file_per_result(spark):
    d = tempfile.mkdtemp(dir="/tmp")
    rows = export.run_export(spark, data_dir("sf0.001"), directory=d).collect()
    assert rows
    for r in rows:
        path = f"{d}/{r['run_id']}/{r['result_name']}.csv"
        with open(path) as f:
            lines = list(csv.reader(f))
        assert len(lines) - 1 == r["n_rows"]


def test_response_export_files(spark):
    d = tempfile.mkdtemp(dir="/tmp")
    rep = {r["response_id"]: r for r in export.response_export(spark, data_dir("sf0.01"), directory=d).collect()}
    ok = [r for r in rep.values() if r["status"] == "ok"]
    files_written = glob.glob(f"{d}/*.csv")
    assert len(files_written) == sum(r["n_series"] for r in ok)
    for r in rep.values():
        if r["status"] != "ok":
            assert (r["n_series"], r["n_points"], r["header"]) == (0, 0, None)
    for path in files_written:
        with open(path, newline="") as f:
            body = list(csv.reader(f))
        rid = int(os.path.basename(path).split("-")[1])
        if os.path.basename(path).endswith("-0.csv"):
            assert ",".join(body[0]) == rep[rid]["header"]


def _tree(folder) -> dict[str, bytes]:
    return {os.path.relpath(p, folder): open(p, "rb").read() for p in glob.glob(f"{folder}/**/*.csv", recursive=True)}


def test_answers_files_are_named_without_the_driver(spark, monkeypatch, tmp_path):
    def no_moves(*_):
        raise AssertionError("the driver moves files one by one")

    monkeypatch.setattr(files._FS, "move", no_moves)
    report = export.response_export(spark, data_dir("sf0.001"), directory=str(tmp_path))
    assert len(os.listdir(tmp_path)) == report.agg(F.sum("n_series")).first()[0] > 0


def test_run_files_are_named_without_the_driver(spark, monkeypatch, tmp_path):
    def no_moves(*_):
        raise AssertionError("the driver moves files one by one")

    with monkeypatch.context() as m:
        m.setattr(files._FS, "move", no_moves)
        export.run_export(spark, data_dir("sf0.001"), directory=str(tmp_path / "plain"))
    written = _tree(tmp_path / "plain")
    assert {t.split(b"\n")[0].decode() for t in written.values()} == {",".join(c) for c in (sel.SAMPLE_COLUMNS, sel.STATS_COLUMNS)}
    # Spark's own CSV writer gives the same lines where tasks cannot open the folder.
    monkeypatch.setattr(files, "_plain_path", lambda *_: None)
    export.run_export(spark, data_dir("sf0.001"), directory=str(tmp_path / "store"))
    by_lines = [{k: sorted(t.split(b"\n")) for k, t in w.items()} for w in (written, _tree(tmp_path / "store"))]
    assert by_lines[0] == by_lines[1]


def test_text_files_are_the_same_in_stores_that_tasks_cannot_open(spark, monkeypatch, tmp_path):
    def write(folder, more):
        rows = [(f"{k % 3}/a b%{k % 3}.csv", k, f"é,{k}{more}") for k in range(30)]
        df = spark.createDataFrame(rows, "f string, k int, t string")
        files.write_text_files(df, str(folder), F.col("f"), F.col("t"), ["k"])

    write(tmp_path / "plain", "new")
    with monkeypatch.context() as m:
        m.setattr(files, "_plain_path", lambda *_: None)
        write(tmp_path / "store", "new")
        write(tmp_path / "again", "old")
    want = {f"{g}/a b%{g}.csv": "".join(f"é,{k}new\n" for k in range(g, 30, 3)).encode() for g in range(3)}
    assert _tree(tmp_path / "plain") == _tree(tmp_path / "store") == want
    # Files that Hadoop wrote with checksums are replaced and stay readable.
    write(tmp_path / "again", "new")
    assert _tree(tmp_path / "again") == want
    assert {r[0] for r in spark.read.text(f"{tmp_path}/again/*/*.csv").collect()} == {f"é,{k}new" for k in range(30)}


def test_label_log_parse_quarantines_bad_lines(spark):
    # Label-log lines made up for the test, dirty on purpose.
    lines = ["100,30,0\r", " 160 , 130 , 1 ", "", "200,230,1,0", "200,230", "x,1,0", "300,5,2", "400,0,0,1"]
    df = spark.createDataFrame([(1, "f", i + 1, t) for i, t in enumerate(lines)], schemas.LABEL_LINES)
    good, bad = label_log.parse(df)
    g = sorted((r["line_no"], r["epoch_s"], r["users"], r["ddos_a"], r["ddos_b"]) for r in good.collect())
    assert g == [(1, 100, 30, 0, None), (2, 160, 130, 1, None), (4, 200, 230, 1, 0), (8, 400, 0, 0, 1)]
    assert sorted(r["line_no"] for r in bad.collect()) == [5, 6, 7]


def test_label_log_write_appends(spark):
    d = tempfile.mkdtemp(dir="/tmp")
    first = export.label_log_write(spark, data_dir("sf0.001"), directory=d)
    again = export.label_log_write(spark, data_dir("sf0.001"), directory=d)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    for path in glob.glob(f"{d}/*/*-logfile.csv"):
        with open(path) as f:
            text = f.read()
        assert text.endswith("\n") and '"' not in text and " " not in text


def test_label_log_round_trip_equals_the_written_truth(spark):
    from surgeguard.plans import labels

    d = tempfile.mkdtemp(dir="/tmp")
    back = export.label_log_io(spark, data_dir("sf0.01"), directory=d)
    written = labels.label_log_lines(spark, data_dir("sf0.01"))
    assert back.count() == written.count()
    lines = {(r["run_id"], r["line_no"]): r["line"] for r in written.collect()}
    for r in back.collect():
        parts = lines[(r["run_id"], r["line_no"])].split(",")
        assert int(parts[0]) == r["epoch_s"] and int(parts[1]) == r["users"] and int(parts[2]) == r["ddos_a"]


def test_label_logs_of_runs_that_start_together_stay_apart(spark):
    from surgeguard.plans import labels

    source, d = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    runs = read_table(spark, data_dir("sf0.001"), "runs")
    runs.withColumn("started_at", F.lit(T).cast(runs.schema["started_at"].dataType)).write.parquet(f"{source}/runs.parquet")
    read_table(spark, data_dir("sf0.001"), "task_log").write.parquet(f"{source}/task_log.parquet")
    want = sorted(map(tuple, labels.label_log_lines(spark, source).collect()))
    assert len({w[0] for w in want}) > 1 and len({w[1] for w in want}) == 1
    for _ in range(2):
        assert sorted(map(tuple, export.label_log_write(spark, source, directory=d).collect())) == want


def test_commands_are_appended_once_also_after_a_failed_first_write(spark):
    from surgeguard.plans import detect

    path = tempfile.mkdtemp(dir="/tmp")  # as a failed write leaves it: there, but empty
    first = sorted(map(str, detect.action_sink(spark, data_dir("sf0.001"), path).collect()))
    again = sorted(map(str, detect.action_sink(spark, data_dir("sf0.001"), path).collect()))
    assert first and first == again


def test_bad_label_lines_and_training_rows_are_written(spark):
    from surgeguard.plans import labels

    d = tempfile.mkdtemp(dir="/tmp")
    rows = labels.training_set(spark, data_dir("odd"), f"{d}/training", f"{d}/quarantine")
    assert spark.read.parquet(f"{d}/training").count() == rows.count()
    _, bad = label_log.parse(read_table(spark, data_dir("odd"), "label_lines"))
    assert spark.read.parquet(f"{d}/quarantine").count() == bad.count()
