"""Export and ingest jobs: store queries, CSV exports, decoded store answers
and clean landing tables.

Jobs that write files take an output folder; when none is given they write
under the session's export folder (:func:`export_dir`).  They return the
written data read back, so a caller sees exactly what landed.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeguard import schemas
from surgeguard.functions import flags as fl
from surgeguard.functions.timefmt import file_stamp
from surgeguard.operators import controller as ctl
from surgeguard.operators import decisions as dec
from surgeguard.operators import select as sel
from surgeguard.operators import windows as win
from surgeguard.policy import DEFAULT_POLICY, Policy
from surgeguard.session import shared_dir
from surgeguard.sinks import files
from surgeguard.sources import responses as rsp
from surgeguard.sources.tables import read_table, series_scan as _series_scan

EXPORT_DIR_CONF = "surgeguard.export.dir"
PRIMARY_HOST = "node-00001"


def export_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for one export: under ``surgeguard.export.dir`` when the
    session sets it, otherwise under the shared checkpoint folder.  Callers
    that keep a folder across runs (to append or replace) pass it explicitly.
    """
    configured = spark.conf.get(EXPORT_DIR_CONF, None)
    base = configured.rstrip("/") if configured else f"{shared_dir(spark)}/exports"
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def _now() -> datetime:
    return datetime.now(timezone.utc)


# --- store queries ------------------------------------------------------------


def series_scan(spark: SparkSession, data_dir: str, series: str = "network") -> DataFrame:
    """All rows and columns of a named series as landed."""
    return _series_scan(spark, data_dir, series)


def project_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags, time, sequence number and counters of every network sample."""
    return sel.project_counters(read_table(spark, data_dir, "net_samples"))


def filter_tags(spark: SparkSession, data_dir: str, hostname: str = PRIMARY_HOST, interface_name: str = sel.SERVING_INTERFACE) -> DataFrame:
    """Network samples whose host and interface equal the given texts."""
    return sel.filter_tags(read_table(spark, data_dir, "net_samples"), hostname=hostname, interface_name=interface_name)


def filter_regex(spark: SparkSession, data_dir: str, hostname: str = PRIMARY_HOST, pattern: str = sel.DNS_CONTAINER_PATTERN) -> DataFrame:
    """One host's container stats whose name matches ``pattern`` anywhere."""
    stats = sel.filter_tags(read_table(spark, data_dir, "container_stats"), hostname=hostname)
    return sel.filter_regex(stats, "container_name", pattern)


def threshold_flags(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """High, low and idle flags of every distinct sample."""
    net = read_table(spark, data_dir, "net_samples").distinct()
    i = F.col("network_in_bytes")
    return net.select(
        "run_id",
        "hostname",
        "interface_name",
        "ts",
        "sequence_number",
        "network_in_bytes",
        fl.is_high(i, policy.high_in).alias("is_high"),
        fl.is_low(i, policy.low_in).alias("is_low"),
        fl.is_idle(i, policy.baseline).alias("is_idle"),
    )


def inout_ratio(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """in/out ratio and the skew flag of every distinct sample."""
    net = read_table(spark, data_dir, "net_samples").distinct()
    i, o = F.col("network_in_bytes"), F.col("network_out_bytes")
    return net.select(
        "run_id",
        "hostname",
        "interface_name",
        "ts",
        "sequence_number",
        fl.inout_ratio(i, o).alias("ratio"),
        fl.is_skewed(i, o, policy.ratio_inout).alias("is_skewed"),
    )


def latest_n(spark: SparkSession, data_dir: str, n: int = DEFAULT_POLICY.window) -> DataFrame:
    """The newest ``n`` serving samples of every run and host, as one detector
    poll reads them."""
    s = sel.serving_samples(read_table(spark, data_dir, "net_samples"))
    top = sel.latest_distinct_n(s, n, ["run_id", "hostname"], ["ts", "sequence_number"])
    return top.select("run_id", "hostname", F.col("rank").cast("int"), "ts", "sequence_number", "network_in_bytes", "network_out_bytes")


def latest_n_global(spark: SparkSession, data_dir: str, hostname: str = PRIMARY_HOST, n: int = 10000) -> DataFrame:
    """The newest ``n`` serving samples of one host across all runs."""
    s = sel.filter_tags(read_table(spark, data_dir, "net_samples"), hostname=hostname, interface_name=sel.SERVING_INTERFACE).distinct()
    top = sel.latest_n_global(s, n, ["ts", "sequence_number"])
    return top.select(F.col("rank").cast("int"), "run_id", "ts", "sequence_number", "network_in_bytes", "network_out_bytes")


def container_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each container of each run and host was first and last seen."""
    stats = read_table(spark, data_dir, "container_stats").distinct()
    return stats.groupBy("run_id", "hostname", "container_name").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_samples")
    )


# --- CSV exports ----------------------------------------------------------------


def _as_text(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    return files.read_csv_text(spark, path, df.columns)


def csv_export(spark: SparkSession, data_dir: str, *, hostname: str, directory: str, name: str, run_time: datetime) -> DataFrame:
    """Export one host's network series as ``<directory>/<run_time>-<name>.csv``
    with a header; the file's lines are returned as text."""
    rows = sel.filter_tags(read_table(spark, data_dir, "net_samples"), hostname=hostname)
    return _as_text(rows, spark, files.write_single_csv(rows, directory, name, run_time))


def primary_host_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The primary server's network series as CSV, in a new export folder."""
    return csv_export(spark, data_dir, hostname=PRIMARY_HOST, directory=export_dir(spark, "csv"), name=f"network-{PRIMARY_HOST}", run_time=_now())


def dns_stats_export(spark: SparkSession, data_dir: str, *, hostname: str, directory: str, name: str, run_time: datetime) -> DataFrame:
    """Export one host's DNS-server container stats as ``<directory>/<run_time>-<name>.csv``."""
    rows = sel.dns_containers(read_table(spark, data_dir, "container_stats"), hostname)
    return _as_text(rows, spark, files.write_single_csv(rows, directory, name, run_time))


def primary_dns_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The primary server's DNS-container stats as CSV, in a new export folder."""
    return dns_stats_export(spark, data_dir, hostname=PRIMARY_HOST, directory=export_dir(spark, "csv"), name=f"dns-{PRIMARY_HOST}", run_time=_now())


def selection_export(
    spark: SparkSession,
    data_dir: str,
    *,
    series: str,
    columns: list[str],
    conditions: dict[str, object],
    directory: str,
    name: str,
    run_time: datetime,
    newest: int | None = None,
) -> DataFrame:
    """Export a selection of a stored series as ``<directory>/<run_time>-<name>.csv``.

    The file has the time, the sequence number and the asked ``columns`` of the
    rows that equal every value of ``conditions``; with ``newest``, only of that
    many latest ones.  Unknown names fail before anything is written.  The
    file's lines are returned as text.
    """
    rows = _series_scan(spark, data_dir, series)
    unknown = [c for c in [*columns, *conditions] if c not in rows.columns]
    if unknown or not columns:
        raise ValueError(f"series {series!r} has no column {', '.join(unknown)}" if unknown else "no columns asked for")
    if newest is not None and newest < 1:
        raise ValueError("newest must be at least 1")
    for column, value in conditions.items():
        rows = rows.where(F.col(column) == F.lit(value))
    if newest is not None:
        rows = rows.orderBy(F.desc("ts"), F.desc("sequence_number")).limit(newest)
    rows = rows.select(*dict.fromkeys(["ts", "sequence_number", *columns]))
    return _as_text(rows, spark, files.write_single_csv(rows, directory, name, run_time))


def serving_counters_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic counters of the primary server's serving interface as CSV, in a new export folder."""
    return selection_export(
        spark,
        data_dir,
        series="network",
        columns=["network_in_bytes", "network_out_bytes"],
        conditions={"interface_name": sel.SERVING_INTERFACE, "hostname": PRIMARY_HOST},
        directory=export_dir(spark, "csv"),
        name=f"counters-{PRIMARY_HOST}",
        run_time=_now(),
    )


def run_export(spark: SparkSession, data_dir: str, directory: str | None = None) -> DataFrame:
    """After each run, every host's network series and DNS-container stats as
    ``<directory>/<run_id>/<T>-network-<host>.csv`` and ``<T>-dns-<host>.csv``,
    ``T`` being the run start.  One pass per table covers all runs and hosts.
    Returns one row per file with its number of data lines."""
    directory = (directory or export_dir(spark, "runs")).rstrip("/")
    runs = read_table(spark, data_dir, "runs").select("run_id", file_stamp(F.col("started_at")).alias("_stamp"))
    net = read_table(spark, data_dir, "net_samples").join(runs, "run_id")
    net = net.withColumn("_result", F.concat_ws("-", "_stamp", F.lit("network"), "hostname"))
    stats = sel.dns_containers(read_table(spark, data_dir, "container_stats")).join(runs, "run_id")
    stats = stats.withColumn("_result", F.concat_ws("-", "_stamp", F.lit("dns"), "hostname"))

    file = F.concat(F.col("run_id").cast("string"), F.lit("/"), "_result", F.lit(".csv"))
    counts = []
    for df, cols in ((net, sel.SAMPLE_COLUMNS), (stats, sel.STATS_COLUMNS)):
        files.write_csv_files(df, directory, file, cols)
        counts.append(df.groupBy("run_id", F.col("_result").alias("result_name")).agg(F.count(F.lit(1)).alias("n_rows")))
    return counts[0].unionByName(counts[1])


# --- store answers -----------------------------------------------------------------


def series_json_decode(spark: SparkSession, data_dir: str, undecodable: str | None = None) -> DataFrame:
    """One row per point of every series of every decodable store answer.

    The ids of answers that cannot be decoded are written as a table to
    ``undecodable``, by default a new folder of the session's export folder.
    """
    points, invalid = rsp.decode(read_table(spark, data_dir, "series_responses"))
    files.write_table(invalid, undecodable or export_dir(spark, "undecodable"))
    return points.select("response_id", "series_index", "series_name", "point_index", "cells", "time", "sequence_number")


def undecodable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of store answers whose body is not an array of series."""
    _, invalid = rsp.decode(read_table(spark, data_dir, "series_responses"))
    return invalid


def response_network_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network series of the store answers typed as sample rows."""
    points, _ = rsp.decode(read_table(spark, data_dir, "series_responses"))
    return rsp.network_rows(points)


def response_stats_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Container-stats series of the store answers typed as stats rows."""
    points, _ = rsp.decode(read_table(spark, data_dir, "series_responses"))
    return rsp.stats_rows(points)


def _csv_cell(c):
    """Standard CSV quoting of one text cell; null is an empty cell."""
    needs = c.rlike('[",\r\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(c), F.lit(""))


def response_export(spark: SparkSession, data_dir: str, directory: str | None = None) -> DataFrame:
    """Write every series of every usable answer as
    ``<fetched_at yyyyMMddHHmm>-<response_id>-<series_index>.csv`` and report
    each answer's status, series and point counts and first header."""
    directory = (directory or export_dir(spark, "responses")).rstrip("/")
    resp = rsp.with_status(read_table(spark, data_dir, "series_responses"))
    ok = F.col("status") == rsp.OK
    report = resp.select(
        "response_id",
        "status",
        F.when(ok, F.size("_series")).otherwise(0).cast("int").alias("n_series"),
        F.when(ok, F.aggregate("_series", F.lit(0).cast("long"), lambda acc, s: acc + F.coalesce(F.size(s["points"]), F.lit(0)))).otherwise(0).cast("long").alias("n_points"),
        F.when(ok, F.concat_ws(",", F.col("_series")[0]["columns"])).alias("header"),
    )
    series = resp.where(ok).select(
        "response_id",
        F.concat_ws("-", file_stamp(F.col("fetched_at")), F.col("response_id").cast("string")).alias("_prefix"),
        F.posexplode("_series").alias("series_index", "_s"),
    )
    series = series.withColumn("_file", F.concat_ws("-", "_prefix", F.col("series_index").cast("string")))
    header = series.select("_file", F.lit(-1).alias("_line_no"), F.concat_ws(",", F.transform(F.coalesce("_s.columns", F.array()), _csv_cell)).alias("_text"))
    lines = series.select("_file", "_s.columns", "_s.points").select("_file", "columns", F.posexplode("points").alias("_line_no", "_p"))
    width = F.greatest(F.size("columns"), F.lit(0))
    cells = F.transform(F.sequence(F.lit(0), width - 1), lambda i: _csv_cell(F.get(F.col("_p"), i)))
    lines = lines.select("_file", "_line_no", F.when(width > 0, F.concat_ws(",", cells)).otherwise(F.lit("")).alias("_text"))
    text = header.unionByName(lines)
    files.write_text_files(text, directory, F.concat("_file", F.lit(".csv")), F.col("_text"), ["_line_no"])
    return report


RESPONSE_QUERY = r"^select network_in_bytes,network_out_bytes from network where interface_name='eth1' AND hostname='([^']*)' limit 5$"


def response_decisions(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The controller as the polling detector ran it: one decision per fetched
    five-point answer, in fetch order per run and host."""
    resp = read_table(spark, data_dir, "series_responses")
    resp = resp.where(F.col("query").rlike(RESPONSE_QUERY)).withColumn("hostname", F.regexp_extract("query", RESPONSE_QUERY, 1))
    points, _ = rsp.decode(resp.drop("hostname"))
    first = points.where(F.col("series_index") == 0)
    c = F.col("cells")
    i, o = rsp.integer_cell(c, "network_in_bytes"), rsp.integer_cell(c, "network_out_bytes")
    counts = first.groupBy("response_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_samples"),
        F.count_if(fl.is_high(i, policy.high_in)).cast("int").alias("n_high"),
        F.count_if(fl.is_low(i, policy.low_in)).cast("int").alias("n_low"),
        F.count_if(fl.is_idle(i, policy.baseline)).cast("int").alias("n_idle"),
        F.count_if(fl.is_skewed(i, o, policy.ratio_inout)).cast("int").alias("n_skewed"),
    )
    w = resp.select("response_id", "run_id", "hostname", "fetched_at").join(counts, "response_id")
    keys, order = ["run_id", "hostname"], ["fetched_at", "response_id"]
    cs = dec.choose_chunking(w, keys)
    chunk = None
    if cs is not None:
        w, chunk = win.co_partition(win.add_chunk(w, "fetched_at", cs), keys), win.CHUNK
    tol = policy.tolerance
    high, low, idle, skew = (F.col(x) > tol for x in ("n_high", "n_low", "n_idle", "n_skewed"))
    out = ctl.run_controller(w, keys, order, high=high, low=low, idle=idle, flood=high & skew, chunk=chunk)
    return out.select("response_id", "run_id", "hostname", "fetched_at", "n_samples", "n_high", "n_low", "n_idle", "n_skewed", "action", "scaled_out")


# --- landing ----------------------------------------------------------------------


def clean_net_samples(net: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct samples with an interface, and the rows set aside for lacking
    one (with ``reason``)."""
    clean = net.where(F.col("interface_name").isNotNull()).distinct()
    quarantine = net.where(F.col("interface_name").isNull()).withColumn("reason", F.lit("no interface"))
    return clean, quarantine


def net_samples_ingest(spark: SparkSession, data_dir: str, directory: str | None = None) -> DataFrame:
    """Land network samples: declared schema, repeats removed, rows without an
    interface quarantined.  Returns the clean table as written."""
    directory = (directory or export_dir(spark, "landed")).rstrip("/")
    clean, quarantine = clean_net_samples(read_table(spark, data_dir, "net_samples"))
    clean.write.mode("overwrite").parquet(f"{directory}/net_samples")
    quarantine.write.mode("overwrite").parquet(f"{directory}/net_samples_quarantine")
    return spark.read.schema(schemas.NET_SAMPLES).parquet(f"{directory}/net_samples")


def container_stats_ingest(spark: SparkSession, data_dir: str, directory: str | None = None) -> DataFrame:
    """Land container stats: declared schema and exact repeats removed."""
    directory = (directory or export_dir(spark, "landed")).rstrip("/")
    read_table(spark, data_dir, "container_stats").distinct().write.mode("overwrite").parquet(f"{directory}/container_stats")
    return spark.read.schema(schemas.CONTAINER_STATS).parquet(f"{directory}/container_stats")


def label_log_write(spark: SparkSession, data_dir: str, directory: str | None = None) -> DataFrame:
    """Write each scripted run's label log, one headerless CSV per run, as
    ``<directory>/<run_id>/<run start>-logfile.csv``.  Lines already in a run's file stay; new commands
    append lines after them."""
    from surgeguard.plans.labels import label_log_lines

    directory = (directory or export_dir(spark, "labels")).rstrip("/")
    lines = label_log_lines(spark, data_dir)
    fs = files._FS(spark, directory)
    if fs.exists(directory) and _has_logs(fs, directory):
        # Keep the lines already written; only later line numbers are added.
        old = _read_logs(spark, directory)
        lines = old.unionByName(lines.join(old.select("run_id", "line_no"), ["run_id", "line_no"], "left_anti"))
    files.write_text_files(lines, directory, F.concat_ws("/", F.col("run_id").cast("string"), "file_name"), F.col("line"), ["line_no"])
    return _read_logs(spark, directory)


def _has_logs(fs, directory: str) -> bool:
    return len(fs.fs.globStatus(fs.path(f"{directory}/*/*-logfile.csv"))) > 0


def _read_logs(spark: SparkSession, directory: str) -> DataFrame:
    """Existing label logs of a folder as ``(run_id, file_name, line_no, line)``."""
    raw = spark.read.text(f"{directory}/*/*-logfile.csv", wholetext=True)
    place = r"([^/]+)/([^/]+)$"
    raw = raw.select("value", *[F.regexp_extract(F.input_file_name(), place, i).alias(c) for i, c in ((1, "run_id"), (2, "file_name"))])
    lines = raw.select(F.col("run_id").cast("long"), "file_name", F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("_i", "line"))
    return lines.select("run_id", "file_name", (F.col("_i") + 1).cast("int").alias("line_no"), "line")



def label_log_io(spark: SparkSession, data_dir: str, directory: str | None = None) -> DataFrame:
    """Round trip of the label log: write every scripted run's log as the
    scripts do, read the files back and parse them into typed labels, so a
    reader of the files sees exactly the truth that was written."""
    from surgeguard.sources.label_log import parse

    directory = (directory or export_dir(spark, "labels")).rstrip("/")
    good, _ = parse(label_log_write(spark, data_dir, directory))
    return good
