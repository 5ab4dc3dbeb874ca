"""File sinks: named CSV exports, per-group files and idempotent appends.

Spark writes a folder of part files.  Exports that must be one named file per
result are written with one task per result (rows hash-partitioned by the
result; a single file by many tasks) into a staging folder, then each file is
moved to its name.  No data passes through the driver.  Only folders this module creates in the same call
are removed.
"""

from __future__ import annotations

import csv
import io
import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import accumulate, groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgeguard.functions.timefmt import CSV_TIMESTAMP_PATTERN, stamp_of

# Standard CSV: quote with ", double a quote inside a quoted cell, null as an
# empty cell, timestamps in UTC.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampFormat": CSV_TIMESTAMP_PATTERN,
    "timestampNTZFormat": CSV_TIMESTAMP_PATTERN,
    "timeZone": "UTC",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Tasks move their own part files out of the temporary folder.  Nobody reads a
# staging folder before its write has ended, so a half-done commit shows nowhere.
QUICK_COMMIT = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

# A single file is filled in by pieces of this size, whole pages of any file system.
PIECE_BYTES = 64 * 2**20

# Renames are short calls to the file system's server, which answers many at once.
MOVES_AT_ONCE = 64


class _FS:
    """The Hadoop file system of a path, through the session's JVM."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self.path(path).getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def mkdirs(self, p: str) -> None:
        self.fs.mkdirs(self.path(p))

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def move(self, src: str, dst: str) -> None:
        d = self.path(dst)
        if self.fs.exists(d):
            self.fs.delete(d, False)
        self.fs.mkdirs(d.getParent())
        if not self.fs.rename(self.path(src), d):
            raise OSError(f"could not move {src} to {dst}")

    def move_all(self, moves: Iterable[tuple[str, str]]) -> None:
        """Many moves at a time; the first that fails is raised."""
        with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
            for _ in pool.map(lambda m: self.move(*m), moves):
                pass

    def delete_own(self, p: str) -> None:
        """Remove a staging folder created by this module in this call."""
        self.fs.delete(self.path(p), True)

    def size(self, p: str) -> int:
        return self.fs.getFileStatus(self.path(p)).getLen()

    def parts(self, folder: str) -> list[str]:
        """Part files under ``folder``, recursively."""
        out = []
        it = self.fs.listFiles(self.path(folder), True)
        while it.hasNext():
            st = it.next()
            if st.getPath().getName().startswith("part-"):
                out.append(st.getPath().toString())
        return out


def _staging(directory: str) -> str:
    return f"{directory.rstrip('/')}/_staging-{uuid.uuid4().hex}"


def _required(**params) -> None:
    missing = [k for k, v in params.items() if v is None or (isinstance(v, str) and not v)]
    if missing:
        raise ValueError(f"missing required parameter(s): {', '.join(missing)}")


def export_name(run_time: datetime, name: str) -> str:
    """``<yyyyMMddHHmm of run_time in UTC>-<name>``."""
    return f"{stamp_of(run_time)}-{name}"


def write_single_csv(df: DataFrame, directory: str, name: str, run_time: datetime) -> str:
    """Write ``df`` as one CSV file with a header, named
    ``<directory>/<yyyyMMddHHmm>-<name>.csv``; returns its path.

    In a folder that tasks can open, they write parts of the rows and then join
    them, each filling in a piece of the file.  In other stores one task writes it.
    """
    _required(directory=directory, name=name, run_time=run_time)
    spark = df.sparkSession
    target = f"{directory.rstrip('/')}/{export_name(run_time, name)}.csv"
    fs = _FS(spark, directory)
    stage = _staging(directory)
    try:
        folder = _plain_path(fs, stage)
        if folder is None:
            df.repartition(1).write.options(**CSV_OPTIONS).csv(f"{stage}/parts")
            parts = fs.parts(f"{stage}/parts")
            if len(parts) != 1:
                raise OSError(f"expected one part file, found {len(parts)}")
            fs.move(parts[0], target)
        else:
            df.write.options(**CSV_OPTIONS | {"header": "false"}).csv(f"{stage}/parts")
            parts = [(f"{folder}/parts/{p.rsplit('/', 1)[1]}", fs.size(p)) for p in sorted(fs.parts(f"{stage}/parts"))]
            _join_files(spark, _csv_header(df.columns), parts, f"{folder}/whole")
            fs.move(f"{stage}/whole", target)
    finally:
        fs.delete_own(stage)
    return target


def _join_files(spark: SparkSession, header: bytes, parts: Sequence[tuple[str, int]], target: str) -> None:
    """Write ``header`` and then the ``parts``, paths and sizes, to one file.
    Every task fills in its own pieces of it, however large a part is."""
    ends = list(accumulate((size for _, size in parts), initial=len(header)))
    placed = [(path, start, end) for (path, _), start, end in zip(parts, ends, ends[1:])]
    starts = range(0, ends[-1], PIECE_BYTES)

    def fill(piece: tuple[int, int]) -> None:
        with open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as out:
            if piece[0] == 0:
                out.write(header)
            for path, start, end in placed:
                first, last = max(start, piece[0]), min(end, piece[1])
                if first < last:
                    with open(path, "rb") as part:
                        part.seek(first - start)
                        out.seek(first)
                        for at in range(first, last, 2**20):
                            out.write(part.read(min(2**20, last - at)))

    spark.sparkContext.parallelize([(s, s + PIECE_BYTES) for s in starts], len(starts)).foreach(fill)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read exported CSV back with every column as text.

    Many tasks share a file.  If a cell holds a line break, a record's start
    depends on all that precedes it: tasks then find the records piece by piece,
    or one task reads the file in a store that they cannot open.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    broken = spark.read.text(path, lineSep="\n").agg(F.count_if((quotes % 2 == 1) | line.contains("\r"))).first()[0]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    options = {"quote": '"', "escape": '"', "header": "true"}
    if not broken:
        return spark.read.options(**options, lineSep="\n").schema(schema).csv(path)
    directory, name = path.rsplit("/", 1)
    fs = _FS(spark, directory)
    folder = _plain_path(fs, directory)
    if folder is None:
        return spark.read.options(**options, multiLine="true").schema(schema).csv(path)
    cells = F.from_csv("record", schema.toDDL(), {"quote": '"', "escape": '"', "lineSep": "\n", "multiLine": "true"})
    return _csv_records(spark, f"{folder}/{name}", fs.size(path)).select(cells.alias("cells")).select("cells.*")


def _csv_records(spark: SparkSession, path: str, size: int) -> DataFrame:
    """Each ``record`` after the header of a CSV file that tasks can open.

    A line break ends a record if an even number of quotes precedes it.  Tasks
    count the quotes in their pieces of the file; then each reads the records
    that follow the line breaks of its piece.
    """
    piece = PIECE_BYTES
    starts = range(0, size, piece)

    def count(start: int) -> int:
        with open(path, "rb") as file:
            file.seek(start)
            return sum(file.read(min(2**20, start + piece - at)).count(b'"') for at in range(start, start + piece, 2**20))

    before = list(accumulate(spark.sparkContext.parallelize(starts, len(starts)).map(count).collect(), initial=0))

    def records(start: int, quotes: int) -> Iterator[bytes]:
        with open(path, "rb") as file:
            file.seek(start)
            end, own, record = start, False, []
            for line in file:
                record.append(line)
                end += len(line)
                quotes += line.count(b'"')
                if quotes % 2 == 0:
                    if own and record != [b"\n"]:
                        yield b"".join(record).removesuffix(b"\n")
                    if end > start + piece:
                        return
                    own, record = True, []

    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for number in (n for b in batches for n in b.column(0).to_pylist()):
            found = records(number * piece, before[number])
            while some := list(islice(found, 10_000)):
                yield pa.RecordBatch.from_arrays([pa.array(some, pa.binary()).cast(pa.string())], ["record"])

    return spark.range(0, len(starts), 1, len(starts)).mapInArrow(read, "record string")


def write_csv_files(df: DataFrame, directory: str, file: Column, columns: Sequence[str]) -> None:
    """Write ``columns`` of each ``file``'s rows as CSV with a header to that path within
    ``directory``.  Files of the same names are replaced, once all are written."""
    rows = df.select(*columns, file.alias("_file")).repartition("_file").sortWithinPartitions("_file")
    _write_files(rows, F.to_csv(F.struct(*columns), CSV_OPTIONS), directory, columns)


def write_text_files(df: DataFrame, directory: str, file: Column, text: Column, order: Sequence[str]) -> None:
    """Write the lines ``text`` of each ``file``, in ``order``, to that path
    within ``directory``.  Files of the same names are replaced, once all are written."""
    rows = df.withColumn("_file", file).repartition("_file").sortWithinPartitions("_file", *order)
    _write_files(rows, F.coalesce(text, F.lit("")), directory)


def _csv_header(columns: Sequence[str]) -> bytes:
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerow(columns)
    return out.getvalue().encode()


def _write_files(rows: DataFrame, line: Column, directory: str, csv_columns: Sequence[str] = ()) -> None:
    """Write the ``line`` of every row to its ``_file``; a file's rows are
    together in one partition.  With ``csv_columns``, the lines are these
    columns as CSV, and each file has their names as a header.

    In a folder that tasks can open, each task writes its files and then gives
    them their names, so thousands of small files take no calls from the
    driver.  In other stores Spark writes a part file for each, which is renamed.
    """
    spark = rows.sparkSession
    fs = _FS(spark, directory)
    stage = _staging(directory)
    try:
        folder = _plain_path(fs, stage)
        if folder is None:
            parts = rows.select("_file", *(csv_columns or [line.alias("_text")])).write.partitionBy("_file").mode("overwrite")
            parts.options(**CSV_OPTIONS, **QUICK_COMMIT).format("csv" if csv_columns else "text").save(stage)
            fs.move_all((part, f"{directory.rstrip('/')}/{_file_of(part)}") for part in fs.parts(stage))
        else:
            header = _csv_header(csv_columns) if csv_columns else b""
            written = write_table(_staged_files(rows.select("_file", line.cast("binary")), folder, header), f"{stage}/names")
            written.foreachPartition(_giver_of_names(os.path.dirname(folder)))
    finally:
        fs.delete_own(stage)


def _plain_path(fs: _FS, folder: str) -> str | None:
    """A folder, new or not, as a path that tasks can open, or None in a store that
    only Hadoop's file systems reach."""
    fs.mkdirs(folder)
    place = fs.fs.resolvePath(fs.path(folder)).toUri()
    return place.getPath() if place.getScheme() == "file" else None


def _staged_files(lines: DataFrame, folder: str, header: bytes) -> DataFrame:
    """Write each file of ``lines``, pairs of a file and a line, under a passing
    name in ``folder``; one row per file with that name and its own."""

    def write(batches: Iterator) -> Iterator:
        import pyarrow as pa

        own = f"{folder}/{uuid.uuid4().hex}"  # a repeated attempt writes to another folder
        os.makedirs(own)
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        names = []
        for name, group in groupby(rows, itemgetter(0)):
            staged = f"{own}/{len(names)}"
            with open(staged, "wb") as out:
                out.write(header)
                out.writelines(text + b"\n" for _, text in group)
            names.append((staged, name))
        yield pa.RecordBatch.from_arrays([pa.array([n[i] for n in names], pa.string()) for i in (0, 1)], ["staged", "name"])

    return lines.mapInArrow(write, "staged string, name string")


def _giver_of_names(directory: str):
    def move(rows: Iterable) -> None:
        for staged, name in rows:
            if not os.path.exists(staged):
                continue  # moved by an earlier attempt
            target = f"{directory}/{name}"
            os.makedirs(os.path.dirname(target), exist_ok=True)
            # Hadoop may have left a checksum of the replaced file; an empty one is passed over.
            checksum = f"{os.path.dirname(target)}/.{os.path.basename(target)}.crc"
            if os.path.exists(checksum):
                open(checksum, "wb").close()
            os.replace(staged, target)

    return move


def _file_of(part_path: str) -> str:
    """The file that a part file in a folder ``_file=<file>`` belongs to."""
    return unescape_partition(part_path.split("/")[-2].removeprefix("_file="))


def unescape_partition(value: str) -> str:
    """Undo Hive-style escaping of partition folder names."""
    out, i = [], 0
    while i < len(value):
        if value[i] == "%" and i + 2 < len(value) and all(c in "0123456789ABCDEFabcdef" for c in value[i + 1 : i + 3]):
            out.append(chr(int(value[i + 1 : i + 3], 16)))
            i += 3
        else:
            out.append(value[i])
            i += 1
    return "".join(out)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return it as read from there.

    An existing table at ``path`` is an error; nothing is replaced.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_once(df: DataFrame, path: str, key_cols: Sequence[str], fmt: str = "parquet", among: Column | None = None) -> None:
    """Append rows whose key is not yet in the table at ``path``.

    Re-running with the same rows adds nothing, so a retried job delivers
    each row once.  A folder that a failed first write left empty is an empty
    table.  The anti-join shuffles both sides on the key.  ``among`` names the
    stored rows that can have the same keys; the others are not read.
    """
    spark = df.sparkSession
    fs = _FS(spark, path)
    if fs.exists(path):
        existing = spark.read.schema(df.schema).format(fmt).load(path)
        existing = (existing if among is None else existing.where(among)).select(*key_cols)
        df = df.join(existing, on=list(key_cols), how="left_anti")
    df.write.format(fmt).mode("append").save(path)
