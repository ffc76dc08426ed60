"""Staged, validated, all-or-nothing publishing of a table set.

Parquet has no multi-table transactions, so a job publishes like this:

1. every output table is written to its own folder for this run,
   ``<root>/<table>/run-<tag>``; nothing points at it yet;
2. the checks run over the written files (not by recomputing the plan);
3. only if every check reports zero violations, the next numbered entry of the log in
   ``<root>/_versions`` names the folders of all tables.

Each entry holds the whole state: every table's folders, declared constraints and
largest id, and the loads added so far.  Only one writer can create an entry of a given
number; one that comes second takes the new state into account and tries the next
number, so overlapping appends all stay.  Readers take the entry with the largest
number (``read_published``), so they see one complete set or the next, never a mix.
Output depends only on the input, so rerunning after a stop writes the same tables
under a new tag and publishes them.  Earlier runs' folders are left in place;
``stale_folders`` lists those that nobody reads any more.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import json
import threading
import uuid
from collections.abc import Callable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..spec import TableSpec

_LOG = "_versions"
# A local file system checks for the entry and creates it in two steps, so writers of
# one process take turns there; shared file systems do both at once.
_turn = threading.Lock()


@dataclasses.dataclass(frozen=True)
class PublishedTable:
    folders: tuple[str, ...]
    spec: TableSpec | None = None
    last_id: int = 0


@dataclasses.dataclass(frozen=True)
class Version:
    """One entry of the log; number 0 stands for a root where nothing is published."""
    number: int = 0
    tables: Mapping[str, PublishedTable] = dataclasses.field(default_factory=dict)
    loads: tuple[str, ...] = ()
    published_at: str = ""

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        if name not in self.tables:
            raise FileNotFoundError(f"no published version of {name}")
        return spark.read.parquet(*self.tables[name].folders)


def new_run_tag() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{now}-{uuid.uuid4().hex[:8]}"


# --- the log -----------------------------------------------------------------------

def _hadoop(spark: SparkSession, path: str):
    """(file system, path) as Hadoop has them, for any storage that Spark can write to."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def _numbers(spark: SparkSession, root: str) -> list[int]:
    files, log = _hadoop(spark, f"{root}/{_LOG}")
    if not files.exists(log):
        return []
    names = [f.getPath().getName() for f in files.listStatus(log)]
    return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith("."))


def _entry(spark: SparkSession, root: str, number: int) -> Version:
    files, path = _hadoop(spark, f"{root}/{_LOG}/{number:012}.json")
    stream = files.open(path)
    try:
        state = json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    tables = {name: PublishedTable(tuple(t["folders"]), t["spec"] and TableSpec.from_dict(t["spec"]), t["last_id"])
              for name, t in state["tables"].items()}
    return Version(number, tables, tuple(state["loads"]), state["published_at"])


def published(spark: SparkSession, root: str) -> Version:
    """The current version of all tables under ``root``."""
    numbers = _numbers(spark, root)
    return _entry(spark, root, numbers[-1]) if numbers else Version()


def _try_publish(spark: SparkSession, root: str, version: Version) -> bool:
    """Create the log entry of ``version``; False if another writer has taken its number."""
    state = json.dumps({"published_at": version.published_at, "loads": version.loads,
                        "tables": {name: dataclasses.asdict(t) for name, t in version.tables.items()}})
    files, draft = _hadoop(spark, f"{root}/{_LOG}/.{new_run_tag()}.draft")
    stream = files.create(draft, False)
    stream.write(bytearray(state.encode()))
    stream.close()
    jvm = spark._jvm
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), spark._jsc.hadoopConfiguration())
    target = jvm.org.apache.hadoop.fs.Path(f"{root}/{_LOG}/{version.number:012}.json")
    try:
        with _turn:  # a rename without the overwrite option fails if the target exists
            context.rename(files.makeQualified(draft), files.makeQualified(target), spark.sparkContext._gateway.new_array(rename, 0))
        return True
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
            raise
        files.delete(draft, False)
        return False


def _next(version: Version, tables: Mapping[str, PublishedTable], retire: tuple[str, ...] = (), load: str | None = None) -> Version:
    """The version after ``version``: ``tables`` replaced, ``retire`` gone and ``load`` in the ledger."""
    kept = {name: t for name, t in version.tables.items() if name not in retire}
    return Version(version.number + 1, {**kept, **tables}, version.loads + ((load,) if load else ()),
                   _dt.datetime.now(_dt.timezone.utc).isoformat())


# --- whole table sets ----------------------------------------------------------------

def _stage(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, tag: str) -> tuple[dict[str, str], dict[str, DataFrame]]:
    paths = {name: f"{root}/{name}/run-{tag}" for name in tables}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(paths[name])
    return paths, {name: spark.read.parquet(path) for name, path in paths.items()}


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str,
                   validate: Callable[[dict[str, DataFrame]], DataFrame],
                   run_tag: str | None = None, retire: tuple[str, ...] = (),
                   specs: Mapping[str, TableSpec] | None = None) -> DataFrame:
    """Write, validate and publish ``tables`` together or not at all.

    ``retire`` names tables the published set replaces (e.g. consumed source tables);
    the same log entry drops them, only when the set is published.  Their files are not
    touched.  ``specs`` are the declared constraints to keep with the tables.

    ``validate`` gets the staged tables (read back from their files) and returns
    ``table_name, row_count, violations`` per table.  Returns the report with
    ``published`` set alike on every row.
    """
    paths, staged = _stage(spark, tables, root, run_tag or new_run_tag())
    rows = validate(staged).collect()  # one small row per table
    ok = all(r["violations"] == 0 for r in rows)
    if ok:
        new = {name: PublishedTable((path,), (specs or {}).get(name)) for name, path in paths.items()}
        while not _try_publish(spark, root, _next(published(spark, root), new, retire)):
            pass
    order = {n: i for i, n in enumerate(tables)}
    rows = sorted(rows, key=lambda r: order.get(r["table_name"], len(order)))
    return spark.createDataFrame(
        [(r["table_name"], int(r["row_count"]), int(r["violations"]), ok) for r in rows],
        "table_name string, row_count bigint, violations bigint, published boolean")


class PublishRefused(RuntimeError):
    """A table set failed its checks and was not published; ``report`` lists the violations."""

    def __init__(self, report: list[tuple[str, int, int]]):
        self.report = report
        broken = ", ".join(f"{t}: {v} of {n} rows" for t, n, v in report if v)
        super().__init__(f"checks failed, nothing published ({broken})")


def publish_and_read(spark: SparkSession, tables: Mapping[str, DataFrame], root: str,
                     validate: Callable[[dict[str, DataFrame]], DataFrame], name: str,
                     retire: tuple[str, ...] = ()) -> DataFrame:
    """Publish ``tables`` as ``publish_tables`` does and read back table ``name``.

    Raises ``PublishRefused`` when a check fails, so a caller never reads an older
    version by mistake.
    """
    report = publish_tables(spark, tables, root, validate, retire=retire).collect()  # one row per table
    if not all(r["published"] for r in report):
        raise PublishRefused([(r["table_name"], r["row_count"], r["violations"]) for r in report])
    return read_published(spark, root, name)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the most recently published version of table ``name`` under ``root``."""
    return published(spark, root).read(spark, name)


# --- loads that add to a table set ------------------------------------------------------

def add_load(spark: SparkSession, root: str, load: str,
             build: Callable[[Version], Mapping[str, DataFrame]],
             validate: Callable[[dict[str, DataFrame]], DataFrame] | None = None,
             specs: Mapping[str, TableSpec] | None = None, id_col: str | None = None) -> Version:
    """Append the rows of ``load`` to several tables, together or not at all, and once only.

    ``build`` gets the current version and returns the rows to add.  A load that the ledger
    already has adds nothing.  With ``id_col``, new ids continue after each table's
    ``last_id`` in that version, which each load moves on; if another load comes between,
    this one is built again.  Without, what is written stays as it is and only the log entry
    is tried again.  ``validate`` reports on the new rows as in ``publish_tables``; violations
    raise ``PublishRefused``.  Returns the version that holds the load.
    """
    staged = None
    while True:
        current = published(spark, root)
        if load in current.loads:
            return current
        if staged is None or id_col:
            paths, staged = _stage(spark, build(current), root, new_run_tag())
            report = validate(staged).collect() if validate else []  # one row per table
            if any(r["violations"] for r in report):
                raise PublishRefused([(r["table_name"], r["row_count"], r["violations"]) for r in report])
            # Staged ids are new and ascending: one aggregate, answered from the files' footers.
            largest = {name: df.agg(F.max(id_col)).first()[0] or 0 if id_col else 0 for name, df in staged.items()}
        tables = {}
        for name, path in paths.items():
            old = current.tables.get(name, PublishedTable(()))
            tables[name] = PublishedTable((*old.folders, path), (specs or {}).get(name, old.spec), max(old.last_id, largest[name]))
        version = _next(current, tables, load=load)
        if _try_publish(spark, root, version):
            return version


def write_table(spark: SparkSession, df: DataFrame, root: str, name: str, mode: str = "create",
                spec: TableSpec | None = None, run_tag: str | None = None) -> DataFrame:
    """Create, append to or overwrite table ``name`` under ``root`` from a query.

    The new rows are written to their own run folder first.  A version of the table is
    the list of its folders: ``create`` (refused if the table exists) and ``overwrite``
    publish the new folder alone, ``append`` the current folders plus the new one, so
    existing files are never rewritten and readers see the old or the new version.
    With a ``spec`` the whole new version must hold its required columns and unique
    keys; if another writer publishes meanwhile, the check runs again on the rows of both.
    Returns table_name, rows_written, row_count, violations, published.
    """
    from ..operators.quality import violation_counts

    if mode not in ("create", "append", "overwrite"):
        raise ValueError("mode must be 'create', 'append' or 'overwrite'")
    paths = None
    while True:
        current = published(spark, root)
        if mode == "create" and name in current.tables:
            raise ValueError(f"table {name} already exists under {root}")
        if paths is None:
            paths, staged = _stage(spark, {name: df}, root, run_tag or new_run_tag())
            written = staged[name].count()
        old = current.tables.get(name, PublishedTable(()))
        folders = (*(old.folders if mode == "append" else ()), paths[name])
        whole = spark.read.parquet(*folders)
        if spec is None:
            report = whole.agg(F.count(F.lit(1)).alias("row_count"), F.lit(0).alias("violations"))
        else:
            report = violation_counts({name: whole}, {name: dataclasses.replace(spec, foreign_keys=())})
        r = report.first()  # one row: the table's counts
        ok = r["violations"] == 0
        if not ok or _try_publish(spark, root, _next(current, {name: PublishedTable(folders, spec or old.spec, old.last_id)})):
            break
    return spark.createDataFrame([(name, int(written), int(r["row_count"]), int(r["violations"]), ok)],
                                 "table_name string, rows_written bigint, row_count bigint, violations bigint, "
                                 "published boolean")


def rewrite_table(spark: SparkSession, name: str, rewritten: DataFrame, spec: TableSpec | None, root: str,
                  run_tag: str | None = None, retire: tuple[str, ...] = ()) -> DataFrame:
    """Publish a rewritten table (after an UPDATE or DELETE) if its key checks pass.

    The source table is never overwritten in place (Spark cannot overwrite a table it is
    reading); the new version is staged and published through the log.  The checks
    are the table's own: required columns filled and keys unique.  Foreign keys are not
    enforced on a single-table rewrite (as in SQLite, where they are off by default):
    source tables carry orphans from their exports, which would block every rewrite.
    """
    from ..operators.quality import violation_counts

    if spec is not None:
        spec = dataclasses.replace(spec, foreign_keys=())

    def validate(staged: dict[str, DataFrame]) -> DataFrame:
        if spec is None:
            return staged[name].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(0).cast("bigint").alias("violations"))
        return violation_counts(staged, {name: spec})

    return publish_tables(spark, {name: rewritten}, root, validate, run_tag, retire)


# --- what a root holds --------------------------------------------------------------------

def published_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per column of each published table, with the constraints stored with it.

    table_name, column_name, position (from 1), data_type, required, key ('primary',
    'unique' or NULL) and refers_to ('table.column' or NULL).  No table data is read.
    """
    version, rows = published(spark, root), []
    for name, stored in version.tables.items():
        spec = stored.spec or TableSpec(name, ())
        parents = {k.column: f"{k.parent}.{k.parent_column}" for k in spec.foreign_keys}
        for i, field in enumerate(version.read(spark, name).schema.fields, start=1):
            c = field.name
            key = "primary" if c in spec.primary_key else "unique" if c in spec.unique else None
            rows.append((name, c, i, field.dataType.simpleString(), c in spec.required_columns(), key, parents.get(c)))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string, "
                                       "required boolean, key string, refers_to string")


def stale_folders(spark: SparkSession, root: str, keep: _dt.timedelta) -> list[str]:
    """Run folders that only versions replaced longer than ``keep`` ago name.

    A reader that opened a version less than ``keep`` ago may still use its files, so
    they are not listed; folders of runs that never published are not either.  The
    library deletes none of them: that is for the owner of the storage.
    """
    since = (_dt.datetime.now(_dt.timezone.utc) - keep).isoformat()
    versions = [_entry(spark, root, n) for n in _numbers(spark, root)]
    used, old = set(), set()
    for version, after in zip(versions, [*versions[1:], None]):
        current = after is None or after.published_at >= since
        (used if current else old).update(f for t in version.tables.values() for f in t.folders)
    return sorted(old - used)
