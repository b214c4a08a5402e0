"""The layered warehouse catalog: bronze, silver and gold tables under one root.

Every write of a table makes a new folder.  A *state* says which folders each table consists of and
what each view's query is; it is one small file under ``_states``, and the newest file is
the warehouse.  A job writes all its tables first and then adds one state, so all of them change in one
step or none does, and whoever reads a state sees tables that belong together, whatever is
published meanwhile.  Folders stay, so the warehouse can go back to any earlier state.

Jobs may run at the same time.  Each puts its own changes on top of the newest state, and every
load writes its own line of the load log (``_audit/load_audit``) as a file of its own.

SQL users find the tables by name (``gold.fact_sales``) in the session's catalog, which is brought up to
date after each new state.  These names move one after another; use ``state()`` where tables must match.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starhouse.sources.schemas import RAW_TABLES
from starhouse.sources.small_files import SmallFiles

LAYERS = ("bronze", "silver", "gold")

AUDIT_SCHEMA = StructType([
    StructField("run_id", StringType(), False),
    StructField("layer", StringType(), False),
    StructField("table_name", StringType(), False),
    StructField("object_type", StringType(), False),
    StructField("path", StringType(), True),
    StructField("row_count", LongType(), True),
    StructField("seconds", DoubleType(), True),
    StructField("status", StringType(), False),
    StructField("error", StringType(), True),
    StructField("finished_at", TimestampNTZType(), False),
])

#: Columns that tell which landed file a row came from.  Tables keep them out of their readers' sight.
DELIVERY_COLUMNS = (StructField("landed_at", TimestampNTZType()), StructField("file_name", StringType()))

#: A table to which rows are added is rewritten as one folder when it has this many.
MOST_FOLDERS = 64

_NAMING = threading.Lock()


class ChangedMeanwhile(RuntimeError):
    """Raised when another job changed a table that was to be updated."""


class UnknownState(ValueError):
    """Raised for the number of a state that the warehouse never had."""


@dataclass(frozen=True)
class Stored:
    """One table (its folders and columns) or view (its query) of a state."""

    kind: str
    rows: int
    paths: tuple[str, ...] = ()
    columns: str = ""
    query: str = ""

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.columns))


Names = tuple[str, str]


class State:
    """The warehouse at one moment, by (layer, name)."""

    def __init__(self, spark: SparkSession, number: int, run_id: str, made_at: str, objects: Mapping[Names, Stored]):
        self.spark, self.number, self.run_id, self.made_at = spark, number, run_id, made_at
        self.objects = dict(objects)

    def __contains__(self, names: Names) -> bool:
        return names in self.objects

    def table(self, layer: str, name: str, hidden: Iterable[StructField] = ()) -> DataFrame:
        """A table or view; ``hidden`` names further columns of its files, null where a file lacks them."""
        stored = self.objects[layer, name]
        if stored.query:
            return self.spark.sql(stored.query)
        return self.spark.read.schema(StructType([*stored.schema, *hidden])).parquet(*stored.paths)

    def rows_of(self, layer: str, name: str, schema: StructType) -> DataFrame:
        """A table, or no rows if this state lacks it."""
        return self.table(layer, name) if (layer, name) in self else self.spark.createDataFrame([], schema)

    def visible(self) -> list[Names]:
        """The tables and views that users see; those that jobs keep for themselves start with ``_``."""
        return sorted(names for names in self.objects if not names[1].startswith("_"))


class LayeredCatalog:
    """Versioned Parquet tables in the ``bronze``, ``silver`` and ``gold`` layers of one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._states = SmallFiles(spark, f"{self.root}/_states")
        self._log = SmallFiles(spark, self.audit_path)

    @classmethod
    def of_source(cls, spark: SparkSession, source_dir: str, purpose: str = "refresh") -> "LayeredCatalog":
        """A warehouse of its own for one folder of extracts, under the session's warehouse directory.

        When an extract is replaced, the folder counts as another one.
        """
        files = SmallFiles(spark, source_dir)
        found = [source_dir.rstrip("/"), *(str(files.changed_at(f"{name}.parquet")) for name in RAW_TABLES)]
        source = hashlib.sha256("\n".join(found).encode("utf-8")).hexdigest()[:16]
        return cls(spark, f"{warehouse_folder(spark)}/{purpose}/source={source}")

    def ensure_layers(self) -> None:
        """Create the SQL namespaces of the three layers if they are missing."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")

    # load log ----------------------------------------------------------------
    @property
    def audit_path(self) -> str:
        return f"{self.root}/_audit/load_audit"

    def record(self, run_id: str, layer: str, table_name: str, object_type: str, path: str | None,
               row_count: int | None, seconds: float | None, status: str, error: str | None = None) -> None:
        """Add a line to the load log, as a file of its own that no other job touches."""
        row = (run_id, layer, table_name, object_type, path, row_count, seconds, status, error, _dt.datetime.now().isoformat())
        self._log.create(f"{uuid.uuid4().hex}.json", json.dumps(dict(zip(AUDIT_SCHEMA.names, row))))

    def audit(self) -> DataFrame:
        """All lines of the load log (no rows when nothing was loaded yet)."""
        return read_if_written(self.spark, self.audit_path, AUDIT_SCHEMA, "json")

    def completed(self, run_id: str) -> dict[Names, Stored]:
        """The tables that ``run_id`` has already written."""
        rows = self.audit().where((F.col("run_id") == run_id) & (F.col("status") == "ok") & F.col("path").isNotNull())
        return {
            (r.layer, r.table_name): Stored("table", r.row_count, (r.path,), self.spark.read.parquet(r.path).schema.json())
            for r in rows.select("layer", "table_name", "path", "row_count").collect()
        }

    # writing -----------------------------------------------------------------
    def write(self, df: DataFrame | Callable[[], DataFrame], layer: str, name: str, run_id: str,
              buckets: Callable[[DataFrame], DataFrame] | None = None) -> Stored:
        """Write a new version that no reader sees yet, and log it; on error log that and raise.

        ``df`` may be a function building the DataFrame, so that a failure while planning it
        (such as a missing input) is logged too.  ``buckets`` adds a column ``bucket`` whose values get
        folders of their own.  The row count comes from the write itself.
        """
        started = time.monotonic()
        path = f"{self.root}/{layer}/{name}/run={run_id}/v={uuid.uuid4().hex}"
        try:
            df = df() if callable(df) else df
            counted = Observation(f"rows_{uuid.uuid4().hex}")
            observed = df.observe(counted, F.count(F.lit(1)).alias("rows"))
            writer = buckets(observed).write.partitionBy("bucket") if buckets else observed.write
            writer.mode("errorifexists").option("compression", "zstd").parquet(path)
            rows = int(counted.get["rows"])
        except Exception as exc:
            self.record(run_id, layer, name, "table", None, None, round(time.monotonic() - started, 3),
                        "failed", f"{type(exc).__name__}: {exc}")
            raise
        if not name.startswith("_"):
            self.record(run_id, layer, name, "table", path, rows, round(time.monotonic() - started, 3), "ok")
        folders = tuple(f"{path}/{part}" for part in SmallFiles(self.spark, path).names() if part.startswith("bucket=")) if buckets else (path,)
        visible = StructType([field for field in df.schema if field.name not in {hidden.name for hidden in DELIVERY_COLUMNS}])
        return Stored("table", rows, folders, (df.schema if name.startswith("_") else visible).json())

    def append(self, state: State, df: DataFrame, layer: str, name: str, run_id: str) -> Stored:
        """A table with the rows of ``df`` added in a folder of their own."""
        old = state.objects.get((layer, name))
        if old and len(old.paths) >= MOST_FOLDERS:
            return self.write(state.table(layer, name).unionByName(df), layer, name, run_id)
        new = self.write(df, layer, name, run_id)
        return new if old is None else Stored("table", old.rows + new.rows, old.paths + new.paths, new.columns)

    def publish(self, df: DataFrame | Callable[[], DataFrame], layer: str, name: str, run_id: str) -> Stored:
        """Write a new version of one table and make readers see it."""
        stored = self.write(df, layer, name, run_id)
        self.commit({(layer, name): stored}, run_id)
        return stored

    # states ------------------------------------------------------------------
    def state(self, number: int | None = None) -> State:
        """The warehouse as it is now, or as it was in an earlier state."""
        names = self._states.names()
        if number is None and not names:
            return State(self.spark, 0, "", "", {})
        name = names[-1] if number is None else f"{number:010d}.json"
        if name not in names:
            raise UnknownState(f"no state {number} in {self.root}")
        read = json.loads(self._states.read(name))
        objects = {
            (layer, table): Stored(**stored | {"paths": tuple(stored["paths"])})
            for layer, tables in read["objects"].items() for table, stored in tables.items()
        }
        return State(self.spark, int(name.split(".")[0]), read["run_id"], read["made_at"], objects)

    def history(self) -> DataFrame:
        """The states that one can go back to, with the run that made each."""
        states = [self.state(int(name.split(".")[0])) for name in self._states.names()]
        return self.spark.createDataFrame(
            [(state.number, state.run_id, state.made_at) for state in states], "state bigint, run_id string, made_at string"
        )

    def commit(self, changes: Mapping[Names, Stored | None], run_id: str, since: State | None = None) -> State:
        """Make readers see new versions of some objects, all in one step; None removes an object.

        Changes of other jobs stay.  With ``since``, the state from which the changes were worked out,
        ``ChangedMeanwhile`` is raised if another job has replaced one of these objects.
        """
        while True:
            latest = self.state()
            if since is not None and any(latest.objects.get(names) != since.objects.get(names) for names in changes):
                raise ChangedMeanwhile(f"another job changed {self.root} meanwhile")
            objects = {names: stored for names, stored in (latest.objects | changes).items() if stored is not None}
            if objects == latest.objects or self._add(latest.number + 1, run_id, objects):
                break
        self._name_objects(changes)
        return self.state()

    def _add(self, number: int, run_id: str, objects: Mapping[Names, Stored]) -> bool:
        tables: dict[str, dict] = {}
        for (layer, name), stored in objects.items():
            tables.setdefault(layer, {})[name] = asdict(stored)
        text = json.dumps({"run_id": run_id, "made_at": _dt.datetime.now().isoformat(sep=" "), "objects": tables})
        return self._states.create(f"{number:010d}.json", text)

    def update(self, changes: Callable[[State], Mapping[Names, Stored | None]], run_id: str) -> State:
        """Commit what ``changes`` works out from the current state, again from a newer one if that was replaced."""
        while True:
            state = self.state()
            try:
                return self.commit(changes(state), run_id, since=state)
            except ChangedMeanwhile:
                continue

    def roll_back(self, number: int, run_id: str) -> State:
        """Give every table and view back what it was in an earlier state; the states since then stay on record."""
        earlier = self.state(number).objects
        return self.commit(dict.fromkeys(self.state().objects) | earlier, run_id)

    # SQL names ---------------------------------------------------------------
    def _name_objects(self, names: Iterable[Names]) -> None:
        with _NAMING:
            state = self.state()
            self.ensure_layers()
            for layer, name in names:
                if not name.startswith("_"):
                    self.point(layer, name, state.objects.get((layer, name)))

    def point(self, layer: str, name: str, stored: Stored | None) -> None:
        """Make the SQL name ``layer.name`` mean a version, or nothing."""
        qualified, query = f"{layer}.{name}", stored.query if stored else ""
        if stored and len(stored.paths) > 1:
            columns = ", ".join(f"`{column}`" for column in stored.schema.names)
            parts = ",".join(path.removeprefix(f"{self.root}/") for path in stored.paths)
            query = f"SELECT {columns} FROM parquet.`{self.root}/{{{parts}}}`"
        if self.spark.catalog.tableExists(qualified):
            is_view = self.spark.catalog.getTable(qualified).tableType == "VIEW"
            if stored and not query and not is_view:
                self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{stored.paths[0]}'")
                self.spark.sql(f"REFRESH TABLE {qualified}")
                return
            if not (query and is_view):  # only the name goes, the folders stay
                self.spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {qualified}")
        if query:
            self.spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {query}")
        elif stored:
            columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in stored.schema)
            self.spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet LOCATION '{stored.paths[0]}'")

    def attach(self) -> None:
        """Give the tables and views of the current state their SQL names in this session."""
        self._name_objects(self.state().objects)

    # reading -----------------------------------------------------------------
    def location(self, layer: str, name: str) -> str:
        """The (first) folder of a table's current version."""
        return self.state().objects[layer, name].paths[0]

    def table(self, layer: str, name: str) -> DataFrame:
        return self.state().table(layer, name)


def warehouse_folder(spark: SparkSession) -> str:
    """Where the library keeps its own tables under the session's warehouse directory."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/starhouse"


def feed_root(spark: SparkSession, source_dir: str, purpose: str) -> str:
    """Where what was ingested from one source folder is kept."""
    source = hashlib.sha256(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{warehouse_folder(spark)}/_feed/{purpose}/source={source}"


def read_if_written(spark: SparkSession, path: str, schema: str | StructType, source_format: str = "parquet") -> DataFrame:
    """The table at ``path``, or no rows when nothing was written there yet."""
    if not SmallFiles(spark, path).exists():
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(source_format).load(path)


def table_inventory(state: State) -> DataFrame:
    """Tables and views of the three layers with their types and the rows that they hold now.

    The counts of all objects are one union of small aggregates, run as one job.
    """
    schema = "layer string, table_name string, table_type string, row_count bigint"
    parts = [
        state.table(layer, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.lit(state.objects[layer, name].kind).alias("table_type"),
            "row_count",
        )
        for layer, name in state.visible()
    ]
    return reduce(DataFrame.unionByName, parts) if parts else state.spark.createDataFrame([], schema)


def column_inventory(state: State, qualified_name: str) -> DataFrame:
    """Columns of one table: name, 1-based position, simple type and non-NULL count.

    An unknown table gives no rows.
    """
    schema = "column_name string, position int, data_type string, non_null_count bigint"
    names = tuple(qualified_name.lower().split("."))
    if names not in state:
        return state.spark.createDataFrame([], schema)
    df = state.table(*names)
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(
            F.lit(f.name.lower()).alias("column_name"),
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_null_count"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(rows))
