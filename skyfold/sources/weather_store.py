"""A folder that keeps the current snapshot and history from run to run.

Every change writes complete new folders and then appends one row to a table
of versions.  That row names the snapshot folder and the history folders in
force, so one row can change both tables together, and a write that fails
before it leaves both as they were.  One writer at a time may change a store.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold import schemas
from skyfold.functions import utc_date
from skyfold.operators.history import compacted
from skyfold.session import configure
from skyfold.sources import store
from skyfold.sources.store import WriteReport

_VERSIONS = "version long, snapshot string, history array<string>, last_record_id long"


@dataclass(frozen=True)
class Version:
    """What is in force: a snapshot folder, the history's folders and the highest record id ever given."""
    number: int = 0
    snapshot: str | None = None
    history: tuple[str, ...] = ()
    last_record_id: int = 0


class WeatherStore:
    """The snapshot and history below ``root``; both are empty until something is written or adopted.

    Every change returns the rows now stored (or appended) and a report of
    what it did.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self._versions = posixpath.join(self.root, "versions")

    def _new_folder(self, table: str) -> str:
        return store.new_version_path(posixpath.join(self.root, table))

    def _current(self) -> Version:
        try:
            table = self.spark.read.schema(_VERSIONS).parquet(self._versions)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return Version()
        row = table.orderBy(F.desc("version")).first()
        return Version() if row is None else Version(row[0], row[1], tuple(row[2]), row[3])

    def _commit(self, changed: Version) -> None:
        row = [(changed.number + 1, changed.snapshot, list(changed.history), changed.last_record_id)]
        self.spark.createDataFrame(row, _VERSIONS).coalesce(1).write.mode("append").parquet(self._versions)

    def adopt(self, snapshot: str | None, history: str | None) -> WeatherStore:
        """Take Parquet tables that lie elsewhere as the current ones of a new store; they are only read."""
        if self._current().number:
            raise ValueError(f"the store at {self.root} already holds tables")
        last = 0 if history is None else store.max_from_footers(self.spark, history, "record_id") or 0
        self._commit(Version(0, snapshot, () if history is None else (history,), last))
        return self

    def snapshot(self) -> DataFrame:
        """The snapshot in force."""
        return self._snapshot(self._current())

    def _snapshot(self, version: Version) -> DataFrame:
        path = version.snapshot
        return self.spark.createDataFrame([], schemas.OBS_SNAPSHOT) if path is None else store.read_snapshot(self.spark, path)

    def history(self) -> DataFrame:
        """All history rows in force.  Filters on ``observed_at`` reach the scans."""
        return self._history(self._current())

    def _history(self, version: Version) -> DataFrame:
        base = posixpath.join(self.root, "history")
        own = [path for path in version.history if path.startswith(base + "/")]
        adopted = [path for path in version.history if path not in own]
        reader = self.spark.read.schema(schemas.OBS_HISTORY)
        parts = [reader.parquet(*adopted)] if adopted else []
        if own:  # only the store's own folders are partitioned by date
            parts.append(reader.option("basePath", base).parquet(*own))
        if not parts:
            return self.spark.createDataFrame([], schemas.OBS_HISTORY)
        return reduce(DataFrame.unionByName, [part.select(*schemas.HISTORY_COLUMNS) for part in parts])

    def _changed_snapshot(self, version: Version, report: WriteReport) -> tuple[DataFrame, WriteReport]:
        if report.path is not None:
            self._commit(replace(version, snapshot=report.path))
        return self.snapshot(), report

    def replace_snapshot(self, batch: DataFrame) -> tuple[DataFrame, WriteReport]:
        """Make the snapshot exactly ``batch``; an empty batch changes nothing."""
        version = self._current()
        return self._changed_snapshot(version, store.replace_snapshot(
            batch, self._snapshot(version), posixpath.join(self.root, "snapshot"))[1])

    def update_note(self, city: str, note: str) -> tuple[DataFrame, WriteReport]:
        """Set ``note`` on the first snapshot row of ``city``; a second run changes nothing."""
        version = self._current()
        return self._changed_snapshot(version, store.update_first_match(
            self._snapshot(version), city, note, posixpath.join(self.root, "snapshot"))[1])

    def _appended(self, version: Version, rows: DataFrame, report: WriteReport) -> tuple[DataFrame, WriteReport]:
        if report.path is not None:
            self._commit(replace(version, history=(*version.history, report.path), last_record_id=report.last_id))
        return rows, report

    def append_history(self, batch: DataFrame, inserted_at: dt.datetime | None = None) -> tuple[DataFrame, WriteReport]:
        """Append every row of ``batch`` under new record ids."""
        version = self._current()
        return self._appended(version, *store.append_history(
            batch, version.last_record_id, self._new_folder("history"), inserted_at))

    def backfill_history(self, inserted_at: dt.datetime | None = None) -> tuple[DataFrame, WriteReport]:
        """Copy the snapshot into an empty history; an error if both are empty."""
        version = self._current()
        return self._appended(version, *store.backfill_history_if_empty(
            self._history(version), self._snapshot(version), self._new_folder("history"), inserted_at))

    def _write_history(self, rows: DataFrame) -> tuple[str, int, int]:
        """Write whole history rows to a new folder; returns it with the row count and the highest record id."""
        path = self._new_folder("history")
        # Ranges of dates give few files for each date, and split a date that holds most rows.
        dated = rows.withColumn("obs_date", utc_date("observed_at")).repartitionByRange("obs_date", "record_id")
        written, last = store.write_history(dated, path)
        return path, written, last

    def compact_history(self) -> tuple[DataFrame, WriteReport]:
        """Hold each observation once (see :func:`~skyfold.operators.history.compacted`).

        The compacted rows replace all history folders by one.  ``removed``
        counts the rows left out.  An empty history stays as it is.
        """
        version = self._current()
        old = self._history(version)
        if old.isEmpty():
            return old, WriteReport(path=None)
        before = old.count()
        path, written, _ = self._write_history(compacted(old))
        self._commit(replace(version, history=(path,)))
        return self.history(), WriteReport(path=path, inserted=written, removed=before - written)

    def replace_tables(self, history: DataFrame, current: Callable[[DataFrame], DataFrame]) -> WriteReport:
        """Replace the whole history and the snapshot in one change; without history rows both stay.

        ``history`` has the columns of the history table and may have more.
        ``current`` picks the snapshot's rows from the history as written.
        If anything fails before both are written, both tables stay.
        """
        version = self._current()
        path, written, last = self._write_history(history)
        if not written:
            return WriteReport(path=None)
        removed = self._history(version).count()
        rows = current(self.spark.read.schema(history.schema).parquet(path))
        _, report = store.replace_snapshot(rows.select(*schemas.OBSERVATION_COLUMNS), self._snapshot(version),
                                           posixpath.join(self.root, "snapshot"))
        self._commit(replace(version, snapshot=report.path or version.snapshot, history=(path,),
                             last_record_id=max(last, version.last_record_id)))
        return WriteReport(path=path, inserted=written, removed=removed, last_id=last)
