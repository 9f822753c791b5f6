"""Stored tables that are changed only by committed batches, each applied exactly once.

A batch writes its data into a new, uniquely named folder and then creates a
commit marker naming the batch and that folder. Readers see only folders with
a marker, so a batch stopped halfway leaves nothing visible, and a batch whose
marker exists is skipped when it is run again, so a rerun counts nothing twice.

``StoredTable`` keeps whole versions (the newest committed folder is the
table); ``AppendLog`` keeps parts (the union of all committed folders is the
table). ``TotalsTable`` keeps sums by key, to which each batch adds a part with its
own totals, however large the table is. Superseded versions and unmarked folders are left for the operator's
retention policy; this code deletes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKERS = "_batches"
SEP = "~"


class _Committed:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def markers(self) -> list[tuple[str, str]]:
        """(batch, folder) of every commit, oldest first."""
        fs, p = self._fs(f"{self.root}/{MARKERS}")
        if not fs.exists(p):
            return []
        names = sorted(st.getPath().getName() for st in fs.listStatus(p))
        return [(n.split(SEP)[1], n.split(SEP)[2]) for n in names]

    def committed(self, batch: str) -> bool:
        """Whether ``batch`` has been committed."""
        return any(b == batch for b, _ in self.markers())

    def _write(self, batch: str, df: DataFrame) -> None:
        seq = len(self.markers())
        folder = uuid.uuid4().hex
        df.write.mode("errorifexists").parquet(f"{self.root}/data/{folder}")
        fs, p = self._fs(f"{self.root}/{MARKERS}/{seq:010d}{SEP}{batch}{SEP}{folder}")
        fs.create(p, False).close()

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/data/{f}" for f in folders])


class StoredTable(_Committed):
    """A table replaced as a whole by each committed batch."""

    def current(self) -> DataFrame | None:
        """The newest committed version, or None before the first commit."""
        marks = self.markers()
        return self._read([marks[-1][1]]) if marks else None

    def before(self, batch: str) -> DataFrame | None:
        """The version that ``batch`` started from (the newest one if it is not committed)."""
        marks = self.markers()
        idx = next((i for i, (b, _) in enumerate(marks) if b == batch), len(marks))
        return self._read([marks[idx - 1][1]]) if idx > 0 else None

    def commit(self, batch: str, build: Callable[[DataFrame | None], DataFrame]) -> bool:
        """Store ``build(current)`` as the version of ``batch``; False if already committed."""
        if self.committed(batch):
            return False
        self._write(batch, build(self.current()))
        return True


class AppendLog(_Committed):
    """A table that grows by one committed part per batch."""

    def current(self, schema=None) -> DataFrame | None:
        """All committed parts as one table, or None (or an empty table of ``schema``) before any."""
        marks = self.markers()
        if marks:
            return self._read([f for _, f in marks])
        return None if schema is None else self.spark.createDataFrame([], schema)

    def before(self, batch: str) -> DataFrame | None:
        """The parts that were there before ``batch`` (all of them if it is not committed), or None."""
        marks = self.markers()
        earlier = marks[: next((i for i, (b, _) in enumerate(marks) if b == batch), len(marks))]
        return self._read([f for _, f in earlier]) if earlier else None

    def part(self, batch: str) -> DataFrame:
        """What ``batch``, which must be committed, has added."""
        return self._read([folder for name, folder in self.markers() if name == batch])

    def append(self, batch: str, df: DataFrame) -> bool:
        """Commit ``df`` as the part of ``batch``; False if already committed."""
        if self.committed(batch):
            return False
        self._write(batch, df)
        return True


class TotalsTable(_Committed):
    """Sums by key, kept as parts that are added up when read.

    A batch writes its own totals only. Once the parts since the last fold hold as
    many rows as the fold itself, all are folded into one, so a reader adds up at
    most about twice the rows of the table, and a row is rewritten only when the
    table has doubled. A key whose sums are all zero is gone.
    """

    FOLD = "fold"

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], sums: Sequence[str]) -> None:
        super().__init__(spark, root)
        self.keys, self.sums = list(keys), list(sums)
        self._counted: dict[str, tuple[int, int]] = {}

    def _parts(self) -> list[tuple[str, str]]:
        marks = self.markers()
        folds = [i for i, (batch, _) in enumerate(marks) if batch == self.FOLD]
        return marks[folds[-1] :] if folds else marks

    def _rows(self, folders: list[str]) -> int:
        """Rows of successive parts. Parts never change, so only those added since the last call are counted."""
        parts, rows = self._counted.get(folders[0], (0, 0))
        if parts < len(folders):
            rows += self._read(folders[parts:]).count()
            self._counted[folders[0]] = len(folders), rows
        return rows

    def current(self) -> DataFrame | None:
        """The table as of the last committed batch, or None before the first."""
        parts = self._parts()
        if not parts:
            return None
        totals = self._read([folder for _, folder in parts]).groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.sums])
        return totals.where(" or ".join(f"`{c}` <> 0" for c in self.sums))

    def add(self, batch: str, totals: DataFrame) -> bool:
        """Add the ``totals`` of ``batch``; False if already committed."""
        if self.committed(batch):
            return False
        self._write(batch, totals.select(*self.keys, *self.sums))
        parts = self._parts()
        if len(parts) > 1:
            first, *later = [folder for _, folder in parts]
            if self._rows(later) >= self._rows([first]):
                self._write(self.FOLD, self.current())
        return True
