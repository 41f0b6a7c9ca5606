"""Maintained tables: changed part by part, read whole, never half written.

A table's rows lie in Parquet folders that are written once.  Each change ends
with a small version file that lists the folders of every part (one value of a
column, such as a week).  Readers use the newest complete version, so they see a
change all at once or not at all, and the version before stays readable until
then.  Only the parts that a change touches are written anew, so its cost depends
on them and not on the table.

A change may carry a mark, such as the number of a stream's micro-batch.  It takes
effect together with the change, so a restarted job can tell what is done already.

One job at a time may change a table; any number may read it.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import scratch_path
from shelfwise.sources.attempts import committed_attempts, first_committed, folders, write_attempt

# The only part of a table that has no parts, and the part of rows without a value.
WHOLE, NO_PART = "all", "none"


class StoredTable:
    """A maintained table in the folder ``path`` with the given columns.

    The values of ``part_by`` (a column of the table or an expression over them) are
    the table's parts; their number must stay small (weeks or days, not SKUs).
    Without it, each change rewrites the whole table.  ``write_options`` are those of
    Spark's Parquet writer.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str,
                 part_by: str | Column | None = None, write_options: dict[str, str] | None = None):
        self.spark = spark
        self.path = path
        self.schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
        self.part_by = part_by
        self.write_options = write_options or {}
        self._known = 0

    def _slot(self, version: int) -> str:
        return f"{self.path}/version={version:09d}"

    def version(self) -> int:
        """The number of the newest complete version; 0 for a new table."""
        if not self._known:
            slots = committed_attempts(self.spark, f"{self.path}/version=*/attempt=*")
            self._known = int(slots[-1].rsplit("version=", 1)[1].split("/")[0]) if slots else 0
        while first_committed(self.spark, self._slot(self._known + 1)):
            self._known += 1
        return self._known

    def parts(self, version: int | None = None) -> dict[str, list[str]]:
        """The folders of every part, in the newest or an earlier version."""
        version = self.version() if version is None else version
        if not version:
            return {}
        return {row.part: row.folders for row in self._listed(version) if row.part is not None}

    def _listed(self, version: int) -> list:
        return self.spark.read.parquet(first_committed(self.spark, self._slot(version))).collect()

    def mark(self) -> int:
        """The largest mark of all changes so far; -1 without any."""
        version = self.version()
        return self._listed(version)[0].mark if version else -1

    def read(self, parts: list | None = None, version: int | None = None) -> DataFrame:
        """All rows, or those of some parts."""
        found = self.parts(version)
        wanted = found if parts is None else {str(p) for p in parts} & found.keys()
        paths = [folder for part in sorted(wanted) for folder in found[part]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def parts_of(self, rows: DataFrame) -> list[str]:
        """The parts that ``rows`` belong to."""
        return [row[0] for row in rows.select(self._part()).distinct().collect()]

    def _part(self):
        if self.part_by is None:
            return F.lit(WHOLE).alias("_part")
        part = F.col(self.part_by) if isinstance(self.part_by, str) else self.part_by
        return F.coalesce(part.cast("string"), F.lit(NO_PART)).alias("_part")

    def _write(self, rows: DataFrame, even: bool = False) -> dict[str, str]:
        """Write rows to new folders, one for each part."""
        folder = f"{self.path}/rows-{uuid.uuid4().hex}"
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        found = rows.select(*columns, self._part())
        # Large parts are split over tasks and small ones packed together.
        found = found if even else found.hint("rebalance", "_part")
        found.write.options(**self.write_options).partitionBy("_part").parquet(folder)
        return {unquote(path.rsplit("_part=", 1)[1]): path for path in folders(self.spark, f"{folder}/_part=*")}

    def _publish(self, parts: dict[str, list[str]], mark: int | None) -> None:
        mark = max(self.mark(), -1 if mark is None else mark)
        version = self.version() + 1
        rows = self.spark.createDataFrame([(part, paths, mark) for part, paths in parts.items()] or [(None, [], mark)],
                                          "part string, folders array<string>, mark long")
        write_attempt(rows.coalesce(1), self._slot(version))
        self._known = version

    def replace(self, rows: DataFrame, parts: list | None = None, mark: int | None = None,
                even: bool = False) -> DataFrame:
        """Put ``rows`` in place of the parts they belong to, and of the other
        ``parts`` named; returns the whole table.  ``even`` rows, whose few parts are
        spread evenly over the tasks already, are written where they are."""
        written = {part: [path] for part, path in self._write(rows, even).items()}
        emptied = [WHOLE] if self.part_by is None else [str(p) for p in parts or []]
        self._publish({**self.parts(), **{part: [] for part in emptied}, **written}, mark)
        return self.read()

    def append_new(self, rows: DataFrame, key: list[str], mark: int | None = None) -> DataFrame:
        """Append the rows whose key the table does not hold yet, one for each
        key; returns the rows added.  A repeated run adds nothing."""
        old = self.read(self.parts_of(rows)).select(*[F.col(c).alias(f"_{c}") for c in key])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
        added = self._write(rows.dropDuplicates(key).join(old, same, "left_anti"))
        parts = self.parts()
        if added or mark is not None:
            self._publish({**parts, **{part: [*parts.get(part, []), path] for part, path in added.items()}}, mark)
        if not added:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*added.values())


def maintained(spark: SparkSession, store_dir: str | None, name: str, schema: T.StructType | str,
               part_by: str | Column | None = None) -> StoredTable:
    """The table ``name`` in a folder of maintained tables; without a folder, a
    new table below the shared checkpoint folder."""
    return StoredTable(spark, f"{store_dir or scratch_path(spark, 'tables')}/{name}", schema, part_by)
