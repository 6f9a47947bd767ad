"""Tables under one root that change together.

Each write goes to a folder of its own. A catalogue names the folders that make up every
table; it is one small file, written last, and readers follow the newest whose write was
committed. So ten tables switch at once, and a load that stops at any point leaves all of
them as they were. A table may be cut into parts, such as months, which are replaced one by
one. Folders no longer named stay on disk for readers that still use them. A root takes one
writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from portolan.sources.versions import committed_folders

_WHOLE = ""
_CATALOGUE = "table string, part string, folder string"


class StoredTables:
    """The tables last published under ``root``, and changes to them that only this object sees before :meth:`publish`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._newest = max(committed_folders(spark, f"{self.root}/catalogue"), default=None)
        self._folders: dict[str, dict[str, list[str]]] = {}
        if self._newest:
            for table, part, folder in spark.read.schema(_CATALOGUE).parquet(f"{self.root}/catalogue/{self._newest}").collect():
                self._folders.setdefault(table, {}).setdefault(part, []).append(folder)

    def __contains__(self, name: str) -> bool:
        return name in self._folders

    def parts(self, name: str) -> dict[str, list[str]]:
        """The parts of table ``name``, and the folders of each."""
        return self._folders.get(name, {})

    def read(self, name: str, schema: StructType | str, parts: Iterable[str] | None = None) -> DataFrame:
        """Table ``name``, or only some parts of it."""
        held = self.parts(name)
        return self._read([folder for part in (held if parts is None else parts) for folder in held.get(part, ())], schema)

    def replace(self, name: str, df: DataFrame, part: Column | None = None, parts: Iterable[str] = ()) -> DataFrame:
        """Store ``df`` in place of the table, or given ``part``, in place of ``parts`` and those it has rows of.

        ``df`` may read the table itself. Returns what was stored."""
        written = self._write(name, df, part)
        kept = {} if part is None else {p: f for p, f in self.parts(name).items() if p not in set(parts)}
        self._folders[name] = kept | {p: [folder] for p, folder in written.items()}
        return self._read(list(written.values()), df.schema)

    def append(self, name: str, df: DataFrame, part: Column | None = None) -> DataFrame:
        """Add the rows of ``df`` to the table; returns them as stored."""
        written = self._write(name, df, part)
        for p, folder in written.items():
            held = self._folders.setdefault(name, {})
            held[p] = [*held.get(p, ()), folder]
        return self._read(list(written.values()), df.schema)

    def publish(self) -> None:
        """Make the tables as this object has them the ones that everybody reads."""
        number = int(self._newest.split("-")[0]) + 1 if self._newest else 1
        rows = [(t, p, folder) for t, parts in self._folders.items() for p, folders in parts.items() for folder in folders]
        name = f"{number:012d}-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame(rows, _CATALOGUE).coalesce(1).write.parquet(f"{self.root}/catalogue/{name}")
        self._newest = name

    def _write(self, name: str, df: DataFrame, part: Column | None) -> dict[str, str]:
        """Write ``df`` to a new folder; the folder of each part, relative to the root."""
        folder = f"data/{name}/{uuid.uuid4().hex}"
        if part is None:
            df.write.parquet(f"{self.root}/{folder}")
            return {_WHOLE: folder}
        df.withColumn("part", part).write.partitionBy("part").parquet(f"{self.root}/{folder}")
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        path = hadoop.Path(f"{self.root}/{folder}")
        listed = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        names = [status.getPath().getName() for status in listed if status.isDirectory()]
        return {n.removeprefix("part="): f"{folder}/{n}" for n in names if n.startswith("part=")}

    def _read(self, folders: list[str], schema: StructType | str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{folder}" for folder in folders))
