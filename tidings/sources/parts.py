"""Tables that grow by parts and lose rows again, without deleting a file.

A log beside the parts names those that make up the table.  Each change is one
new log entry, so readers see the table before it or after it, and a run that
stops halfway leaves the table as it was.  Folders that the log no longer names
(``unused_parts``) are for the table's owner to delete.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _files(spark: SparkSession, path: str):
    """The file system of ``path``, and ``path`` as it knows it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    files, place = _files(spark, path)
    return files.exists(place)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names below ``path`` in ascending order; none if it doesn't exist."""
    files, place = _files(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(place)) if files.exists(place) else []


class PartTable:
    """The table below ``path``: parts in ``parts/``, log entries in ``log/``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _entry(self) -> tuple[int, list[str]]:
        """The newest log entry: its number and the parts that it names."""
        numbers = [n for n in folder_names(self.spark, f"{self.path}/log") if n.isdigit()]
        if not numbers:
            return 0, []
        text = self.spark.read.text(f"{self.path}/log/{numbers[-1]}", wholetext=True).first()
        return int(numbers[-1]), text[0].split() if text else []

    def parts(self) -> list[str]:
        return self._entry()[1]

    def unused_parts(self) -> list[str]:
        """Stored parts outside the table: replaced ones and those of failed
        or running writes."""
        named = set(self.parts())
        return [p for p in folder_names(self.spark, f"{self.path}/parts") if p not in named]

    def change(self, to: Callable[[list[str]], list[str]]) -> None:
        """Replaces the named parts by ``to(parts)`` in one step.  If another
        writer was first, the change is made on top of theirs."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(_files(self.spark, self.path)[0].getUri(), conf)
        plain = self.spark._sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        while True:
            number, parts = self._entry()
            files, draft = _files(self.spark, f"{self.path}/log/draft-{uuid.uuid4().hex}")
            out = files.create(draft, False)
            out.write(bytearray(" ".join(to(parts)).encode()))
            out.close()
            try:
                context.rename(draft, _files(self.spark, f"{self.path}/log/{number + 1:012d}")[1], plain)
                return
            except Py4JJavaError as error:
                files.delete(draft, False)
                if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                    raise

    def write(self, rows: DataFrame) -> str:
        """Stores a part that is not yet in the table."""
        part = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/parts/{part}")
        return part

    def append(self, rows: DataFrame) -> None:
        part = self.write(rows)
        self.change(lambda parts: [*parts, part])

    def replace(self, rows: DataFrame, old: list[str] | None = None) -> None:
        """Puts ``rows`` in the place of the parts ``old``, or of all that there are."""
        part = self.write(rows)
        self.change(lambda parts: [part, *(p for p in parts if old is not None and p not in old)])

    def read(self, schema: StructType | str, parts: list[str] | None = None) -> DataFrame:
        """The rows of the table, or of some of its parts."""
        parts = self.parts() if parts is None else parts
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/parts/{p}" for p in parts))


def deleted_ids(spark: SparkSession, path: str) -> DataFrame:
    """The ids deleted from the table at ``path``."""
    return PartTable(spark, f"{path}_deleted").read("id bigint")


def delete_ids(ids: DataFrame, path: str) -> int:
    """Deletes rows by ``id`` from the table at ``path`` for all who read it
    through ``without_deleted``, also rows that arrive later.  Returns how many
    ids are newly deleted; with none, nothing is written."""
    spark = ids.sparkSession
    table = PartTable(spark, f"{path}_deleted")
    part = table.write(ids.select("id").where("id IS NOT NULL").distinct().join(
        deleted_ids(spark, path), "id", "left_anti"))
    new = table.read("id bigint", [part]).count()
    if new:
        table.change(lambda parts: [*parts, part])
    return new


def restore_ids(spark: SparkSession, path: str) -> None:
    """Lifts all deletions from the table at ``path``, before it is built anew."""
    marks = PartTable(spark, f"{path}_deleted")
    if marks.parts():
        marks.change(lambda parts: [])


def without_deleted(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` of the table at ``path`` whose ids are not deleted; rows without an id stay."""
    spark = rows.sparkSession
    if not PartTable(spark, f"{path}_deleted").parts():
        return rows
    return rows.join(deleted_ids(spark, path).distinct(), "id", "left_anti").select(*rows.columns)
