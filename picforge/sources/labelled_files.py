"""``labelled_files``: a Spark sink for rows that are files.

    spark.dataSource.register(LabelledFiles)
    df.write.format("labelled_files").mode("append").save("/shared/dataset")

``df`` has the columns ``rel_path`` and ``content``; others are ignored.  Tasks
write their files to a hidden folder under the root, and the commit shows them
under their final names: a job that fails or is stopped leaves none of them
there.  Files that exist are never overwritten; of several rows with one path
one is kept.  Only names pass through the commit, task by task.
"""

from __future__ import annotations

import json
import os
import shutil
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from picforge.operators.files import BAD_PATH, WRITE_ERROR, show_one
from picforge.session import local_path

# Names that the commit shows at once.
SHOWN_TOGETHER = 32


@dataclass
class Staged(WriterCommitMessage):
    """Where one task put its files, and how many."""

    folder: str
    n_files: int


class LabelledFilesWriter(DataSourceWriter):
    def __init__(self, root: str):
        self.root = os.path.abspath(local_path(root))
        self.hidden = os.path.join(self.root, f".{uuid.uuid4().hex}.part")

    def write(self, iterator: Iterator[Row]) -> Staged:
        folder, n = os.path.join(self.hidden, uuid.uuid4().hex), 0
        os.makedirs(folder)
        with open(f"{folder}/names", "w", encoding="utf-8") as names:
            for row in iterator:
                if row["rel_path"] is None or row["content"] is None:
                    continue
                with open(f"{folder}/{n}", "wb") as fh:
                    fh.write(row["content"])
                names.write(json.dumps(row["rel_path"]) + "\n")
                n += 1
        return Staged(folder, n)

    def commit(self, messages: list[Staged | None]) -> None:
        failed = 0
        with ThreadPoolExecutor(SHOWN_TOGETHER) as pool:
            for staged in filter(None, messages):
                with open(f"{staged.folder}/names", encoding="utf-8") as names:
                    paths = map(json.loads, names)
                    shown = pool.map(lambda at: show_one(self.root, at[1], f"{staged.folder}/{at[0]}"),
                                     enumerate(paths))
                    failed += sum(status in (BAD_PATH, WRITE_ERROR) for status in shown)
        self._clean()
        if failed:
            raise OSError(f"{failed} files could not be shown under {self.root}")

    def abort(self, messages: list[Staged | None]) -> None:
        self._clean()

    def _clean(self) -> None:
        """Remove the hidden folder of this write; its name is new and its own."""
        shutil.rmtree(self.hidden, ignore_errors=True)


class LabelledFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "labelled_files"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("files are never overwritten: use mode('append')")
        missing = {"rel_path", "content"} - set(schema.names)
        if missing:
            raise ValueError(f"columns are missing: {', '.join(sorted(missing))}")
        return LabelledFilesWriter(self.options["path"])
