"""Atomic commits for directories of Parquet files.

New rows are written once, in their final layout, to a per-transaction staging directory. A manifest
then lists the renames that publish them. Nothing changes until the manifest exists, and once it
does, any job can complete the commit by replaying it.

Replaced files are deleted only if the same job wrote them. All others are moved to ``__replaced``
so that the transaction can be rolled back; the library never deletes from that directory.
"""

from __future__ import annotations

import json
import time
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

from ringledger.sources import files

STAGED = "__staged"
REPLACED = "__replaced"

_READY = "_READY"
_FINISHED = "_FINISHED"


class CommitStep(NamedTuple):
    """A manifest entry: remove ``path`` and, if ``is_staged``, replace it with the staged version."""

    path: str
    is_staged: bool


class TableTransaction:
    """A transaction on the tables under ``root`` that commits if its ``with`` block exits without an error.

    Paths are relative to ``root``. ``own_files`` tracks what the current job has published, mapping
    each directory to its file names.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        own_files: dict[str, set[str]],
        name: str | None = None,
    ) -> None:
        self._spark = spark
        self._root = root
        self._own_files = own_files
        self._name = (
            name
            or f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex}"
        )
        self._folder = f"{root}/{STAGED}/{self._name}"
        self.steps: list[CommitStep] = []

    @classmethod
    def finish_pending(cls, spark: SparkSession, root: str, table_name: str) -> None:
        """Complete any transaction on ``table_name`` that was interrupted mid-commit."""
        for name in files.list_names(spark, f"{root}/{STAGED}"):
            txn = cls(spark, root, {}, name)
            if {table_name, _READY} <= set(files.list_names(spark, txn._folder)):
                for step in json.loads(files.read_text_file(spark, txn.staged(_READY))):
                    txn.apply(CommitStep(*step))
                files.rename(spark, txn.staged(_READY), txn.staged(_FINISHED))

    def __enter__(self) -> TableTransaction:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None and self.steps:
            files.write_text_file(
                self._spark, self.staged("_steps"), json.dumps(self.steps)
            )
            files.rename(self._spark, self.staged("_steps"), self.staged(_READY))
            for step in self.steps:
                self.apply(step)
        self._remove(self._folder)

    def staged(self, path: str) -> str:
        """Return the staging location for the new version of ``path``."""
        return f"{self._folder}/{path}"

    def apply(self, step: CommitStep) -> None:
        """Apply one commit step, skipping it if it has already been applied."""
        source = self.staged(step.path)
        target = f"{self._root}/{step.path}"
        staged_files = files.list_names(self._spark, source) if step.is_staged else []
        if step.is_staged and not staged_files:
            return
        if files.exists(self._spark, target):
            own_files = self._own_files.pop(step.path, None)
            if own_files and own_files == set(files.list_names(self._spark, target)):
                self._remove(target)
            else:
                files.rename(
                    self._spark,
                    target,
                    f"{self._root}/{REPLACED}/{self._name}/{step.path}",
                )
        if step.is_staged:
            files.rename(self._spark, source, target)
            self._own_files[step.path] = set(staged_files)

    def _remove(self, path: str) -> None:
        fs, hadoop_path = files.get_filesystem_and_path(self._spark, path)
        fs.delete(hadoop_path, True)
