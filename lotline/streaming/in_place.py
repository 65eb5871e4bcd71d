"""Use a stored table directly as a file stream source, for jobs that do not depend on arrival order.

Batches are split at file boundaries, so each row is read once and never copied or shuffled. Spark tracks processed
files by name only, so it would double-count the rows of a compacted file and miss rows added to an overwritten one.
Every run therefore validates the table against a file manifest and fails if a known file was modified or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.skew import join_large
from lotline.session import materialize_as_table
from lotline.sources.batch_tables import BatchLog
from lotline.sources.folders import InvalidInputError
from lotline.sources.tables import table_path
from lotline.streaming.landing import (
    MANIFEST_SCHEMA,
    find_first_misplaced_file,
    raise_if_misplaced,
    list_source_files,
)


class InPlaceSource:
    """A source table in a data directory, with a manifest in ``folder`` of the files a stream may have read."""

    def __init__(self, spark: SparkSession, folder: str, data_dir: str, table: str):
        self.spark = spark
        self.table = table
        self.source = table_path(data_dir, table)
        self.manifest = BatchLog(spark, f"{folder}/{table}_manifest", MANIFEST_SCHEMA)

    def has_begun(self) -> bool:
        """Return whether an earlier run has added files to the manifest."""
        return self.manifest.next_batch() > 0

    def can_be_cut(self, min_batches: int, batch_bytes: int) -> bool:
        """Return whether splitting at file boundaries can yield ``min_batches`` batches of at most ``batch_bytes``."""
        file_count, total_bytes, max_file_bytes = (
            self._files().agg(F.count("*"), F.sum("bytes"), F.max("bytes")).first()
        )
        return file_count > 1 and max_file_bytes <= min(
            total_bytes // min_batches, batch_bytes
        )

    def admit(self) -> int:
        """Add new files to the manifest and return their total bytes. Raise if a known file was modified or deleted."""
        current_files = materialize_as_table(self._files())
        known_files = self.manifest.read()
        if (
            changed_file := join_large(
                known_files, current_files, ["file_key"], "left_anti"
            )
            .agg(F.min("file"))
            .first()[0]
        ):
            raise InvalidInputError(
                f"{changed_file} has changed or gone since it was streamed in place. Start again in a new output folder,"
                " with the option to copy if the table's files will be rewritten again."
            )
        new_files = join_large(current_files, known_files, ["file_key"], "left_anti")
        new_bytes, misplaced_file = new_files.agg(
            F.sum("bytes"), find_first_misplaced_file(self.table)
        ).first()
        raise_if_misplaced(misplaced_file)
        if new_bytes:
            self.manifest.append(new_files, self.manifest.next_batch())
        return new_bytes or 0

    def _files(self) -> DataFrame:
        return list_source_files(self.spark, self.source)
