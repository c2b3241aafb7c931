"""Storage for typed records and quarantined lines loaded from input files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from leafline import storage
from leafline.operators.lookup import SizedTable
from leafline.sinks.batch_log import BatchLog
from leafline.sources.layout import FileLayout
from leafline.sources.lines import (
    get_header_candidates,
    list_files,
    read_lines_from_files,
)
from leafline.sources.records import validate_records

QUARANTINE_FIELDS = ("line_text", "reason", "field_name", "field_text")
FILES_PER_COMMIT = 50_000


class RecordStore:
    """A typed table, a quarantine table and a list of processed files, committed atomically.

    Every line after line 1 of a file goes to exactly one of the two tables. Lines are parsed only
    once: a single write partitions them into ``outcome=loaded`` and ``outcome=quarantined``.
    """

    def __init__(self, spark: SparkSession, path: str, layout: FileLayout) -> None:
        self.spark = spark
        self.log = BatchLog(spark, path)
        self.layout = layout

    def load_new_files(
        self, path: str, files_per_commit: int = FILES_PER_COMMIT
    ) -> None:
        """Load all unprocessed files at ``path``. A file must be complete when it appears there.

        Files are committed in batches, so an interruption loses only the work on the current batch.
        """
        input_files = list_files(self.spark, path)
        while True:
            n_commits = len(self.log.batches())
            pending_files = (
                input_files.join(self.files(), "file_id", "left_anti")
                if n_commits
                else input_files
            )
            with storage.scratch_scope(self.spark):
                batch = SizedTable.of(
                    pending_files.orderBy("file_id").limit(files_per_commit)
                )
                if batch.n_rows:
                    self._commit(
                        f"load-{n_commits}",
                        read_lines_from_files(self.spark, path, batch),
                        batch.rows,
                    )
            if batch.n_rows < files_per_commit:
                return

    def append(self, batch_name: str, lines: DataFrame) -> None:
        """Load ``lines`` atomically as batch ``batch_name``. Nothing is committed if the job is interrupted."""
        self._commit(
            batch_name, lines, get_header_candidates(lines).select("file_id").distinct()
        )

    def records(self) -> DataFrame:
        """Return one row per loaded line, with its file ID, line number and typed fields."""
        return self._read(
            "lines/outcome=loaded",
            StructType(self._key_schema().fields + self.layout.schema.fields),
        )

    def quarantine(self) -> DataFrame:
        """Return one row per rejected line, with its file ID, line number, raw text and rejection reason."""
        schema = self._key_schema()
        for name in QUARANTINE_FIELDS:
            schema.add(name, "string")
        return self._read("lines/outcome=quarantined", schema)

    def files(self) -> DataFrame:
        """Return the processed files, including header-only files."""
        return self._read("files", self._key_schema()[:1]).distinct()

    def account(self, *extra_aggs: Column) -> DataFrame:
        """Return ``n_loaded``, ``n_rejected`` and any ``extra_aggs`` per file, computed from the stored tables."""
        combined_df = (
            self.records()
            .withColumn("_is_loaded", lit(True))
            .unionByName(
                self.quarantine().selectExpr("file_id", "false AS _is_loaded"),
                allowMissingColumns=True,
            )
            .unionByName(self.files(), allowMissingColumns=True)
        )
        return combined_df.groupBy("file_id").agg(
            expr("count_if(_is_loaded) AS n_loaded"),
            expr("count_if(NOT _is_loaded) AS n_rejected"),
            *extra_aggs,
        )

    def _commit(self, batch_name: str, lines: DataFrame, files: DataFrame) -> None:
        outcome = expr("if(reason IS NULL, 'loaded', 'quarantined')")
        validated_df = validate_records(lines, self.layout).withColumns(
            {
                "outcome": outcome,
                "line_text": expr("if(reason IS NULL, NULL, line_text)"),
            }
        )
        with self.log.writing(batch_name) as folder:
            validated_df.write.partitionBy("outcome").parquet(f"{folder}/lines")
            files.write.parquet(f"{folder}/files")

    def _key_schema(self) -> StructType:
        """Return the line key schema. ``file_id`` is numeric if the source is a table of lines, and a URI otherwise."""
        manifest_paths = self.log.parts("files")
        file_id_schema = (
            self.spark.read.parquet(manifest_paths[0]).schema
            if manifest_paths
            else StructType().add("file_id", "long")
        )
        return StructType(list(file_id_schema)).add("line_no", "long")

    def _read(self, subpath: str, schema: StructType) -> DataFrame:
        folders = [
            folder
            for folder in self.log.parts(subpath)
            if storage.exists(self.spark, folder)
        ]
        return storage.read_folders(self.spark, folders, schema)
