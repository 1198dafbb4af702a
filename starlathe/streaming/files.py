"""Read a directory as a stream and write it to a warehouse table."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starlathe.operators.rejects import reject_columns
from starlathe.schemas import Columns, to_ddl
from starlathe.session import sql_settings
from starlathe.sinks.table import Table
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.delimited import CsvFormat
from starlathe.sources.json_lines import JSON_FILE_GLOBS
from starlathe.sources.lines import Files, Source


@dataclass(frozen=True)
class FileStream:
    """A streaming source over a directory tree. Files must be fully written before they are moved in.

    Micro-batches are limited by ``files_per_batch`` or, if unset, ``bytes_per_batch``. The stream stops after reading
    all available files, which suits scheduled runs, unless ``poll_every`` sets a trigger interval such as "1 minute".
    """

    folder: Source
    files_per_batch: int | None = None
    bytes_per_batch: int = 64 << 30
    poll_every: str | None = None

    def csv(
        self, spark: SparkSession, columns: Columns, csv_format: CsvFormat
    ) -> DataFrame:
        """Stream CSV rows, flagging malformed ones as rejects so that they don't fail the query on every restart."""
        # A truncated row is only detected as malformed if all its fields are parsed.
        validation_options = {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": "_unfit",
            "columnPruning": "false",
        }
        options = csv_format.options | validation_options
        files = Files.of(self.folder)
        parsed_df = (
            self._reader(spark, files)
            .options(**options)
            .csv(files.path, to_ddl({**columns, "_unfit": "string"}))
        )
        reason = F.when(F.col("_unfit").isNotNull(), "bad_row")
        return parsed_df.select(
            *columns,
            *reject_columns(reason, F.col("_unfit"), F.col("_metadata.file_path"))
        )

    def lines(self, spark: SparkSession) -> DataFrame:
        """Stream JSON files as rows of ``file_path`` and raw ``line``."""
        files = Files.of(self.folder, JSON_FILE_GLOBS)
        return (
            self._reader(spark, files)
            .text(files.path)
            .select("_metadata.file_path", F.col("value").alias("line"))
        )

    def run(
        self,
        stream_df: DataFrame,
        warehouse: Warehouse,
        table: Table,
        write_batch: Callable[[DataFrame, int], object],
        settings: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Call ``write_batch`` with each micro-batch's new or updated rows and its batch ID, then return the table.

        On restart, Spark replays the unfinished batch with the same files and batch ID, so ``write_batch`` must be
        idempotent. ``settings`` apply only to this stream.
        """
        warehouse.create(table)
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        with sql_settings(warehouse.spark, settings or {}):
            query = writer.start(checkpointLocation=warehouse.checkpoint_folder(table))
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return warehouse.read(table)

    def _reader(self, spark: SparkSession, files: Files) -> DataStreamReader:
        # By default, Spark ignores a new file whose timestamp is a week older than the latest file it has seen.
        reader = spark.readStream.options(**files.options, maxFileAge="36500d")
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.option("maxBytesPerTrigger", self.bytes_per_batch)
