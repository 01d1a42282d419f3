"""Stream a table whose files may be too large for one micro-batch or may be overwritten in place."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troyline.sources.store import Store
from troyline.sources.tables import BYTES_PER_BATCH, SCHEMAS, Tables, nullify_non_finite

# Split even a small backlog into a few batches, so an interruption loses only part of the work.
_MAX_BATCH_FRACTION = 0.45
_MIN_SPLITS = 12
_FILE_METADATA_COLUMNS = ["file_path", "file_size", "file_modification_time"]
_FILE_METADATA_SCHEMA = (
    "file_path string, file_size bigint, file_modification_time timestamp"
)


def read_staged_stream(
    tables: Tables, name: str, store: Store, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the input table ``name`` in micro-batches of at most ``bytes_per_batch``.

    The file stream source never splits a file across batches or reprocesses one. New and modified files are therefore
    first copied to the ``spool`` staging table as smaller files, which are then streamed. All rows of a modified
    file are redelivered, so the consumer must handle duplicates.
    """
    spark = tables.spark
    staging_table = store.table("spool", _FILE_METADATA_SCHEMA)
    source_files = (
        spark.read.format("binaryFile")
        .load(tables.path(name))
        .select("_metadata.*")
        .select(*_FILE_METADATA_COLUMNS)
    )
    pending_files = source_files.join(
        staging_table.read_all(), _FILE_METADATA_COLUMNS, "left_anti"
    )

    def stage_files(folder: str) -> None:
        pending_files.write.parquet(folder)
        files = spark.read.schema(_FILE_METADATA_SCHEMA).parquet(f"{folder}/*.parquet")
        total_bytes, min_mtime = files.agg(
            F.sum("file_size"), F.unix_micros(F.min("file_modification_time"))
        ).first()
        rows = spark.read.schema(SCHEMAS[name]).parquet(tables.path(name))
        recent_rows = rows.filter(
            F.col("_metadata.file_modification_time")
            >= F.timestamp_micros(F.lit(min_mtime))
        )
        new_rows = (
            recent_rows.select("*", "_metadata.*")
            .join(files, _FILE_METADATA_COLUMNS, "left_semi")
            .select(*rows.columns)
        )
        num_splits = _MIN_SPLITS * math.ceil(total_bytes / bytes_per_batch)
        new_rows.write.option(
            "maxRecordsPerFile", new_rows.count() // num_splits + 1
        ).parquet(f"{folder}/pieces")
        staged_bytes = (
            spark.read.format("binaryFile")
            .load(f"{folder}/pieces")
            .agg(F.sum("length"))
            .first()[0]
        )
        staging_table.write_note(folder, staged_bytes)

    if not pending_files.isEmpty():
        staging_table.write_with(stage_files)
    if latest_version := staging_table.latest():
        bytes_per_batch = min(
            bytes_per_batch,
            math.ceil(_MAX_BATCH_FRACTION * staging_table.read_note(latest_version)),
        )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return nullify_non_finite(reader.parquet(f"{staging_table.path}/*/pieces"))
