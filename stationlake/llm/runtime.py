"""Helpers for running vectorized code on Arrow batches and checkpointing long-running jobs."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationlake.session import prepare_session
from stationlake.storage.folders import ScratchFolder

Columns = Mapping[str, Any]

# Intermediate arrays use tens of times as much memory as the input text.
BLOCK_BYTES = 4 * 2**20

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    prepare_session(spark)
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, 2 * BLOCK_BYTES)
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(
        ScratchFolder(spark).keep_file(archive.getvalue(), ".zip")
    )


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def split_text_blocks(
    batch: pa.RecordBatch, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into even blocks of about ``block_bytes`` of ``text``."""
    end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
    if len(end_offsets):
        n_blocks = max(round(end_offsets[-1] / block_bytes), 1)
        boundaries = np.unique(
            np.searchsorted(
                end_offsets, np.linspace(0, end_offsets[-1], n_blocks + 1), "right"
            )
        )
        for start, stop in zip(boundaries, boundaries[1:], strict=False):
            yield batch.slice(start, stop - start)


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterator[Columns]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It must yield named columns matching ``ddl``."""
    prepare_executors(rows.sparkSession)
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.RecordBatch.from_pydict(columns, schema)

    return rows.mapInArrow(process_batches, ddl)


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of rows. The ``text`` column must not contain nulls.

    Columns in ``ddl`` that ``func`` does not return are passed through from the input block.
    """

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for block in split_text_blocks(batch, block_bytes):
            yield {
                **dict(zip(block.column_names, block.columns, strict=True)),
                **func(block),
            }

    return map_batches(rows, process_batch, ddl)


class CheckpointStore(ScratchFolder):
    """A scratch folder for jobs whose accumulated shuffle files would exhaust disk space."""

    def keep(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint a DataFrame and have Spark clean up the shuffle files used to compute it."""
        conf = rows.sparkSession.conf
        previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
        conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().keep(rows, **metrics)
        finally:
            conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
