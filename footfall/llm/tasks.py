"""Helpers for running NumPy code in Spark tasks on batches of bounded size.

Each helper takes a ``work`` function that receives Arrow data and yields zero or more results, each
a list of columns in ``schema`` order.
"""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.arrays import flatten_bytes, chunk_ranges, find_run_offsets
from footfall.sources.files import write_bytes
from footfall.workspace import get_shared_folder

BatchFunction = Callable[[pa.RecordBatch], Iterable[Sequence]]

_contexts_with_package = weakref.WeakSet()


def map_stream(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``work`` to each partition's iterator of record batches."""
    _ship_package(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batch for batch in batches if batch.num_rows):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame, work: BatchFunction, schema: str | StructType
) -> DataFrame:
    """Apply ``work`` to each batch of rows."""
    return map_stream(
        rows, lambda batches: (r for batch in batches for r in work(batch)), schema
    )


def map_texts(
    rows: DataFrame,
    work: BatchFunction,
    schema: str | StructType,
    chunk_bytes: int = 1 << 18,
) -> DataFrame:
    """Apply ``work`` to chunks of rows holding about ``chunk_bytes`` of ``text`` each."""

    def process_chunks(batch: pa.RecordBatch) -> Iterator[Sequence]:
        for start, end in chunk_ranges(flatten_bytes(batch["text"])[1], chunk_bytes):
            yield from work(batch.slice(start, end - start))

    return map_batches(rows, process_chunks, schema)


def map_whole_groups(
    rows: DataFrame, keys: Sequence[str], work: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``work`` to batches of complete groups, sorted by the non-null integer ``keys``.

    The caller must ensure that each group fits in a task's memory.
    """

    def process_complete_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Sequence]:
        buffer = []
        for batch in batches:
            last_group_start = _group_bounds(batch, keys)[-2]
            if last_group_start:
                yield from work(
                    pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
                )
                buffer = []
            buffer.append(batch.slice(last_group_start))
        if buffer:
            yield from work(pa.concat_batches(buffer))

    return map_stream(
        rows.repartition(*keys).sortWithinPartitions(*keys),
        process_complete_groups,
        schema,
    )


def map_groups(
    rows: DataFrame, keys: Sequence[str], work: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``work`` to each group. Much cheaper than ``applyInArrow`` for many small groups."""
    types = to_arrow_schema(StructType.fromDDL(schema)).types

    def process_each_group(batch: pa.RecordBatch) -> Iterator[Sequence]:
        offsets = _group_bounds(batch, keys)
        groups = (
            batch.slice(start, end - start) for start, end in zip(offsets, offsets[1:])
        )
        results = [
            list(map(pa.array, result, types))
            for group in groups
            for result in work(group)
        ]
        if results:
            yield [pa.concat_arrays(chunks) for chunks in zip(*results)]

    return map_whole_groups(rows, keys, process_each_group, schema)


def _group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> list[int]:
    return find_run_offsets(*[batch[key].to_numpy() for key in keys]).tolist()


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those added later."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        pending = [("footfall", resources.files("footfall"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                zip_file.writestr(name, entry.read_bytes())
    path = f"{get_shared_folder(spark)}/footfall-{uuid.uuid4().hex}.zip"
    write_bytes(spark, path, archive.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)
