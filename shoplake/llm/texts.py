"""Apply numpy or Python work to whole texts, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shoplake.llm.words import slices


def with_row(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, text and the whole input row as the struct ``row``, so that no column names clash."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.struct(*docs.columns).alias("row"))


def map_texts(docs: DataFrame, make: Callable[[], Callable[..., list[pa.Array]]], schema: str, id_col: str = "doc_id",
              text_col: str = "text", extra: tuple[str, ...] = (), keep: str | None = None) -> DataFrame:
    """One output row per input row: the id as ``doc_id``, then ``schema``'s columns.

    ``make`` runs once per task and returns the function applied to each slice
    of texts (whole texts; a null text comes as an empty one), and to the same
    slices of the columns in ``extra``. The column ``keep`` passes to
    the result as it is. Other columns are not read.
    """
    own = StructType([StructField("doc_id", docs.schema[id_col].dataType), *StructType.fromDDL(schema)])
    if keep:
        own = own.add(keep, docs.schema[keep].dataType)
    names, given = own.names, len(extra)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for lo, texts in slices(batch.column(1)):
                ids, _, *more = (column.slice(lo, len(texts)) for column in batch.columns)
                yield pa.RecordBatch.from_arrays([ids, *work(texts, *more[:given]), *more[given:]], names)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       *extra, *[keep] * bool(keep)).mapInArrow(run, own)


def ragged(parts: list, value_type: pa.DataType) -> pa.Array:
    """List array from one buffer of fixed-width values (bytes) per row."""
    width = value_type.bit_width // 8
    ends = [0]
    for part in parts:
        ends.append(ends[-1] + len(part) // width)
    values = pa.Array.from_buffers(value_type, ends[-1], [None, pa.py_buffer(b"".join(parts))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
