"""How the corpus operators read documents, shared by all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text that one step of a Python task works on at a time.
SLICE_BYTES = 4 << 20


def text_column(docs: DataFrame, text_col: str) -> Column:
    """The text as a string, with NULL read as the empty text."""
    return F.coalesce(docs[text_col].cast("string"), F.lit(""))


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only ``id`` and ``text``, so no other column can clash with an operator's own."""
    return docs.select(docs[id_col].cast("long").alias("id"), text_column(docs, text_col).alias("text"))


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` bytes of text, one row at least."""
    start, held = 0, 0
    for row, length in enumerate(pc.binary_length(batch[text]).fill_null(0).to_pylist()):
        if held and held + length > size:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += length
    if start < batch.num_rows:
        yield batch.slice(start)


def map_slices(rows: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch],
               schema: str | StructType) -> DataFrame:
    """Apply ``step`` to runs of rows holding a bounded amount of text."""
    def run(batches):
        for batch in batches:
            part = None
            for part in slices(batch):
                yield step(part)
            # The batch goes before the next one comes, and what Arrow held for it goes back to the machine.
            del batch, part
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once for each row.

    A column expression used inside a lambda would be computed again for each
    element that the lambda is applied to.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
