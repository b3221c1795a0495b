"""Running Python over the texts of a table in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplens.llm.columns import whole_text

#: Characters handed to Python at once; one longer text makes a slice of its own.
SLICE_CHARS = 8_000_000


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows that hold at most SLICE_CHARS bytes of text, or one row."""
    sizes = pc.binary_length(batch.column("text")).to_pylist()
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > SLICE_CHARS:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[list[str]], Sequence]],
    schema: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    also: Sequence[str] = (),
) -> DataFrame:
    """One output row per document: ``id`` and what Python makes of its text.

    ``make()`` runs once per task and returns the function that turns a list of
    texts (and a list per column in ``also``) into the output columns, in the
    order of ``schema``. Missing texts arrive as empty strings.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        whole_text(text_col).alias("text"),
        *[F.col(f"`{c}`").alias(f"also{i}") for i, c in enumerate(also)],
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in _slices(batch):
                texts = part.column("text").to_pylist()
                columns = work(texts, *[part.column(f"also{i}").to_pylist() for i in range(len(also))])
                typed = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, fields)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *typed], names=["id", *fields.names])

    fields = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(run, f"id {kind}, {schema}")
