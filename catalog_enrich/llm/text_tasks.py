"""Running a Python function over every text of a table, inside Spark's tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Texts whose results are gathered before they go back to the JVM.
SLICE_ROWS = 256


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def map_texts(rows: DataFrame, text_col: str, keep: Sequence[str], result: StructType,
              start: Callable[[], Callable[[str], tuple]]) -> DataFrame:
    """Apply a function to every text.

    ``start`` runs once per task and returns the function, which maps a text to
    one value per field of ``result``.  The outcome has two struct columns:
    ``row`` with the ``keep`` columns and ``found`` with the results, so that
    input columns never clash with result names.  A null text is passed as ''.
    """
    packed = rows.select(F.struct(*[F.col(quoted(c)) for c in keep]).alias("row"),
                         F.col(quoted(text_col)).cast("string").alias("text"))
    schema = StructType([packed.schema["row"], StructField("found", result, False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        work, fields = start(), list(to_arrow_schema(result))
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                found = [work(text.as_py() or "") for text in part.column(1)]
                columns = [pa.array([row[i] for row in found], field.type) for i, field in enumerate(fields)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.StructArray.from_arrays(columns, fields=fields)], ["row", "found"])

    return packed.mapInArrow(run, schema)
