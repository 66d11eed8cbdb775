"""Adding columns computed from whole texts, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_ROWS = 1_000


def annotate(
    docs: DataFrame, text_col: str, kept: list[str], added: T.StructType, compute: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """``row``, a struct of the kept columns, followed by the columns that ``compute`` makes of the texts.

    ``compute`` gets the texts of one Arrow batch and returns an array for each added
    column.  As the kept columns travel in a struct, their names can't clash with the added ones.

    Rows with whole texts are large, so the session is set to hand Python workers fewer at a time.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"]
            row = pa.StructArray.from_arrays([rows.field(c) for c in kept], kept)
            yield pa.RecordBatch.from_arrays([row, *compute(rows.field(text_col))], ["row", *added.names])

    sent = [c for c in docs.columns if c in kept or c == text_col]
    schema = T.StructType([T.StructField("row", T.StructType([docs.schema[c] for c in kept])), *added.fields])
    return docs.select(F.struct(*sent).alias("row")).mapInArrow(run, schema)
