"""Group-wise work on sorted partitions, streamed, with many small groups in one call."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def map_sorted_groups(df: DataFrame, key: str, work: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Call ``work`` on tables that hold whole groups of equal ``key``, ordered by ``key``.

    ``key`` is a non-null long.  A task holds one Arrow batch and the group that it ends in.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch[key].to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if waiting and (last or waiting[-1][key][-1].as_py() != keys[0]):
                yield work(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting = []
            elif last:
                yield work(pa.Table.from_batches([batch.slice(0, last)]))
            waiting.append(batch.slice(last))
        if waiting:
            yield work(pa.Table.from_batches(waiting))

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)
