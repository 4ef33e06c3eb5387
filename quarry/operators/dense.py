"""Dense, gap-free row numbers over a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Here the rows are range-partitioned and sorted by Spark, the sorted
result is checkpointed (so partition contents are fixed), each partition's
size is counted (one small row per partition reaches the driver), and a
second pass adds each partition's offset to the row position inside it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def dense_index(df: DataFrame, order: list, out: str = "idx", checkpoint: bool = True) -> DataFrame:
    """``df`` with ``out``: 0, 1, 2, … in ``order`` (which must be a total order)."""
    from quarry.session import shared_root

    shared_root(df.sparkSession)
    ordered = df.orderBy(*order)
    ordered = ordered.checkpoint(eager=True) if checkpoint else ordered
    counts = dict(
        (r["pid"], r["n"])
        for r in ordered.groupBy(F.spark_partition_id().alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    n_parts = ordered.rdd.getNumPartitions()
    offsets = np.zeros(n_parts + 1, dtype=np.int64)
    for pid in range(n_parts):
        offsets[pid + 1] = offsets[pid] + counts.get(pid, 0)

    def run(batches):
        pos = int(offsets[TaskContext.get().partitionId()])
        for b in batches:
            idx = pa.array(np.arange(pos, pos + b.num_rows, dtype=np.int64))
            pos += b.num_rows
            yield pa.RecordBatch.from_arrays(list(b.columns) + [idx], names=list(b.schema.names) + [out])

    schema = StructType(list(ordered.schema.fields) + [StructField(out, LongType(), False)])
    return ordered.mapInArrow(run, schema)
