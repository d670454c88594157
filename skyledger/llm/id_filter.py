"""A filter of fixed size for rows whose ids are in a large table.

Fetching a few wide rows by a join shuffles all of them. This filter goes to
every task instead and lets those rows through that may be wanted. It has the
same size whatever the number of ids; with very many of them it lets more rows
through, and the join behind it stays right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.shingles import mix

#: 8 MB in every task.
BITS = 1 << 26


def _place(ids: np.ndarray) -> np.ndarray:
    return (mix(ids.astype(np.int64).view(np.uint64)) % np.uint64(BITS)).astype(np.int64)


def maybe_in(ids: DataFrame, column: str) -> Column:
    """Whether a row's ``column`` may be among ``ids`` (one column of whole
    numbers). Always true for those that are, and for null."""
    (name,) = ids.columns
    spark = ids.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(_place(batch.column(0).to_numpy()))
            yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array((np.uint64(1) << (at & 63).astype(np.uint64)).view(np.int64))], ["word", "bits"])

    words = ids.select(F.col(name).cast("long")).where(F.col(name).isNotNull()).mapInArrow(run, "word long, bits long")
    found = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()  # BITS / 64 rows at most
    marks = np.zeros(BITS >> 6, np.int64)
    marks[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    shared = spark.sparkContext.broadcast(marks.view(np.uint64))

    @F.pandas_udf("boolean")
    def inside(values: pd.Series) -> pd.Series:
        at = _place(values.fillna(0).to_numpy(np.int64))
        return pd.Series((shared.value[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool))

    return F.col(column).isNull() | inside(F.col(column).cast("long"))
