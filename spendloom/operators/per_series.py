"""Apply a NumPy function to each project's time series in parallel."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from spendloom.functions.money import MONEY
from spendloom.operators.series import COST, DAY, PROJECT
from spendloom.session import spread
from spendloom.sources import schemas

# Takes a series' ascending epoch days and its costs; returns output values keyed by column name.
SeriesFunction = Callable[[np.ndarray, np.ndarray], Mapping[str, object]]

PACKED_SERIES_SCHEMA = (
    f"project_id string, training_days bigint, days array<date>, costs array<{MONEY}>"
)

_SERIES_PER_BATCH = 256


def apply_per_series(
    series_df: DataFrame, func: SeriesFunction, result_schema: str
) -> DataFrame:
    """Return one row per project with its packed series and the ``result_schema`` columns computed by ``func``.

    Each series is packed into one row, so thousands can be transferred to Python in a single Arrow batch.
    """
    points = F.sort_array(
        F.collect_list(F.struct(DAY, F.col(COST).cast(MONEY).alias(COST)))
    )
    packed_df = series_df.groupBy(PROJECT).agg(
        F.count("*").alias("training_days"),
        points[DAY].alias("days"),
        points[COST].alias("costs"),
    )
    arrow_schema = to_arrow_schema(schemas.parse(result_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _SERIES_PER_BATCH):
                chunk = batch.slice(offset, _SERIES_PER_BATCH)
                results = [
                    func(
                        days.values.cast(pa.int32()).to_numpy(),
                        amounts.values.to_numpy(),
                    )
                    for days, amounts in zip(chunk["days"], chunk["amounts"])
                ]
                inputs = chunk.drop_columns(["amounts"])
                outputs = pa.RecordBatch.from_pylist(results, arrow_schema)
                yield pa.RecordBatch.from_arrays(
                    [*inputs.columns, *outputs.columns],
                    [*inputs.schema.names, *arrow_schema.names],
                )

    input_df = spread(packed_df).withColumn(
        "amounts", F.col("costs").cast("array<double>")
    )
    return input_df.mapInArrow(
        process_batches, f"{PACKED_SERIES_SCHEMA}, {result_schema}"
    )
