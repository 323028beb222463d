"""Replay archived tables through a streaming job, to backfill its tables or to test it."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.sources.parallel import run_in_parallel
from pricelens.streaming.job import StreamingJob


def split_in_order(
    df: DataFrame, order_key: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into similarly sized, consecutive ranges of the integer ``order_key``."""
    fractions = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.agg(F.percentile_approx(order_key, fractions)).first()[0]
        if fractions
        else []
    )
    batches, remaining_df = [], df
    for boundary in boundaries or [0] * len(fractions):
        batches.append(remaining_df.filter(order_key <= boundary))
        remaining_df = df.filter(order_key > boundary)
    return [*batches, remaining_df]


def replay(
    job: StreamingJob, batches_by_table: Mapping[str, list[DataFrame]]
) -> DataFrame:
    """Process each input table's batches in order and return the job's result.

    The job is restarted for each batch, so every batch after the first resumes from a checkpoint.
    """
    input_dir = f"{job.location}/inbox"
    for batch_dfs in zip(*batches_by_table.values(), strict=True):
        writes = (
            partial(df.write.parquet, f"{input_dir}/{table}", mode="append")
            for table, df in zip(batches_by_table, batch_dfs, strict=True)
        )
        run_in_parallel(job.spark, *writes)
        job.start(input_dir).awaitTermination()
    return job.result()
