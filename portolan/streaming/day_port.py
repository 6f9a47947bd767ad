"""Running count of distinct admissions per arrival day and port.

Each batch keeps the (day, port, cicid) triples no earlier batch stored, and records per
(day, port) how many new triples it added. The running count is the sum of those deltas,
so a late row simply adds to its own, earlier day; nothing is dropped for lateness, and
no state beyond the stored triples is needed. Triples are partitioned by arrival month, so
a batch checks only the months it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions.dates import sas_date
from portolan.streaming.common import (
    any_of,
    merge_batches,
    not_stored_yet,
    read_arrivals_stream,
    read_batches,
    run_until_caught_up,
    write_batch,
)

TRIPLES = "day_port_admissions"
DELTAS = "day_port_count_deltas"
TRIPLES_SCHEMA = "arrival_date date, i94port string, cicid bigint, arrival_month string"
DELTAS_SCHEMA = "arrival_date date, i94port string, added bigint"


def _triples(batch: DataFrame) -> DataFrame:
    date = sas_date(F.col("arrdate"))
    return (
        batch.where(F.col("arrdate").isNotNull())
        .select(date.alias("arrival_date"), "i94port", "cicid")
        .withColumn("arrival_month", F.date_format("arrival_date", "yyyy-MM"))
    )


def count_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    spark = batch.sparkSession
    merge_batches(spark, root, TRIPLES, TRIPLES_SCHEMA, batch_id, ("arrival_month",))
    merge_batches(spark, root, DELTAS, DELTAS_SCHEMA, batch_id)
    triples = _triples(batch)
    months = [r.arrival_month for r in triples.select("arrival_month").distinct().collect()]
    in_months = any_of([F.col("arrival_month").eqNullSafe(F.lit(m)) for m in months])
    prior = read_batches(spark, root, TRIPLES, TRIPLES_SCHEMA, before=batch_id).where(in_months)
    stored = write_batch(not_stored_yet(triples, prior), root, TRIPLES, batch_id, ("arrival_month",))
    deltas = stored.groupBy("arrival_date", "i94port").agg(F.count(F.lit(1)).alias("added"))
    write_batch(deltas, root, DELTAS, batch_id)


def stream_arrivals_by_day_port(
    spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Count everything that landed in ``landing_dir``; return the running counts."""
    stream = read_arrivals_stream(spark, landing_dir, max_files_per_trigger)
    run_until_caught_up(stream, lambda df, bid: count_batch(df, bid, root), checkpoint_dir)
    return running_counts(spark, root)


def running_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct admissions per (arrival_date, i94port) so far."""
    return read_batches(spark, root, DELTAS, DELTAS_SCHEMA).groupBy("arrival_date", "i94port").agg(F.sum("added").cast("bigint").alias("arrivals"))
