"""Build the arrivals fact continuously against stored lookups.

Each batch stages its new rows (see :mod:`portolan.streaming.staging`), adds members of
the migrant, status, visa and time dimensions that no earlier batch stored (ids are a
function of the member, so they equal a batch build's), and stores the batch's fact rows
resolved against the stored dimensions. The lookups from the slowly changing sources are
built once, before the stream starts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from portolan.plans.fact import FACT_COLUMNS, Lookups, fact_immigration
from portolan.plans.refresh import GROWING, ensure_static_lookups
from portolan.sources.tables import Sources
from portolan.streaming.common import merge_batches, read_arrivals_stream, read_batches, run_until_caught_up, write_batch
from portolan.streaming.staging import stage_batch

FACT = "immigration"
SCHEMA = ", ".join(f"`{name}` {kind}" for name, kind in FACT_COLUMNS)


def _with_new_members(staged: DataFrame, root: str, name: str, batch_id: int) -> DataFrame:
    """Dimension ``name`` with the members that this batch is the first to have, stored as its share."""
    build, key = GROWING[name]
    members, spark = build(staged), staged.sparkSession
    merge_batches(spark, root, name, members.schema, batch_id)
    prior = read_batches(spark, root, name, members.schema, before=batch_id)
    new = write_batch(members.join(prior.select(key), key, "left_anti"), root, name, batch_id)
    return prior.unionByName(new)


def fact_batch(batch: DataFrame, batch_id: int, root: str, static: dict[str, DataFrame]) -> None:
    staged = stage_batch(batch, batch_id, root)
    merge_batches(batch.sparkSession, root, FACT, SCHEMA, batch_id)
    with ThreadPoolExecutor(max_workers=len(GROWING)) as pool:
        growing = dict(zip(GROWING, pool.map(lambda name: _with_new_members(staged, root, name, batch_id), GROWING)))
    lookups = Lookups(
        airport=static["airport"], bridge=static["country_temperature_mapping"], migrant=growing["migrant"],
        status=growing["status"], visa=growing["visa"], state=static["state"], time=growing["time"],
    )
    write_batch(fact_immigration(staged, lookups.checked(count_stored=True)), root, FACT, batch_id)


def stream_fact_immigration(
    sources: Sources, landing_dir: str, root: str, checkpoint_dir: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Resolve everything that landed in ``landing_dir`` into the fact stored under
    ``root``; return the stored fact."""
    spark = sources.spark
    static = ensure_static_lookups(sources, root)
    stream = read_arrivals_stream(spark, landing_dir, max_files_per_trigger)
    run_until_caught_up(stream, lambda df, bid: fact_batch(df, bid, root, static), checkpoint_dir)
    return stored_fact(spark, root)


def stored_fact(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, root, FACT, SCHEMA)
