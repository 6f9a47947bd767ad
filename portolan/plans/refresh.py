"""Monthly loads into a stored star, and a stored arrivals table merged by record id.

A month is one extract (i94yr, i94mon). Loading it stages its rows with the fixed
incremental column set, appends dimension members not yet stored (an id is a function of
its member, so stored ids never change and a member is never added twice), and replaces
that month's partition of the fact with dynamic partition overwrite, leaving other months
alone. Rows to be written are always computed from the source and from tables other than
the one being replaced, so a load interrupted at any point is repaired by loading the
month again, and loading a month twice changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.dedupe import first_per_key
from portolan.plans import dimensions as dims
from portolan.plans.bridge import bridge_country_temperature
from portolan.plans.fact import Lookups, fact_immigration
from portolan.plans.staging import (
    ARRIVALS_INCREMENTAL,
    stage_airports,
    stage_arrivals,
    stage_arrivals_incremental,
    stage_arrivals_incremental_with_repeats,
    stage_demographics,
    stage_temperatures,
)
from portolan.plans.star import write_and_read
from portolan.plans.warehouse import DECLARED_COLUMNS, EXTRACT, GROWING, STATIC, check_warehouse
from portolan.session import new_work_dir, table_path
from portolan.sources.store import read_stored, sink_parquet, table_exists
from portolan.sources.tables import Sources
from portolan.sources.versions import Parts, published_parts, read_parts, replace_parts

def extract_rows(raw: DataFrame, year: int, month: int) -> DataFrame:
    """Raw rows of one extract; a bare comparison, so it reaches the Parquet scan."""
    return raw.where((F.col("i94yr") == year) & (F.col("i94mon") == month))


def extract_months(raw: DataFrame) -> list[tuple[int, int]]:
    """The extract months present, ascending (one small row per month)."""
    rows = raw.select(F.col("i94yr").try_cast("int").alias("y"), F.col("i94mon").try_cast("int").alias("m")).distinct().collect()
    return sorted((r.y, r.m) for r in rows if r.y is not None and r.m is not None)


def ensure_static_lookups(sources: Sources, root: str) -> dict[str, DataFrame]:
    """Store the lookups built from temperatures, demographics, airports and countries,
    unless a previous load stored them already."""
    spark = sources.spark
    if not all(table_exists(spark, root, name) for name in STATIC):
        temperature = dims.dim_temperature(stage_temperatures(sources.temperatures))
        country = dims.dim_country(sources.countries)
        stored = {
            "airport": sink_parquet(dims.dim_airport(stage_airports(sources.airports)), root, "airport"),
            "temperature": sink_parquet(temperature, root, "temperature"),
            "country": sink_parquet(country, root, "country"),
            "state": sink_parquet(dims.dim_state(stage_demographics(sources.demographics)), root, "state"),
        }
        bridge = bridge_country_temperature(stored["country"], stored["temperature"])
        stored["country_temperature_mapping"] = sink_parquet(bridge, root, "country_temperature_mapping")
        return stored
    return {name: read_stored(spark, root, name) for name in STATIC}


def _append_members(staged: DataFrame, root: str, name: str) -> DataFrame:
    spark = staged.sparkSession
    build, key = GROWING[name]
    members = build(staged)
    if table_exists(spark, root, name):
        stored = read_stored(spark, root, name)
        new = members.join(stored.select(key), key, "left_anti")
        new.write.mode("append").parquet(table_path(root, name))
    else:
        members.write.mode("overwrite").parquet(table_path(root, name))
    return read_stored(spark, root, name)


def append_new_members(staged: DataFrame, root: str) -> dict[str, DataFrame]:
    """Append members of the growing dimensions that are not stored yet; return the
    stored dimensions after the append. The four tables are independent, so their writes
    are submitted as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=len(GROWING)) as pool:
        futures = {name: pool.submit(_append_members, staged, root, name) for name in GROWING}
        return {name: future.result() for name, future in futures.items()}


def refresh_month(sources: Sources, root: str, year: int, month: int) -> None:
    """Load extract (year, month) into the star stored under ``root``."""
    static = ensure_static_lookups(sources, root)
    # Staged once per load and reused by the four member appends and the fact; a lost
    # cached block is recomputed from the month's rows.
    staged = stage_arrivals_incremental(extract_rows(sources.arrivals, year, month)).cache()
    growing = append_new_members(staged, root)
    lookups = Lookups(
        airport=static["airport"], bridge=static["country_temperature_mapping"], migrant=growing["migrant"],
        status=growing["status"], visa=growing["visa"], state=static["state"], time=growing["time"],
    )
    fact = fact_immigration(staged, lookups.checked(count_stored=True), extra=EXTRACT)
    (
        fact.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*EXTRACT)
        .parquet(table_path(root, "immigration"))
    )
    staged.unpersist()


def load_all_months(sources: Sources, root: str) -> list[tuple[int, int]]:
    """Load every extract month of the arrivals table, oldest first."""
    months = extract_months(sources.arrivals)
    for year, month in months:
        refresh_month(sources, root, year, month)
    return months


def stored_fact(spark, root: str) -> DataFrame:
    return read_stored(spark, root, "immigration")


def check_refreshed(sources: Sources, root: str) -> DataFrame:
    """The warehouse's checks over the star stored under ``root``, and for each extract month
    whether the fact has as many rows of it as the staged arrivals."""
    # Two checks count the staged rows; stored with the columns they need, these are cleaned once.
    counted = stage_arrivals(sources.arrivals).select("cicid", *EXTRACT)
    staged = write_and_read(counted, table_path(new_work_dir(sources.spark, "checks"), "staged_arrivals"))
    tables = {name: read_stored(sources.spark, root, name) for name in DECLARED_COLUMNS}
    sides = stored_fact(sources.spark, root).select(*EXTRACT, F.lit(1).alias("n")), staged.where("cicid is not null").select(*EXTRACT, F.lit(-1).alias("n"))
    by_month = sides[0].unionByName(sides[1]).groupBy(*EXTRACT).agg(F.sum("n").cast("bigint").alias("observed"))
    name = F.concat(F.lit("month_count:"), F.concat_ws("-", *EXTRACT))
    months = by_month.select(F.lit("immigration").alias("table_name"), name.alias("check_name"), "observed", (F.col("observed") == 0).alias("passed"))
    return check_warehouse(tables, staged).unionByName(months)


# --- arrivals merged by record id ---------------------------------------------------------------


def _latest(df: DataFrame) -> DataFrame:
    rest = [c for c in df.columns if c not in ("cicid", *EXTRACT)]
    return first_per_key(df.repartition("cicid"), ["cicid"], [*EXTRACT, *rest], descending=EXTRACT)


def merge_month(sources: Sources, root: str, name: str, year: int, month: int) -> None:
    """Merge extract (year, month) into the arrivals table ``name`` under ``root``, keyed by
    cicid: a new id is inserted, a known id keeps whichever version comes from the later
    extract (ties broken by the remaining columns, ascending, NULL last).

    The table is partitioned by extract month. Only the month itself and stored months that
    hold an incoming id are rewritten; a scan of the id column finds them. The new files are
    published together at the end, so a merge that stops half-way changes nothing, and
    repeating it gives the same table. Choosing one row per id also drops exact repeats, so
    whole rows are shuffled once, and only ids to find the months."""
    spark = sources.spark
    incoming = stage_arrivals_incremental_with_repeats(extract_rows(sources.arrivals, year, month))
    parts = published_parts(spark, root, name, EXTRACT)
    if not parts:
        replace_parts(_latest(incoming), root, name, EXTRACT)
        return
    # Read for its ids and again for its rows; on disk, as a month may outgrow memory.
    incoming.persist(StorageLevel.DISK_ONLY)
    try:
        stored = read_parts(spark, root, name, EXTRACT, parts).select("cicid", *EXTRACT)
        held = stored.join(incoming.select("cicid").hint("shuffle_hash"), "cicid", "left_semi").select(*EXTRACT).distinct().collect()
        touched: Parts = {part: parts[part] for part in {tuple(row) for row in held} | {(year, month)} if part in parts}
        rows = incoming
        if touched:
            rows = read_parts(spark, root, name, EXTRACT, touched).select(*incoming.columns).unionByName(incoming)
        replace_parts(_latest(rows), root, name, EXTRACT, touched)
    finally:
        incoming.unpersist()


def merge_all_months(sources: Sources, root: str, name: str) -> list[tuple[int, int]]:
    """Merge every extract month of the arrivals table, oldest first."""
    months = extract_months(sources.arrivals)
    for year, month in months:
        merge_month(sources, root, name, year, month)
    return months


def stored_arrivals(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The merged arrivals table; at least one month must have been merged."""
    return read_parts(spark, root, name, EXTRACT, published_parts(spark, root, name, EXTRACT)).select(*ARRIVALS_INCREMENTAL)
