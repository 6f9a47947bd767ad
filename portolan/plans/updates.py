"""Later deliveries brought into a stored warehouse: new releases of the reference sources,
and further arrivals.

Only what a delivery changes is written: lookups that differ, dimension members not stored
yet, and the parts of the fact that hold rows whose keys may resolve differently. Everything
is published at once, so an update that stops half-way changes nothing, and repeating one
changes nothing either.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.operators.lookup import broadcast_if_small, join_condition
from portolan.plans.bridge import bridge_country_temperature
from portolan.plans.fact import fact_immigration
from portolan.plans.staging import ARRIVALS_INCREMENTAL, stage_arrivals_incremental
from portolan.plans.warehouse import (
    DECLARED_COLUMNS,
    EXTRACT,
    FACT_SCHEMA,
    GROWING,
    STAGED,
    STAGED_SCHEMA,
    extract_part,
    read_table,
    static_lookups,
    stored_lookups,
)
from portolan.session import new_work_dir
from portolan.sources.releases import StoredTables
from portolan.sources.tables import Sources

# Staged column that each lookup is matched on, the lookup's own column, and the keys the fact takes from it.
_MATCHED_ON = {
    "airport": ("i94port", "ident", ("ident",)),
    "country_temperature_mapping": ("i94res", "country_code", ("country_code", "temperature_id")),
    "state": ("i94addr", "state_code", ("state_code",)),
}
_REPORT = "table_name string, rows_before bigint, rows_after bigint, rows_added bigint, rows_removed bigint"


def surplus(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows that one table has more often than the other, with ``surplus``: how many more
    the new one has. NULL equals NULL."""
    columns = old.columns
    counted = old.withColumn("surplus", F.lit(-1)).unionByName(new.select(*columns).withColumn("surplus", F.lit(1)))
    return counted.groupBy(*columns).agg(F.sum("surplus").alias("surplus")).where("surplus != 0")


def _added_and_removed(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    row = surplus(old, new).agg(F.sum(F.greatest("surplus", F.lit(0))), F.sum(F.greatest(-F.col("surplus"), F.lit(0)))).first()
    return row[0] or 0, row[1] or 0


def _with_affected(rows: DataFrame, changed: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``affected``: whether any of their codes is among the changed ones."""
    marks = []
    for name, codes in changed.items():
        marks.append(f"__{name}")
        marked = broadcast_if_small(codes.withColumn(marks[-1], F.lit(True)))
        rows = rows.join(marked, rows[_MATCHED_ON[name][0]] == marked["code"], "left").drop("code")
    return rows.withColumn("affected", reduce(lambda a, b: a | b, (F.col(m).isNotNull() for m in marks))).drop(*marks)


def refresh_reference_data(sources: Sources, root: str) -> DataFrame:
    """Bring the warehouse under ``root`` up to date with the temperatures, countries,
    demographics and airports of ``sources``; rows before and after, added and removed, per table.

    Ids are a function of their members, so members keep them. Fact rows are resolved anew only
    where their port, residence or state gained, lost or changed a lookup row, and parts without
    such rows keep their files. A changed row counts as one added and one removed."""
    tables = StoredTables(sources.spark, root)
    before = {name: read_table(tables, name) for name in DECLARED_COLUMNS}
    counts = {name: df.count() for name, df in before.items()}
    moved = dict.fromkeys(DECLARED_COLUMNS, (0, 0))
    changed: dict[str, DataFrame] = {}

    def bring_in(name: str, new: DataFrame) -> None:
        moved[name] = _added_and_removed(before[name], new)
        if not any(moved[name]):
            return
        stored = tables.replace(name, new)
        if name in _MATCHED_ON:
            _, code, keys = _MATCHED_ON[name]
            rows = surplus(before[name].select(*keys), stored.select(*keys)).select(F.col(code).alias("code"))
            changed[name] = rows.where("code is not null").distinct()

    for name, lookup in static_lookups(sources).items():
        bring_in(name, lookup)
    bring_in("country_temperature_mapping", bridge_country_temperature(read_table(tables, "country"), read_table(tables, "temperature")))
    if changed:
        moved["immigration"] = _resolve_anew(tables, changed)
    if any(map(any, moved.values())):
        tables.publish()
    report = [(name, n, n + moved[name][0] - moved[name][1], *moved[name]) for name, n in counts.items()]
    return sources.spark.createDataFrame(report, _REPORT)


def _resolve_anew(tables: StoredTables, changed: dict[str, DataFrame]) -> tuple[int, int]:
    """Replace the fact rows with changed codes by newly resolved ones; rows added and removed."""
    staged = _with_affected(tables.read(STAGED, STAGED_SCHEMA), changed).where("affected").drop("affected")
    touched = [row.part for row in staged.select(extract_part().alias("part")).distinct().collect()]
    if not touched:
        return 0, 0
    fact = _with_affected(tables.read("immigration", FACT_SCHEMA, touched), changed)
    old, kept = (fact.where(F.col("affected") == side).drop("affected") for side in (True, False))
    new = fact_immigration(staged, stored_lookups(lambda name: read_table(tables, name)), extra=EXTRACT)
    moved = _added_and_removed(old, new)
    if any(moved):
        tables.replace("immigration", kept.unionByName(new), extract_part(), touched)
    return moved


def load_arrivals(root: str, raw: DataFrame) -> DataFrame:
    """Add raw arrivals records to the warehouse under ``root``; the fact rows that this adds,
    with their extract month.

    A record that is stored already, or that comes more than once, is added once. Dimension
    members that the records are the first to have are added; all other rows stay."""
    spark, path = raw.sparkSession, new_work_dir(raw.sparkSession, "incoming")
    stage_arrivals_incremental(raw).withColumn("part", extract_part()).write.parquet(path)
    incoming, tables = spark.read.parquet(path), StoredTables(spark, root)
    held = tables.read(STAGED, STAGED_SCHEMA, [row.part for row in incoming.select("part").distinct().collect()])
    same = join_condition(incoming, held, [(c, c) for c in ARRIVALS_INCREMENTAL if c in incoming.columns], null_safe=True)
    staged = tables.append(STAGED, incoming.join(held, same, "left_anti").drop("part"), extract_part())
    for name, (build, key) in GROWING.items():
        members = build(staged).join(read_table(tables, name).select(key), key, "left_anti")
        tables.append(name, members.select(*(column for column, _ in DECLARED_COLUMNS[name])))
    fact = fact_immigration(staged, stored_lookups(lambda name: read_table(tables, name)), extra=EXTRACT)
    added = tables.append("immigration", fact, extract_part())
    tables.publish()
    return added
