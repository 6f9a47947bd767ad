"""Staged arrivals split into clean rows and quarantined ones, with what is wrong with each.

One pass over the rows writes both tables, which are published together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.operators.codes import CodedColumn, classify_codes
from portolan.sources.releases import StoredTables

# Coded columns whose codes must be valid ones, by the fault that others are.
_CODED = {"birth_country": ("i94cit", "i94cntyl"), "residence": ("i94res", "i94cntyl"), "port": ("i94port", "i94prtl"), "mode": ("i94mode", "i94model")}
CLEAN, QUARANTINED = "clean", "quarantined"


def with_faults(staged: DataFrame, code_lists: DataFrame) -> DataFrame:
    """``staged`` with ``faults``: codes that aren't valid, a departure before the arrival, an
    age below 0. A missing value is never a fault."""
    columns = [CodedColumn(column, codes, f"__{fault}") for fault, (column, codes) in _CODED.items()]
    marks = {fault: ~F.col(f"__{fault}").isin("valid", "missing") for fault in _CODED}
    marks |= {"departure": F.col("depdate") < F.col("arrdate"), "age": F.col("i94bir") < 0}
    faults = F.filter(F.array(*(F.when(wrong, fault) for fault, wrong in marks.items())), lambda fault: fault.isNotNull())
    return classify_codes(staged, code_lists, columns).withColumn("faults", faults).drop(*(c.output for c in columns))


def quarantine_arrivals(staged: DataFrame, code_lists: DataFrame, root: str) -> DataFrame:
    """Store every staged row under ``root`` as clean or as quarantined, in place of what was
    stored there before; one row per quarantined row and fault."""
    tables = StoredTables(staged.sparkSession, root)
    side = F.when(F.size("faults") > 0, QUARANTINED).otherwise(CLEAN)
    tables.replace("arrivals", with_faults(staged, code_lists), side, tables.parts("arrivals"))
    tables.publish()
    return stored_side(tables, staged, QUARANTINED).select("cicid", "i94yr", "i94mon", F.explode("faults").alias("fault"))


def stored_side(tables: StoredTables, staged: DataFrame, side: str) -> DataFrame:
    """The clean or the quarantined rows as stored, with their ``faults``."""
    schema = staged.select("*", F.array(F.lit("")).alias("faults")).schema
    return tables.read("arrivals", schema, [side])
