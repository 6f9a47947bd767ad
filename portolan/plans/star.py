"""Build the whole star from raw sources in one session.

Staged arrivals feed four dimensions and the fact, so they are written once as Parquet in
the shared work folder and read back: each later use is a column-pruned scan instead of a
repeat of the cleaning shuffle. Lookups are broadcast into the fact only when their size
is proven small: by Catalyst's estimate over the stored staged table, or, when that bound
is too coarse (very large inputs), by one pass of approximate member counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from pyspark.sql import functions as F

from portolan.operators.clean import sparse_columns_of
from portolan.operators.lookup import DEFAULT_BROADCAST_BYTES, estimated_bytes
from portolan.plans import bridge as bridge_plan
from portolan.plans import dimensions as dims
from portolan.plans.fact import LOOKUP_NAMES, Lookups, fact_immigration
from portolan.plans.staging import ARRIVALS_TYPES, stage_airports, stage_arrivals, stage_demographics, stage_temperatures
from portolan.session import new_work_dir, table_path
from portolan.sources.tables import Sources

# Staged columns that the dimensions and the fact read.
KEY_COLUMNS = (
    "i94res", "i94cit", "i94port", "i94mode", "i94addr", "i94visa", "arrdate", "depdate", "biryear", "gender",
    "entdepa", "entdepd", "matflag", "visatype", "visapost", "airline", "fltno",
)

def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as Parquet at ``path`` and return the stored table: cuts lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class Star:
    """Lazily built tables of the arrivals star over one set of raw sources."""

    sources: Sources
    work_dir: str | None = None
    # Raw sources that need cleaning for the tables this star will be asked for.
    cleaned: tuple[str, ...] = ("arrivals", "temperatures", "demographics", "airports")

    def __post_init__(self):
        if self.work_dir is None:
            self.work_dir = new_work_dir(self.sources.spark, "star")

    @cached_property
    def sparse(self) -> dict[str, list[str]]:
        """Sparse columns of the four cleaned sources, decided in one Spark job."""
        return sparse_columns_of({name: self.sources.table(name) for name in self.cleaned})

    def clean_arrivals(self) -> DataFrame:
        """Staged arrivals with every column that the star reads, not stored yet."""
        staged = stage_arrivals(self.sources.arrivals, sparse=self.sparse["arrivals"])
        # A key column that is too sparse to stage still has its place in the star, without values.
        absent = {c: F.lit(None).cast(kind) for c, kind in ARRIVALS_TYPES.items() if c in KEY_COLUMNS and c not in staged.columns}
        return staged.withColumns(absent) if absent else staged

    @cached_property
    def staged_arrivals(self) -> DataFrame:
        return write_and_read(self.clean_arrivals(), table_path(self.work_dir, "staged_arrivals"))

    @cached_property
    def staged_temperatures(self) -> DataFrame:
        return stage_temperatures(self.sources.temperatures, sparse=self.sparse["temperatures"])

    @cached_property
    def staged_demographics(self) -> DataFrame:
        return stage_demographics(self.sources.demographics, sparse=self.sparse["demographics"])

    @cached_property
    def staged_airports(self) -> DataFrame:
        return stage_airports(self.sources.airports, sparse=self.sparse["airports"])

    @cached_property
    def migrant(self) -> DataFrame:
        return dims.dim_migrant(self.staged_arrivals)

    @cached_property
    def status(self) -> DataFrame:
        return dims.dim_status(self.staged_arrivals)

    @cached_property
    def visa(self) -> DataFrame:
        return dims.dim_visa(self.staged_arrivals)

    @cached_property
    def time(self) -> DataFrame:
        return dims.dim_time(self.staged_arrivals)

    @cached_property
    def state(self) -> DataFrame:
        return dims.dim_state(self.staged_demographics, grain="row")

    @cached_property
    def state_city(self) -> DataFrame:
        return dims.dim_state(self.staged_demographics, grain="city")

    @cached_property
    def airport(self) -> DataFrame:
        return dims.dim_airport(self.staged_airports)

    @cached_property
    def temperature(self) -> DataFrame:
        return dims.dim_temperature(self.staged_temperatures)

    @cached_property
    def country(self) -> DataFrame:
        return dims.dim_country(self.sources.countries)

    @cached_property
    def bridge(self) -> DataFrame:
        return bridge_plan.bridge_country_temperature(self.country, self.temperature)

    def lookups(self, names: tuple[str, ...] = LOOKUP_NAMES) -> Lookups:
        """The lookups named; the others are None and are not joined."""
        return Lookups(**{name: getattr(self, name) if name in names else None for name in LOOKUP_NAMES})

    def arrival_member_counts(self) -> dict[str, int]:
        """Approximate member counts of the dimensions drawn from staged arrivals, from one
        pass over the stored staged table. Needed only when plan estimates are too coarse
        to prove those dimensions small."""
        staged = self.staged_arrivals
        row = staged.agg(
            F.approx_count_distinct(F.struct("biryear", "gender"), 0.02).alias("migrant"),
            F.approx_count_distinct(F.struct("entdepa", "entdepd", "matflag"), 0.02).alias("status"),
            F.approx_count_distinct(F.struct("i94visa", "visatype", "visapost"), 0.02).alias("visa"),
            F.approx_count_distinct("arrdate", 0.02).alias("time"),
        ).first()
        # Inflate by the estimator's error so the bound holds.
        return {name: int(row[name] * 1.1) + 1 for name in ("migrant", "status", "visa", "time")}

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_resolving()

    def fact_resolving(self, only: tuple[str, ...] | None = None) -> DataFrame:
        """The fact, resolving all lookups or those named in ``only`` plus the lookups whose
        keys may repeat (the bridge and the state lookup), since those can repeat fact rows
        and so change counts. Each lookup is
        broadcast once its size is proven: by Catalyst's estimate where that bound is tight
        enough, else by a count. Growing dimensions share one pass of approximate counts;
        the other lookups (a full outer join's estimate is the product of its sides) are
        cached and counted exactly."""
        names = LOOKUP_NAMES if only is None else tuple(n for n in LOOKUP_NAMES if n in only or n in ROW_MULTIPLYING)
        lookups = self.lookups(names)
        narrow = lookups.narrowed()
        coarse = [n for n in names if estimated_bytes(getattr(narrow, n)) > DEFAULT_BROADCAST_BYTES]
        counts: dict[str, int] = {}
        if any(n in GROWING_LOOKUPS for n in coarse):
            counts.update(self.arrival_member_counts())
        for name in coarse:
            if name not in GROWING_LOOKUPS:
                cached = getattr(lookups, name).cache()
                setattr(lookups, name, cached)
                counts[name] = cached.count()
        return fact_immigration(self.staged_arrivals, lookups.checked(counts), only=names)


# Lookups whose key can repeat, so that joining them can repeat fact rows.
ROW_MULTIPLYING = ("bridge", "state")
# Lookups drawn from staged arrivals, counted together in one pass when needed.
GROWING_LOOKUPS = ("migrant", "status", "visa", "time")
