"""The arrivals fact: one row per staged arrival with a record id, keys resolved through
the seven lookups.

Lookups are left joins, so every staged row survives; a key matching several lookup rows
repeats the row. Keys come from the lookup side and are NULL on a miss, while the raw
codes (``i94port``, ``i94res``, ``i94addr``) stay. Migrant, status and visa keys match NULL
to NULL; the others never match NULL. Lookups whose checked size allows it are broadcast,
so the fact is joined map-side without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.operators.lookup import (
    DEFAULT_BROADCAST_BYTES,
    DEFAULT_BROADCAST_ROWS,
    broadcast_if_small,
    estimated_bytes,
    join_lookup,
)

LOOKUP_NAMES = ("airport", "bridge", "migrant", "status", "visa", "state", "time")

FACT_COLUMNS = [
    ("cicid", "bigint"), ("i94res", "int"), ("depdate", "int"), ("i94mode", "int"), ("i94port", "string"),
    ("i94cit", "int"), ("i94addr", "string"), ("airline", "string"), ("fltno", "string"), ("ident", "string"),
    ("country_code", "bigint"), ("temperature_id", "bigint"), ("migrant_id", "bigint"), ("status_flag_id", "bigint"),
    ("visa_id", "bigint"), ("state_code", "string"), ("arrdate", "int"),
]


@dataclass
class Lookups:
    """The lookup tables the fact resolves its keys against."""

    airport: DataFrame | None
    bridge: DataFrame | None
    migrant: DataFrame | None
    status: DataFrame | None
    visa: DataFrame | None
    state: DataFrame | None
    time: DataFrame | None

    def narrowed(self) -> "Lookups":
        """Each lookup cut to the columns the fact joins on and takes; absent ones stay None."""
        cuts = {
            "airport": lambda d: d.select("ident"),
            "bridge": lambda d: d.select("country_code", "temperature_id").where(F.col("country_code").isNotNull()),
            "migrant": lambda d: d.select("migrant_id", "birth_year", "gender"),
            "status": lambda d: d.select("status_flag_id", "arrival_flag", "departure_flag", "match_flag"),
            "visa": lambda d: d.select("visa_id", "i94visa", "visatype", "visapost"),
            "state": lambda d: d.select("state_code"),
            "time": lambda d: d.select("arrdate"),
        }
        return Lookups(**{n: None if getattr(self, n) is None else cuts[n](getattr(self, n)) for n in LOOKUP_NAMES})

    def checked(
        self,
        row_counts: dict[str, int] | None = None,
        max_rows: int = DEFAULT_BROADCAST_ROWS,
        count_stored: bool = False,
    ) -> "Lookups":
        """Narrowed lookups, each marked for broadcast when its size is proven small: by
        the plan's size estimate, or by ``row_counts[name]`` when the caller has one. With
        ``count_stored`` (for lookups read from storage, where counting is cheap) a lookup
        whose estimate is too large is counted."""
        narrow = self.narrowed()
        counts = dict(row_counts or {})
        if count_stored:
            for name in LOOKUP_NAMES:
                df = getattr(narrow, name)
                if df is not None and name not in counts and estimated_bytes(df) > DEFAULT_BROADCAST_BYTES:
                    counts[name] = df.count()
        return Lookups(
            **{
                name: None
                if getattr(narrow, name) is None
                else broadcast_if_small(getattr(narrow, name), max_rows, row_count=counts.get(name))
                for name in LOOKUP_NAMES
            }
        )



# Which lookups resolve which fact keys.
KEYS_BY_LOOKUP = {
    "airport": ("ident",),
    "bridge": ("country_code", "temperature_id"),
    "migrant": ("migrant_id",),
    "status": ("status_flag_id",),
    "visa": ("visa_id",),
    "state": ("state_code",),
    "time": ("arrdate",),
}


def fact_immigration(
    staged: DataFrame, lookups: Lookups, extra: tuple[str, ...] = (), only: tuple[str, ...] | None = None
) -> DataFrame:
    """Resolve the fact's keys; ``extra`` staged columns (such as the extract year and
    month) are carried after the declared columns.

    ``only`` names the lookups to resolve when a query needs just some keys; the others
    are left out of the result. Leaving out a lookup whose key is unique (every dimension
    but the bridge and the state lookup) never changes the fact's rows."""
    wanted = {name for name in (LOOKUP_NAMES if only is None else only) if getattr(lookups, name) is not None}
    fact = staged.where(F.col("cicid").isNotNull()).select(
        "cicid", "i94res", "depdate", "i94mode", "i94port", "i94cit", "i94addr", "airline", "fltno",
        "biryear", "gender", "entdepa", "entdepd", "matflag", "i94visa", "visatype", "visapost",
        F.col("arrdate").alias("__arrdate"), *extra,
    )
    if "airport" in wanted:
        fact = join_lookup(fact, lookups.airport, [("i94port", "ident")], ["ident"])
    if "bridge" in wanted:
        fact = join_lookup(fact, lookups.bridge, [("i94res", "country_code")], ["country_code", "temperature_id"])
    if "migrant" in wanted:
        fact = join_lookup(fact, lookups.migrant, [("biryear", "birth_year"), ("gender", "gender")], ["migrant_id"], null_safe=True)
    if "status" in wanted:
        fact = join_lookup(
            fact, lookups.status,
            [("entdepa", "arrival_flag"), ("entdepd", "departure_flag"), ("matflag", "match_flag")],
            ["status_flag_id"], null_safe=True,
        )
    if "visa" in wanted:
        fact = join_lookup(
            fact, lookups.visa, [("i94visa", "i94visa"), ("visatype", "visatype"), ("visapost", "visapost")], ["visa_id"], null_safe=True
        )
    if "state" in wanted:
        fact = join_lookup(fact, lookups.state, [("i94addr", "state_code")], ["state_code"])
    if "time" in wanted:
        fact = join_lookup(fact, lookups.time, [("__arrdate", "arrdate")], ["arrdate"])
    resolved = {key for name in wanted for key in KEYS_BY_LOOKUP[name]}
    keys = {key for keys in KEYS_BY_LOOKUP.values() for key in keys}
    return fact.select(*[name for name, _ in FACT_COLUMNS if name not in keys or name in resolved], *extra)
