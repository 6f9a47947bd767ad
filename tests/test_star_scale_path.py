"""The star's fallback for inputs too large for plan estimates to prove lookups small:
approximate member counts for growing dimensions and exact counts of cached lookups."""

from __future__ import annotations

from portolan.operators import lookup as lookup_module
from portolan.plans import star as star_module
from portolan.plans.star import Star
from portolan.sources.tables import Sources


def test_fact_is_unchanged_when_sizes_are_proven_by_counts(spark, sf001, monkeypatch):
    expected = Star(Sources(spark, sf001)).fact
    calls = []
    original = Star.arrival_member_counts

    def counting(self):
        calls.append(1)
        return original(self)

    def unbounded(df):
        return 1 << 62

    monkeypatch.setattr(star_module, "estimated_bytes", unbounded)
    monkeypatch.setattr(lookup_module, "estimated_bytes", unbounded)
    monkeypatch.setattr(Star, "arrival_member_counts", counting)
    fact = Star(Sources(spark, sf001)).fact
    assert calls == [1]
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 7
    assert fact.count() == expected.count()
    assert fact.exceptAll(expected).count() == 0


def test_stored_lookups_are_counted_when_estimates_are_too_large(spark, monkeypatch):
    from portolan.plans import fact as fact_module
    from portolan.plans.fact import Lookups, fact_immigration

    def unbounded(df):
        return 1 << 62

    monkeypatch.setattr(fact_module, "estimated_bytes", unbounded)
    monkeypatch.setattr(lookup_module, "estimated_bytes", unbounded)
    # Made-up rows: one arrival and one-row lookups.
    staged = spark.createDataFrame(
        [(1, 101, None, 1, "P1", 101, "AA", "A", "F", 1980, "F", "G", None, None, 2, "B2", None, 20000)],
        "cicid long, i94res int, depdate int, i94mode int, i94port string, i94cit int, i94addr string, airline string, "
        "fltno string, biryear int, gender string, entdepa string, entdepd string, matflag string, i94visa int, "
        "visatype string, visapost string, arrdate int",
    )
    lookups = Lookups(
        airport=spark.createDataFrame([("P1",)], "ident string"),
        bridge=spark.createDataFrame([(101, 7)], "country_code long, temperature_id long"),
        migrant=spark.createDataFrame([(5, 1980, "F")], "migrant_id long, birth_year int, gender string"),
        status=spark.createDataFrame([(6, "G", None, None)], "status_flag_id long, arrival_flag string, departure_flag string, match_flag string"),
        visa=spark.createDataFrame([(8, 2, "B2", None)], "visa_id long, i94visa int, visatype string, visapost string"),
        state=spark.createDataFrame([("AA",)], "state_code string"),
        time=spark.createDataFrame([(20000,)], "arrdate int"),
    )
    fact = fact_immigration(staged, lookups.checked(count_stored=True))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 7
    row = fact.first()
    assert (row.ident, row.temperature_id, row.migrant_id, row.status_flag_id, row.visa_id, row.state_code, row.arrdate) == (
        "P1", 7, 5, 6, 8, "AA", 20000
    )
