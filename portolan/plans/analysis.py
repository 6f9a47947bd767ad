"""Questions answered over the star and over staged arrivals.

The climate and trend queries aggregate the fact before joining anything to it, so the large
side is reduced by a map-side partial aggregation and only counts meet the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.dates import parse_mmddyyyy, parse_yyyymmdd, sas_date
from portolan.operators.codes import CodedColumn, classify_codes, decode_codes, usable_codes

# Visa categories of i94visa; the code lists carry them only inside a comment.
VISA_CATEGORIES = {1: "Business", 2: "Pleasure", 3: "Student"}


def climate_by_destination(fact: DataFrame, bridge: DataFrame, state: DataFrame) -> DataFrame:
    """Arrivals per home country and destination state, with the country's temperature and
    the state's demographics. Pairs whose state is not in ``state`` are dropped; a country
    with no temperature stays with NULL temperature columns."""
    counts = (
        fact.where(F.col("country_code").isNotNull() & F.col("state_code").isNotNull())
        .groupBy("country_code", "temperature_id", "state_code")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    names = bridge.where(F.col("country_code").isNotNull()).select("country_code", "country").distinct()
    temps = bridge.where(F.col("temperature_id").isNotNull()).select("temperature_id", "average_temperature").distinct()
    states = state.select("state_code", "state", "median_age", "total_population", "foreign_born")
    joined = counts.join(names, "country_code", "left").join(temps, "temperature_id", "left").join(states, "state_code", "inner")
    return joined.select(
        "country_code", "country", "temperature_id", "average_temperature", "state_code", "state",
        "median_age", "total_population", "foreign_born", F.col("arrivals").cast("bigint"),
    )


def climate_correlation(fact: DataFrame, visa: DataFrame, bridge: DataFrame, state: DataFrame) -> DataFrame:
    """Per visa category: arrivals used and the Pearson correlation, over arrivals, of home
    temperature with the destination state's foreign-born share. NULL with fewer than two
    arrivals or when either side does not vary."""
    keys = ("visa_id", "country_code", "temperature_id", "state_code")
    keyed = fact.where(F.col("visa_id").isNotNull() & F.col("temperature_id").isNotNull() & F.col("state_code").isNotNull())
    rows = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    temps = bridge.where(F.col("country_code").isNotNull() & F.col("temperature_id").isNotNull()).select(
        "country_code", "temperature_id", F.col("average_temperature").alias("x")
    )
    shares = state.select("state_code", F.try_divide(F.col("foreign_born"), F.col("total_population")).alias("y"))
    cats = visa.select("visa_id", "i94visa")
    joined = (
        rows.join(shares, "state_code", "inner")
        .join(temps, ["country_code", "temperature_id"], "left")
        .join(cats, "visa_id", "left")
    )
    joined = joined.groupBy("i94visa", "x", "y").agg(F.sum("n").alias("n")).withColumn("w", F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), F.col("n")))
    same_visa = Window.partitionBy("i94visa")
    away = {c: F.col(c) - F.sum(F.col("w") * F.col(c)).over(same_visa) / F.sum("w").over(same_visa) for c in ("x", "y")}
    centred = joined.select("i94visa", "n", "w", "x", "y", away["x"].alias("dx"), away["y"].alias("dy"))
    grouped = centred.groupBy("i94visa").agg(
        F.sum("n").alias("arrivals"),
        F.sum(F.col("w") * F.col("dx") * F.col("dy")).alias("xy"),
        F.sum(F.col("w") * F.col("dx") * F.col("dx")).alias("xx"),
        F.sum(F.col("w") * F.col("dy") * F.col("dy")).alias("yy"),
        *(F.min(F.when(F.col("w").isNotNull(), F.col(c))).alias(f"{c}_low") for c in ("x", "y")),
        *(F.max(F.when(F.col("w").isNotNull(), F.col(c))).alias(f"{c}_high") for c in ("x", "y")),
    )
    varies = (F.col("x_low") < F.col("x_high")) & (F.col("y_low") < F.col("y_high"))
    correlation = F.when(varies, F.col("xy") / F.sqrt(F.col("xx") * F.col("yy")))
    return grouped.select("i94visa", F.col("arrivals").cast("bigint"), correlation.alias("correlation"))


def arrival_trends(fact: DataFrame, time: DataFrame, visa: DataFrame) -> DataFrame:
    """Arrivals per calendar year and month of arrival and per visa category; late rows
    count in the month they arrived. NULLs group together."""
    counts = fact.groupBy("arrdate", "visa_id").agg(F.count(F.lit(1)).alias("n"))
    joined = counts.join(time.select("arrdate", "year", "month"), "arrdate", "left").join(
        visa.select("visa_id", "i94visa"), "visa_id", "left"
    )
    return joined.groupBy("year", "month", "i94visa").agg(F.sum("n").cast("bigint").alias("arrivals"))


def star_example_query(
    fact: DataFrame, country: DataFrame, temperature: DataFrame, migrant: DataFrame, state: DataFrame, visa: DataFrame
) -> DataFrame:
    """Arrivals joined through the fact's keys to country, temperature, migrant, state and
    visa; only fact rows whose five keys all find their rows."""
    joined = (
        fact.select("cicid", "country_code", "temperature_id", "migrant_id", "state_code", "visa_id")
        .join(country.select("country_code", "country"), "country_code")
        .join(temperature.select("temperature_id", "average_temperature"), "temperature_id")
        .join(migrant.select("migrant_id", "birth_year", "gender"), "migrant_id")
        .join(state.select("state_code", "state"), "state_code")
        .join(visa.select("visa_id", "i94visa", "visatype"), "visa_id")
    )
    return joined.select(
        "cicid", "country_code", "country", "temperature_id", "average_temperature", "migrant_id", "birth_year",
        "gender", "state_code", "state", "visa_id", "i94visa", "visatype",
    )


def _stay(staged: DataFrame):
    return F.col("depdate") - F.col("arrdate")


def stay_length_by_visa(staged: DataFrame) -> DataFrame:
    """Per visa category: arrivals, departures recorded, impossible stays (departure before
    arrival) and the mean stay in days over possible stays."""
    stay = _stay(staged)
    possible = F.col("arrdate").isNotNull() & F.col("depdate").isNotNull() & (F.col("depdate") >= F.col("arrdate"))
    return staged.groupBy("i94visa").agg(
        F.count(F.lit(1)).cast("bigint").alias("arrivals"),
        F.count("depdate").cast("bigint").alias("departed"),
        F.count_if(F.col("depdate") < F.col("arrdate")).cast("bigint").alias("negative_stays"),
        F.avg(F.when(possible, stay)).alias("mean_stay_days"),
    )


def stay_length_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per visa category: possible stays counted, and approximate median and 90th
    percentile of stay length in days (rank error at most 1/accuracy of the group)."""
    used = staged.where(
        F.col("arrdate").isNotNull() & F.col("depdate").isNotNull() & (F.col("depdate") >= F.col("arrdate"))
    ).select("i94visa", _stay(staged).alias("stay"))
    grouped = used.groupBy("i94visa").agg(
        F.count(F.lit(1)).cast("bigint").alias("stays"),
        F.percentile_approx("stay", [0.5, 0.9], accuracy).alias("__q"),
    )
    return grouped.select(
        "i94visa", "stays", F.col("__q")[0].cast("int").alias("median_stay"), F.col("__q")[1].cast("int").alias("p90_stay")
    )


def stay_length_by_port(staged: DataFrame) -> DataFrame:
    """Per port of entry, as written: arrivals, recorded departures and the exact median stay
    in days over possible stays. The median keeps one count per distinct number of days."""
    possible = F.col("depdate") >= F.col("arrdate")
    return staged.groupBy("i94port").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count("depdate").alias("departed"),
        F.median(F.when(possible, _stay(staged))).alias("median_stay_days"),
    )


def latest_extract_end(arrivals: DataFrame) -> DataFrame:
    """The last day of the latest extract month: one row, ``day``."""
    month = F.make_date(F.col("i94yr").cast("int"), F.col("i94mon").cast("int"), F.lit(1))
    return arrivals.agg(F.last_day(F.max(month)).alias("day"))


def overstays_by_country(latest: DataFrame, countries: DataFrame, today: DataFrame) -> DataFrame:
    """Per country of residence and visa category, whether visitors kept to their admitted period.

    ``latest`` has one row per record id, ``today`` one date. Each record counts once: without
    a limit, left in time, left late, overdue, or still allowed to stay. A departure before the
    arrival counts as none. Records are counted before the country's name is joined."""
    until = parse_mmddyyyy(F.col("dtaddto")) if "dtaddto" in latest.columns else F.lit(None).cast("date")
    left = F.when(F.col("arrdate").isNull() | (F.col("depdate") >= F.col("arrdate")), sas_date(F.col("depdate")))
    dated = latest.select("i94res", "i94visa", until.alias("until"), left.alias("left"))
    limited, gone, now = F.col("until").isNotNull(), F.col("left").isNotNull(), today.scalar()
    counts = dated.groupBy("i94res", "i94visa").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(~limited).alias("no_limit"),
        F.count_if(limited & gone & (F.col("left") <= F.col("until"))).alias("left_in_time"),
        F.count_if(limited & gone & (F.col("left") > F.col("until"))).alias("left_late"),
        F.count_if(limited & ~gone & (F.col("until") < now)).alias("overdue"),
        F.count_if(limited & ~gone & (F.col("until") >= now)).alias("still_allowed"),
    )
    names = countries.groupBy("country_code").agg(F.min("country").alias("country"))
    named = counts.join(names, counts["i94res"] == names["country_code"], "left")
    return named.select("i94res", "i94visa", "country", *counts.columns[2:])


def late_rows_by_extract(staged: DataFrame) -> DataFrame:
    """Per extract (i94yr, i94mon): rows, rows that arrived before the extract's month,
    and the largest number of days such an arrival precedes the month's first day."""
    valid_month = F.col("i94mon").between(1, 12) & F.col("i94yr").between(1, 9999)
    month_start = F.when(valid_month, F.make_date(F.col("i94yr"), F.col("i94mon"), F.lit(1)))
    arrival = sas_date(F.col("arrdate"))
    late = arrival < month_start
    return staged.groupBy("i94yr", "i94mon").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.max(F.when(late, F.datediff(month_start, arrival))).cast("int").alias("max_days_late"),
    )


def parse_text_dates(staged: DataFrame) -> DataFrame:
    """Filing date (``YYYYMMDD``) and admitted-until date (``MMDDYYYY``) as dates; bad text
    gives NULL."""
    def text(name):
        return F.col(name) if name in staged.columns else F.lit(None).cast("string")

    return staged.select(
        "cicid", parse_yyyymmdd(text("dtadfile")).alias("filed_date"), parse_mmddyyyy(text("dtaddto")).alias("admitted_until")
    )


# Coded arrivals columns and the lists that decode them.
DECODED_COLUMNS = [
    CodedColumn("i94res", "i94cntyl", "residence"),
    CodedColumn("i94port", "i94prtl", "port"),
    CodedColumn("i94mode", "i94model", "mode"),
    CodedColumn("i94addr", "i94addrl", "state", catch_all="99"),
]

CLASSIFIED_COLUMNS = [
    CodedColumn("i94cit", "i94cntyl", "i94cit"),
    CodedColumn("i94res", "i94cntyl", "i94res"),
    CodedColumn("i94port", "i94prtl", "i94port"),
    CodedColumn("i94mode", "i94model", "i94mode"),
    CodedColumn("i94addr", "i94addrl", "i94addr"),
]


def visa_category(code) -> F.Column:
    mapping = F.create_map(*[item for k, v in VISA_CATEGORIES.items() for item in (F.lit(k), F.lit(v))])
    return F.element_at(mapping, code.try_cast("int"))


def arrivals_decoded(staged: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Labels for each staged arrival's coded columns; unlisted states take the catch-all."""
    coded = staged.select("cicid", "i94res", "i94port", "i94mode", "i94addr", "i94visa")
    decoded = decode_codes(coded, code_lists, DECODED_COLUMNS)
    return decoded.select("cicid", "residence", "port", "mode", "state", visa_category(F.col("i94visa")).alias("visa_category"))


def code_validity_report(staged: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Arrivals per coded column and class of code: valid, invalid, collapsed, unassigned,
    unlisted or missing."""
    coded = staged.select(*[c.column for c in CLASSIFIED_COLUMNS])
    classes = classify_codes(coded, code_lists, [CodedColumn(c.column, c.list_name, f"__class_{c.column}") for c in CLASSIFIED_COLUMNS])
    stacked = classes.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c.column).alias("column_name"), F.col(f"__class_{c.column}").alias("code_class")) for c in CLASSIFIED_COLUMNS]
            )
        ).alias("cell")
    ).select("cell.column_name", "cell.code_class")
    return stacked.groupBy("column_name", "code_class").agg(F.count(F.lit(1)).cast("bigint").alias("arrivals"))


def country_lookup_from_labels(code_lists: DataFrame) -> DataFrame:
    """Residence-code lookup from the country list's usable entries."""
    usable = usable_codes(code_lists, "i94cntyl")
    return usable.select(F.col("code").try_cast("bigint").alias("country_code"), F.col("label").alias("country"))


def arrivals_by_port_and_mode(staged: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Arrivals per port of entry and travel mode, with both codes' labels. Rows are
    counted per code pair first (map-side partial aggregation absorbs a port holding a
    large share of arrivals), and only the small result is labelled."""
    counts = staged.groupBy("i94port", "i94mode").agg(F.count(F.lit(1)).cast("bigint").alias("arrivals"))
    labelled = decode_codes(
        counts, code_lists, [CodedColumn("i94port", "i94prtl", "port"), CodedColumn("i94mode", "i94model", "mode")]
    )
    return labelled.select("i94port", "port", "i94mode", "mode", "arrivals")


def visitors_present_by_day(records: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Arrivals, departures, and visitors present or without a departure, per day and destination state.

    Every record becomes an arrival and, if it has one, a departure. They are counted per day,
    and running sums over the days give who is there, so no record meets the days of its stay.
    A state has a row for every day from the first arrival of all to the last. Unlisted states
    count as 99, and a departure before the arrival as none."""
    left = F.col("depdate") >= F.col("arrdate")
    arrival = F.struct(F.col("arrdate").alias("on"), F.lit(1).alias("arrived"), F.lit(0).alias("departed"), F.when(left, 0).otherwise(1).alias("stayed"))
    departure = F.struct(F.col("depdate").alias("on"), F.lit(0).alias("arrived"), F.lit(1).alias("departed"), F.lit(0).alias("stayed"))
    moves = records.where("arrdate is not null").select("i94addr", F.inline(F.when(left, F.array(arrival, departure)).otherwise(F.array(arrival))))
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("arrived", "departed", "stayed")]
    # A row per code and day is small, and both the range of days and the counts are drawn from it.
    by_code = moves.groupBy("i94addr", "on").agg(*sums).cache()

    listed = code_lists.where("list_name = 'i94addrl'").select(F.col("code").alias("listed"))
    code = F.when(F.col("i94addr").isNotNull(), F.coalesce("listed", F.lit("99")))
    counts = by_code.join(listed, by_code["i94addr"] == listed["listed"], "left").groupBy(code.alias("state_code"), "on").agg(*sums)

    first, last = by_code.where("arrived > 0").agg(F.min("on"), F.max("on")).first()
    if first is None:
        first, last = 0, -1
    # Days without movement join as zeros; departures after the last day are left out.
    days = F.array(*map(F.lit, ())) if last < first else F.sequence(F.lit(first), F.lit(last))
    calendar = counts.select("state_code").distinct().select("state_code", F.explode(days.cast("array<int>")).alias("on"))
    zeros = [F.lit(0).cast("bigint").alias(c) for c in ("arrived", "departed", "stayed")]
    dense = counts.where(F.col("on") <= last).unionByName(calendar.select("*", *zeros)).groupBy("state_code", "on").agg(*sums)
    so_far = Window.partitionBy("state_code").orderBy("on")
    present = F.sum(F.col("arrived") - F.col("stayed") - F.col("departed")).over(so_far)
    return dense.select(
        sas_date(F.col("on")).alias("day"), "state_code", F.col("arrived").alias("arrivals"), F.col("departed").alias("departures"),
        present.alias("present"), F.sum("stayed").over(so_far).alias("undeparted"),
    )
