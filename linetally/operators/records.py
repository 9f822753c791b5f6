"""Poll-station and tax-return records: line checks, projections and totals.

Raw CSV lines are split at every comma and classified as ``header``, ``ok`` or
``bad``. Only ok lines reach the totals. All totals are hash aggregations with
map-side partial sums, so each task ships one row per key it has seen.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.fields import (
    BAD,
    HEADER,
    OK,
    field,
    parse_count,
    parse_decimal,
    parse_int,
    parse_long,
    poll_status,
    split_fields,
    split_quoted_fields,
    tax_status,
)

QUARANTINE_COLUMNS = ("line_id", "file_name", "line_no", "line", "received_at")


# ---------------------------------------------------------------- poll-station lines


def check_poll_lines(poll_lines: DataFrame) -> DataFrame:
    """Every input column plus ``fields`` and ``status`` (header, ok or bad)."""
    return poll_lines.withColumn("fields", split_fields("line")).withColumn(
        "status", poll_status(F.col("fields"))
    )


def voter_projection(checked: DataFrame) -> DataFrame:
    """``line_id, district, voters`` of the ok lines: field 0 verbatim and field 3 as a long."""
    return checked.where(F.col("status") == OK).select(
        "line_id",
        field(F.col("fields"), 0).alias("district"),
        parse_long(field(F.col("fields"), 3)).alias("voters"),
    )


def district_totals(projection: DataFrame) -> DataFrame:
    """``district, voters, lines``: the sum of voters and the number of lines per district string."""
    return projection.groupBy("district").agg(
        F.sum("voters").cast("bigint").alias("voters"), F.count(F.lit(1)).alias("lines")
    )


def district_mean(totals: DataFrame) -> DataFrame:
    """One row ``Mean, value``: the unweighted mean of the district totals; no row without districts."""
    return (
        totals.agg(F.avg(F.col("voters").cast("double")).alias("value"))
        .where(F.col("value").isNotNull())
        .select(F.lit("Mean").alias("metric"), "value")
    )


def district_median(totals: DataFrame) -> DataFrame:
    """One row ``Median, value``: the exact median of the district totals; no row without districts.

    The totals table holds one row per district, far smaller than the input.
    """
    return (
        totals.agg(F.median(F.col("voters").cast("double")).alias("value"))
        .where(F.col("value").isNotNull())
        .select(F.lit("Median").alias("metric"), "value")
    )


def approx_district_median(totals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One row ``Median, value``: a district total within rank error 1/accuracy of the median.

    ``percentile_approx`` keeps a mergeable quantile summary of bounded size per
    task, so no task holds all totals.
    """
    return (
        totals.agg(
            F.percentile_approx(F.col("voters").cast("double"), 0.5, accuracy).alias("value")
        )
        .where(F.col("value").isNotNull())
        .select(F.lit("Median").alias("metric"), "value")
    )


def district_summary(totals: DataFrame) -> DataFrame:
    """One row: districts, voters, mean, median, min_total and max_total of the totals."""
    return totals.agg(
        F.count(F.lit(1)).alias("districts"),
        F.coalesce(F.sum("voters"), F.lit(0)).cast("bigint").alias("voters"),
        F.avg(F.col("voters").cast("double")).alias("mean"),
        F.median(F.col("voters").cast("double")).alias("median"),
        F.min("voters").alias("min_total"),
        F.max("voters").alias("max_total"),
    )


def canonical_district(district) -> F.Column:
    """District code without surrounding spaces and leading zeros; all zeros give ``0``."""
    trimmed = F.trim(district)
    stripped = F.regexp_replace(trimmed, "^0+", "")
    return F.when((stripped == "") & (trimmed != ""), F.lit("0")).otherwise(stripped)


def district_turnout(poll_lines: DataFrame) -> DataFrame:
    """``district, lines, voters, ballots_cast, turnout`` over the lines that report both counts.

    Commas inside quotes belong to their field, and all spellings of a district
    code are one district.
    """
    fields = split_quoted_fields("line")
    counted = poll_lines.select(fields.alias("f")).select(
        canonical_district(field(F.col("f"), 0)).alias("district"),
        parse_count(field(F.col("f"), 3)).alias("voters"),
        parse_count(field(F.col("f"), 5)).alias("cast"),
    )
    totals = counted.where("voters is not null and cast is not null").groupBy("district").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("voters").alias("voters"),
        F.sum("cast").alias("ballots_cast"),
    )
    return totals.withColumn("turnout", F.when(F.col("voters") != 0, F.col("ballots_cast") / F.col("voters")))


#: Counts below this have uneven last digits by nature.
LEAST_COUNT = 100


def digit_test(poll_lines: DataFrame) -> DataFrame:
    """``district, lines, chi2, p_value``: how far the last digits of the voter counts are from evenly spread.

    ``p_value`` is the chance that honest counts are as uneven, to 6 decimals. All
    spellings of a district code are one district.
    """
    f = F.col("f")
    counts = poll_lines.select(split_quoted_fields("line").alias("f")).select(
        canonical_district(field(f, 0)).alias("district"), parse_count(field(f, 3)).alias("voters")
    )
    seen = [F.count_if(F.col("voters") % 10 == digit).alias(f"d{digit}") for digit in range(10)]
    per_district = counts.where(F.col("voters") >= LEAST_COUNT).groupBy("district").agg(F.count(F.lit(1)).alias("lines"), *seen)
    even = F.col("lines") / 10
    chi2 = sum(((F.col(f"d{digit}") - even) ** 2 / even for digit in range(10)), F.lit(0.0))
    return per_district.select("district", "lines", chi2.alias("chi2")).withColumn("p_value", chi2_tail(F.col("chi2")))


def chi2_tail(chi2: F.Column) -> F.Column:
    """Chance that a chi-square variable with 9 degrees of freedom reaches ``chi2``, to 6 decimals."""
    x = chi2 / 2
    # The series of the incomplete gamma function at 9/2: each term is the one before times x / (9/2 + k).
    first = F.exp(-x) * F.pow(x, F.lit(4.5)) / math.gamma(5.5)
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(state: F.Column, k: F.Column) -> F.Column:
        term = state["term"] * x / (k + 4.5)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    below = F.aggregate(F.sequence(F.lit(1), F.lit(200)), start, add, lambda state: state["total"])
    # From 100 on the chance is below 1e-16.
    return F.when(chi2 >= 100, 0.0).otherwise(F.round(F.greatest(1 - below, F.lit(0.0)), 6))


def station_reports(poll_lines: DataFrame) -> DataFrame:
    """``district, station, reported_at, line_id, voters`` of the lines that report a count of voters."""
    f = F.col("f")
    reports = poll_lines.select("reported_at", "line_id", split_quoted_fields("line").alias("f")).select(
        canonical_district(field(f, 0)).alias("district"),
        F.trim(field(f, 2)).alias("station"),
        "reported_at",
        "line_id",
        parse_count(field(f, 3)).alias("voters"),
    )
    return reports.where("voters is not null")


def station_periods(reports: DataFrame) -> DataFrame:
    """``district, station, voters, valid_from, valid_to``: the times through which a station's count stayed the same.

    Of reports at one moment the one with the highest ``line_id`` counts. A station reports a
    few times a day at most, so its history is small however many stations there are.
    """
    moments = reports.groupBy("district", "station", "reported_at").agg(F.max_by("voters", "line_id").alias("voters"))
    in_time = Window.partitionBy("district", "station").orderBy("reported_at")
    opening = moments.withColumn("before", F.lag("voters").over(in_time)).where("not voters <=> before")
    return opening.select(
        "district", "station", "voters", F.col("reported_at").alias("valid_from"), F.lead("reported_at").over(in_time).alias("valid_to")
    )


def district_code_variants(totals: DataFrame) -> DataFrame:
    """Districts whose canonical code is written in more than one way, with totals per spelling."""
    keyed = totals.withColumn("canonical", canonical_district(F.col("district")))
    shared = (
        keyed.groupBy("canonical")
        .agg(F.count(F.lit(1)).alias("spellings"))
        .where(F.col("spellings") > 1)
        .select("canonical")
    )
    return keyed.join(shared, "canonical", "left_semi").select(
        "canonical", "district", "voters", "lines"
    )


def unknown_districts(totals: DataFrame, districts: DataFrame) -> DataFrame:
    """District strings of the totals that equal no listed ``district_code`` exactly."""
    listed = districts.select(F.col("district_code").alias("district"))
    return totals.join(listed, "district", "left_anti").select("district", "voters", "lines")


def top_districts(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` districts with the most voters, ties by district: ``district, voters, pos``."""
    from linetally.operators.ordering import add_position

    top = totals.orderBy(F.desc("voters"), "district").limit(k)
    return add_position(top, [("voters", False), ("district", True)]).select(
        "district", "voters", "pos"
    )


def totals_by_area(totals: DataFrame, districts: DataFrame) -> DataFrame:
    """``area, districts, voters, lines``; districts that are not listed exactly have a null area."""
    listed = districts.select(F.col("district_code").alias("district"), "area")
    return totals.join(listed, "district", "left").groupBy("area").agg(
        F.count(F.lit(1)).alias("districts"), F.sum("voters").alias("voters"), F.sum("lines").alias("lines")
    )


# ---------------------------------------------------------------- tax-return lines


def check_tax_lines(tax_lines: DataFrame) -> DataFrame:
    """Every input column plus ``fields`` and ``status`` (header, ok or bad)."""
    return tax_lines.withColumn("fields", split_fields("line")).withColumn(
        "status", tax_status(F.col("fields"))
    )


def tax_projection(checked: DataFrame) -> DataFrame:
    """``line_id, state, level, n_returns`` of the ok lines; the state is kept verbatim."""
    f = F.col("fields")
    return checked.where(F.col("status") == OK).select(
        "line_id",
        field(f, 1).alias("state"),
        parse_int(field(f, 3)).alias("level"),
        parse_decimal(field(f, 4)).alias("n_returns"),
    )


def state_level_totals(projection: DataFrame) -> DataFrame:
    """``state, level, n_returns, lines`` with the state upper-cased and nothing else changed."""
    return projection.groupBy(F.upper("state").alias("state"), "level").agg(
        F.sum("n_returns").alias("n_returns"), F.count(F.lit(1)).alias("lines")
    )


def tax_state_totals(totals: DataFrame) -> DataFrame:
    """``state, n_returns, lines`` summed over every level."""
    return totals.groupBy("state").agg(
        F.sum("n_returns").alias("n_returns"), F.sum("lines").cast("bigint").alias("lines")
    )


def tax_level_totals(projection: DataFrame) -> DataFrame:
    """``level, n_returns, lines`` over all states and spellings."""
    return projection.groupBy("level").agg(
        F.sum("n_returns").alias("n_returns"), F.count(F.lit(1)).alias("lines")
    )


def tax_totals_zero_filled(totals: DataFrame, states: DataFrame) -> DataFrame:
    """Every listed state with each level 1 to 6, zero where no line has that combination.

    The grid is the small, fixed state list times six levels; it is joined to the
    totals on the exact state and level.
    """
    levels = states.sparkSession.range(1, 7).select(F.col("id").cast("int").alias("level"))
    grid = states.select(F.col("state_code").alias("state")).crossJoin(levels)
    return grid.join(totals.select("state", "level", "n_returns"), ["state", "level"], "left").select(
        "state", "level", F.coalesce("n_returns", F.lit(0.0)).alias("n_returns")
    )


def tax_level_shares(totals: DataFrame) -> DataFrame:
    """``state, level, n_returns, share`` of levels 1 to 6 within each state's returns."""
    valid = totals.where(F.col("level").between(1, 6))
    sums = valid.groupBy("state").agg(F.sum("n_returns").alias("_total"))
    return valid.join(sums, "state").select(
        "state",
        "level",
        "n_returns",
        F.when(F.col("_total") != 0, F.col("n_returns") / F.col("_total")).alias("share"),
    )


def tax_unknown_states(totals: DataFrame, states: DataFrame) -> DataFrame:
    """Upper-cased states of the totals that are not listed: ``state, n_returns, lines``."""
    listed = states.select(F.col("state_code").alias("state"))
    return tax_state_totals(totals.join(listed, "state", "left_anti"))


def state_case_variants(projection: DataFrame) -> DataFrame:
    """``state, spelling, lines`` for states whose code is spelled in more than one way."""
    per = projection.groupBy(F.upper("state").alias("state"), F.col("state").alias("spelling")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    multi = per.groupBy("state").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
    return per.join(multi.select("state"), "state", "left_semi")


def zip_level_totals(checked: DataFrame) -> DataFrame:
    """``state, zipcode, level, n_returns, lines`` over ok lines, zip codes verbatim."""
    f = F.col("fields")
    ok = checked.where(F.col("status") == OK)
    return ok.groupBy(
        F.upper(field(f, 1)).alias("state"),
        field(f, 2).alias("zipcode"),
        parse_int(field(f, 3)).alias("level"),
    ).agg(F.sum(parse_decimal(field(f, 4))).alias("n_returns"), F.count(F.lit(1)).alias("lines"))


#: The zip code of rows that hold the totals of a whole state.
STATEWIDE = "00000"


def statewide_check(by_zip: DataFrame) -> DataFrame:
    """``state, level, statewide, by_zip, ratio``: the state-wide rows beside the sum of the zip codes."""
    whole = F.col("zipcode") == STATEWIDE
    sums = by_zip.groupBy("state", "level").agg(
        F.sum(F.when(whole, F.col("n_returns"))).alias("statewide"), F.sum(F.when(~whole, F.col("n_returns"))).alias("by_zip")
    )
    return sums.withColumn("ratio", F.when(F.col("by_zip") != 0, F.col("statewide") / F.col("by_zip")))


#: Lower bounds of the income levels 1 to 6, in dollars; the last level has no upper bound.
INCOME_BOUNDS = (1, 25_000, 50_000, 75_000, 100_000, 200_000)


def median_income(by_zip: DataFrame, states: DataFrame) -> DataFrame:
    """``state, state_name, n_returns, median_income`` of the listed states, spread evenly within a level.

    State-wide rows would count returns twice and are left out.
    """
    levels = range(1, len(INCOME_BOUNDS) + 1)
    rows = by_zip.where((F.col("zipcode") != STATEWIDE) & F.col("level").between(1, len(INCOME_BOUNDS)))
    per_level = rows.groupBy(F.trim("state").alias("state_code")).agg(
        *[F.sum(F.when(F.col("level") == v, F.col("n_returns")).otherwise(0.0)).alias(f"r{v}") for v in levels]
    )
    total = sum((F.col(f"r{v}") for v in levels), F.lit(0.0))
    median = F.lit(float(INCOME_BOUNDS[-1]))
    for v in reversed(levels[:-1]):
        below = sum((F.col(f"r{w}") for w in range(1, v)), F.lit(0.0))
        low, high = INCOME_BOUNDS[v - 1 : v + 1]
        inside = low + (total / 2 - below) / F.col(f"r{v}") * (high - low)
        median = F.when(below + F.col(f"r{v}") >= total / 2, inside).otherwise(median)
    return per_level.where(total > 0).join(states, "state_code").select(
        F.col("state_code").alias("state"), "state_name", total.alias("n_returns"), median.alias("median_income")
    )


def approx_level_quartiles(projection: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``level, q25, q50, q75`` of the per-line return counts of levels 1 to 6.

    ``percentile_approx`` merges bounded quantile summaries, so a level holding
    most lines still needs no single task to hold its values.
    """
    q = F.percentile_approx("n_returns", [0.25, 0.5, 0.75], accuracy)
    return (
        projection.where(F.col("level").between(1, 6))
        .groupBy("level")
        .agg(q.alias("q"))
        .select("level", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


# ---------------------------------------------------------------- shared


def quarantine(checked: DataFrame) -> DataFrame:
    """The bad lines with their id, position, raw text and arrival time."""
    return checked.where(F.col("status") == BAD).select(*QUARANTINE_COLUMNS)


def status_only(checked: DataFrame) -> DataFrame:
    """``line_id, status`` of every line."""
    return checked.select("line_id", "status")


