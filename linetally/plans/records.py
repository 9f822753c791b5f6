"""Poll-station and tax-return queries (``poll_lines``, ``tax_lines``, ``districts``, ``states``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import records as r
from linetally.operators.ordering import add_position
from linetally.sources.tables import read_table


def _poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.check_poll_lines(read_table(spark, tables_dir, "poll_lines"))


def _tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.check_tax_lines(read_table(spark, tables_dir, "tax_lines"))


def district_totals_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``district, voters, lines`` over the ok poll lines."""
    return r.district_totals(r.voter_projection(_poll(spark, tables_dir)))


def state_level_totals_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``state, level, n_returns, lines`` over the ok tax lines."""
    return r.state_level_totals(r.tax_projection(_tax(spark, tables_dir)))


def poll_line_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, status`` of every poll-station line."""
    return r.status_only(_poll(spark, tables_dir))


def tax_line_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, status`` of every tax-return line."""
    return r.status_only(_tax(spark, tables_dir))


def delimited_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, fields``: every poll-station line split at every comma."""
    from linetally.functions.fields import split_fields

    return read_table(spark, tables_dir, "poll_lines").select(
        "line_id", split_fields("line").alias("fields")
    )


def header_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poll and tax lines that are not header lines: ``source, line_id, line``."""
    poll = _poll(spark, tables_dir).where(F.col("status") != r.HEADER)
    tax = _tax(spark, tables_dir).where(F.col("status") != r.HEADER)
    return poll.select(F.lit("poll").alias("source"), "line_id", "line").unionByName(
        tax.select(F.lit("tax").alias("source"), "line_id", "line")
    )


def voter_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, district, voters`` of the ok poll lines."""
    return r.voter_projection(_poll(spark, tables_dir))


def tax_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, state, level, n_returns`` of the ok tax lines."""
    return r.tax_projection(_tax(spark, tables_dir))


def district_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``Mean, value`` of the district totals."""
    return r.district_mean(district_totals_of(spark, tables_dir))


def district_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``Median, value`` of the district totals."""
    return r.district_median(district_totals_of(spark, tables_dir))


def approx_district_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median of the district totals, rank error well under 1%."""
    return r.approx_district_median(district_totals_of(spark, tables_dir))


def district_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of count, sum, mean, median, min and max of the district totals."""
    return r.district_summary(district_totals_of(spark, tables_dir))


def top_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten districts with the most voters."""
    return r.top_districts(district_totals_of(spark, tables_dir), 10)


def districts_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``district, voters, pos`` ordered by district as text."""
    totals = district_totals_of(spark, tables_dir).select("district", "voters")
    return add_position(totals, [("district", True)])


def district_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District codes spelled in several ways, with the voters under each spelling."""
    return r.district_code_variants(district_totals_of(spark, tables_dir))


def unknown_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District strings that are not listed exactly in ``districts``."""
    return r.unknown_districts(
        district_totals_of(spark, tables_dir), read_table(spark, tables_dir, "districts")
    )


def state_levels_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``state, level, n_returns, pos`` ordered by state, then level."""
    totals = state_level_totals_of(spark, tables_dir).select("state", "level", "n_returns")
    return add_position(totals, [("state", True), ("level", True)])


def format_report_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, value, text``: the tax report's ``(STATE,level)`` keys and lines."""
    totals = state_level_totals_of(spark, tables_dir)
    key = F.format_string("(%s,%d)", "state", "level")
    return totals.select(
        key.alias("key"),
        F.col("n_returns").alias("value"),
        F.concat_ws("\t", key, F.col("n_returns").cast("string")).alias("text"),
    )


def tax_state_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns per state over every level."""
    return r.tax_state_totals(state_level_totals_of(spark, tables_dir))


def tax_level_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns per level over every state."""
    return r.tax_level_totals(r.tax_projection(_tax(spark, tables_dir)))


def tax_totals_zero_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed state with levels 1 to 6, zero where absent."""
    return r.tax_totals_zero_filled(
        state_level_totals_of(spark, tables_dir), read_table(spark, tables_dir, "states")
    )


def tax_level_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each level in each state's returns."""
    return r.tax_level_shares(state_level_totals_of(spark, tables_dir))


def tax_unknown_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-cased states that are not listed in ``states``."""
    return r.tax_unknown_states(
        state_level_totals_of(spark, tables_dir), read_table(spark, tables_dir, "states")
    )


def state_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States whose code is spelled several ways, with the line count per spelling."""
    return r.state_case_variants(r.tax_projection(_tax(spark, tables_dir)))


def zip_level_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns per state, zip code and level."""
    return r.zip_level_totals(_tax(spark, tables_dir))


def approx_tax_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the per-line return counts of each level 1 to 6."""
    return r.approx_level_quartiles(r.tax_projection(_tax(spark, tables_dir)))


def book_lines_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``book_lines`` without re-delivered copies (first delivery of each line kept)."""
    from linetally.operators.dedup import first_delivery

    lines = read_table(spark, tables_dir, "book_lines")
    return first_delivery(lines, ["doc_id", "line_no", "line"])


def poll_lines_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``poll_lines`` without re-delivered copies (first delivery of each file line kept)."""
    from linetally.operators.dedup import first_delivery

    lines = read_table(spark, tables_dir, "poll_lines")
    return first_delivery(lines, ["file_name", "line_no", "line"])


def district_turnout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voters, ballots cast and turnout per district; lines delivered again count once."""
    return r.district_turnout(poll_lines_dedup(spark, tables_dir))


def district_digit_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district, whether the last digits of its voter counts are evenly spread; lines delivered again count once."""
    return r.digit_test(poll_lines_dedup(spark, tables_dir))


def district_report_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voters per area of the district list; unlisted spellings form one group."""
    return r.totals_by_area(district_totals_of(spark, tables_dir), read_table(spark, tables_dir, "districts"))


def tax_statewide_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the state-wide rows of the tax lines and their zip codes disagree."""
    return r.statewide_check(zip_level_totals(spark, tables_dir))


def state_median_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median income per state; lines delivered again count once, negative counts not at all."""
    once = read_table(spark, tables_dir, "tax_lines").dropDuplicates(["file_name", "line_no", "line"])
    counted = r.check_tax_lines(once).where(r.parse_decimal(r.field(F.col("fields"), 4)) >= 0)
    return r.median_income(r.zip_level_totals(counted), read_table(spark, tables_dir, "states"))


def multi_input_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus and poll-station lines as one bag: ``source, line_id, line``."""
    books = read_table(spark, tables_dir, "book_lines").select(
        F.lit("book").alias("source"), "line_id", "line"
    )
    polls = read_table(spark, tables_dir, "poll_lines").select(
        F.lit("poll").alias("source"), "line_id", "line"
    )
    return books.unionByName(polls)


def state_mix_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """States grouped by their mix of returns across the six levels (k-means on level shares)."""
    from linetally.operators.clusters import cluster_state_mixes

    return cluster_state_mixes(
        state_level_totals_of(spark, tables_dir), read_table(spark, tables_dir, "states"), k
    )
