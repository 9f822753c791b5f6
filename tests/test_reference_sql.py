"""Each query with reference SQL returns the same rows as that SQL on the sf0.01 tables."""

import pytest

from linetally.plans import history, pairs, records, words
from linetally.plans.reference_sql import BY_QUERY
from tests.compare import compare, duckdb_on

QUERIES = {
    "whitespace_tokens": words.whitespace_tokens,
    "normalize_words": words.normalize_words,
    "normalize_words_spec": words.normalize_words_spec,
    "word_count": words.word_count,
    "words_by_frequency": words.words_by_frequency,
    "word_report": words.word_report,
    "word_report_spec": words.word_report_spec,
    "top_words": words.top_words,
    "word_count_by_book": words.word_count_by_book,
    "word_document_frequency": words.word_document_frequency,
    "word_count_by_language": words.word_count_by_language,
    "line_tokens": pairs.line_tokens,
    "normalize_pair_words": pairs.normalize_pair_words,
    "line_pairs": pairs.line_pairs,
    "cross_line_pairs": pairs.cross_line_pairs,
    "empty_pair_filter": pairs.empty_pair_filter,
    "canonical_pairs": pairs.canonical_pairs,
    "pair_count": pairs.pair_count,
    "pairs_by_frequency": pairs.pairs_by_frequency,
    "pair_report": pairs.pair_report,
    "top_pairs": pairs.top_pairs,
    "pair_report_spec": pairs.pair_report_spec,
    "pair_report_linked": pairs.pair_report_linked,
    "next_word_model": pairs.next_word_model,
    "poll_line_check": records.poll_line_check,
    "voter_projection": records.voter_projection,
    "district_totals": records.district_totals_of,
    "district_mean": records.district_mean,
    "district_median": records.district_median,
    "districts_sorted": records.districts_sorted,
    "top_districts": records.top_districts,
    "district_summary": records.district_summary,
    "unknown_districts": records.unknown_districts,
    "delimited_scan": records.delimited_scan,
    "tax_line_check": records.tax_line_check,
    "tax_projection": records.tax_projection,
    "state_level_totals": records.state_level_totals_of,
    "state_levels_sorted": records.state_levels_sorted,
    "tax_state_totals": records.tax_state_totals,
    "tax_level_totals": records.tax_level_totals,
    "tax_totals_zero_filled": records.tax_totals_zero_filled,
    "tax_unknown_states": records.tax_unknown_states,
    "zip_level_totals": records.zip_level_totals,
    "header_filter": records.header_filter,
    "multi_input_union": records.multi_input_union,
    "book_lines_dedup": records.book_lines_dedup,
    "poll_lines_dedup": records.poll_lines_dedup,
    "word_index": words.word_index,
    "book_keywords": words.book_keywords,
    "serial_pair_report": pairs.serial_pair_report,
    "district_turnout": records.district_turnout,
    "district_digit_test": records.district_digit_test,
    "station_history": history.station_history,
    "pair_counts_by_book": pairs.pair_counts_by_book,
    "district_report_by_area": records.district_report_by_area,
    "tax_statewide_check": records.tax_statewide_check,
    "state_median_income": records.state_median_income,
}


def test_every_reference_has_a_query():
    assert set(BY_QUERY) == set(QUERIES)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, tables, name):
    ok, msg = compare(QUERIES[name](spark, tables), duckdb_on(tables), BY_QUERY[name])
    assert ok, msg
