"""Reference SQL (DuckDB dialect) stating what the corpus, record and report queries return.

Each constant is one query over the input tables registered as views under
their table names. The tests run both the Spark query and this SQL on the
same tables and compare the results; the SQL says *what* is computed, one
statement at a time, without regard to scale.
"""

from linetally.functions.text import COMPAT_LEAD, PAIR_SUFFIX, SPEC_LEAD, SPEC_SUFFIX, WORD_SUFFIX


# Unicode full lower-casing that DuckDB's lower lacks: dotted capital I becomes i plus
# a combining dot, and a word-final capital sigma becomes the final form.
_CASED = r"\p{Ll}\p{Lu}\p{Lt}"
_IGN = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’"


def _lower(x: str) -> str:
    sigma = f"regexp_replace({x}, '([{_CASED}][{_IGN}]*)Σ([{_IGN}]*)([^{_CASED}{_IGN}]|$)', '\\1ς\\2\\3', 'g')"
    return f"lower(replace({sigma}, 'İ', 'i̇'))"


def _q(pattern: str) -> str:
    return pattern.replace("'", "''")


def _word(x: str) -> str:
    inner = f"regexp_replace(regexp_replace({x}, '{_q(WORD_SUFFIX)}', ''), '{_q(COMPAT_LEAD)}', '\\1')"
    return _lower(inner)


def _pair(x: str) -> str:
    inner = f"regexp_replace(regexp_replace({x}, '{_q(PAIR_SUFFIX)}', ''), '{_q(COMPAT_LEAD)}', '\\1')"
    return _lower(inner)


def _spec(x: str) -> str:
    return f"regexp_replace(regexp_replace({_lower(x)}, '{_q(SPEC_SUFFIX)}', ''), '{_q(SPEC_LEAD)}', '')"


WS_TOKENS = r"list_filter(string_split_regex(line, '[ \t\n\r\f]+'), lambda x: x <> '')"
_LINE = r"regexp_replace(line, '\r\z', '')"
LINE_TOKENS = (
    f"CASE WHEN {_LINE} = '' THEN [''] WHEN rtrim({_LINE}, ' ') = '' THEN []::VARCHAR[] "
    f"ELSE string_split_regex(rtrim({_LINE}, ' '), ' +') END"
)

WHITESPACE_TOKENS_SQL = f"""
SELECT line_id, doc_id, line_no, CAST(i - 1 AS INTEGER) AS pos, t[i] AS token
FROM (SELECT line_id, doc_id, line_no, {WS_TOKENS} AS t FROM book_lines), unnest(range(1, len(t) + 1)) AS r(i)
"""

NORMALIZE_WORDS_SQL = f"""
SELECT line_id, pos, token, {_word('token')} AS word FROM ({WHITESPACE_TOKENS_SQL})
"""

NORMALIZE_WORDS_SPEC_SQL = f"""
SELECT * FROM (SELECT line_id, pos, token, {_spec('token')} AS word FROM ({WHITESPACE_TOKENS_SQL})) WHERE word <> ''
"""

WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n FROM ({NORMALIZE_WORDS_SQL}) GROUP BY word
"""

WORDS_BY_FREQUENCY_SQL = f"""
SELECT n, word, CAST(row_number() OVER (ORDER BY n DESC, word) AS BIGINT) AS pos FROM ({WORD_COUNT_SQL})
"""

WORD_REPORT_SQL = f"""
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS BIGINT) AS pos FROM ({WORD_COUNT_SQL})
"""

WORD_REPORT_SPEC_SQL = f"""
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS BIGINT) AS pos FROM
(SELECT word, CAST(count(*) AS BIGINT) AS n FROM ({NORMALIZE_WORDS_SPEC_SQL}) GROUP BY word)
"""

TOP_WORDS_SQL = f"""
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS BIGINT) AS pos
FROM ({WORD_COUNT_SQL}) WHERE word <> '' ORDER BY n DESC, word LIMIT 100
"""

WORD_COUNT_BY_BOOK_SQL = f"""
SELECT b.doc_id, {_word('token')} AS word, CAST(count(*) AS BIGINT) AS n
FROM ({WHITESPACE_TOKENS_SQL}) b GROUP BY 1, 2
"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, CAST(count(DISTINCT doc_id) AS BIGINT) AS books, CAST(sum(n) AS BIGINT) AS n
FROM ({WORD_COUNT_BY_BOOK_SQL}) GROUP BY word
"""

WORD_COUNT_BY_LANGUAGE_SQL = f"""
SELECT lower(trim(k.lang)) AS lang, w.word, CAST(sum(w.n) AS BIGINT) AS n
FROM ({WORD_COUNT_BY_BOOK_SQL}) w LEFT JOIN books k USING (doc_id) GROUP BY 1, 2
"""

LINE_TOKENS_SQL = f"""
SELECT line_id, doc_id, line_no, CAST(i - 1 AS INTEGER) AS pos, t[i] AS token
FROM (SELECT line_id, doc_id, line_no, {LINE_TOKENS} AS t FROM book_lines), unnest(range(1, len(t) + 1)) AS r(i)
"""

NORMALIZE_PAIR_WORDS_SQL = f"""
SELECT line_id, pos, token, {_pair('token')} AS word FROM ({LINE_TOKENS_SQL})
"""

_LINE_WORDS = f"""
SELECT doc_id, line_no, line_id, list_transform({LINE_TOKENS}, lambda x: {_pair('x')}) AS w FROM book_lines
"""

LINE_PAIRS_SQL = f"""
SELECT line_id, CAST(i AS INTEGER) AS pos, w[i] AS prev, w[i + 1] AS word
FROM ({_LINE_WORDS}), unnest(range(1, len(w))) AS r(i)
"""

CROSS_LINE_PAIRS_SQL = f"""
SELECT doc_id, line_no, prev_last AS prev, w[1] AS word FROM (
  SELECT doc_id, line_no, w,
         lag(len(w)) OVER (PARTITION BY doc_id ORDER BY line_no, line_id) AS prev_len,
         lag(w[len(w)]) OVER (PARTITION BY doc_id ORDER BY line_no, line_id) AS prev_last
  FROM ({_LINE_WORDS})
) WHERE len(w) > 0 AND prev_len > 0
"""

_KEPT = f"""
SELECT 'line' AS kind, doc_id, line_no, w[i] AS prev, w[i + 1] AS word
FROM ({_LINE_WORDS}), unnest(range(1, len(w))) AS r(i) WHERE w[i] <> ''
UNION ALL
SELECT 'cross' AS kind, doc_id, line_no, prev, word FROM ({CROSS_LINE_PAIRS_SQL}) WHERE prev <> '' AND word <> ''
"""

EMPTY_PAIR_FILTER_SQL = _KEPT

CANONICAL_PAIRS_SQL = f"""
SELECT doc_id, line_no, least(prev, word) AS word1, greatest(prev, word) AS word2 FROM ({_KEPT})
"""

PAIR_COUNT_SQL = f"""
SELECT word1, word2, CAST(count(*) AS BIGINT) AS n FROM ({CANONICAL_PAIRS_SQL}) GROUP BY 1, 2
"""

PAIRS_BY_FREQUENCY_SQL = f"""
SELECT n, word1, word2, CAST(row_number() OVER (ORDER BY n DESC, word1, word2) AS BIGINT) AS pos FROM ({PAIR_COUNT_SQL})
"""

PAIR_REPORT_SQL = f"""
SELECT word1, word2, n, CAST(row_number() OVER (ORDER BY n DESC, word1, word2) AS BIGINT) AS pos FROM ({PAIR_COUNT_SQL})
"""

TOP_PAIRS_SQL = f"""
SELECT word1, word2, n, CAST(row_number() OVER (ORDER BY n DESC, word1, word2) AS BIGINT) AS pos
FROM ({PAIR_COUNT_SQL}) ORDER BY n DESC, word1, word2 LIMIT 100
"""

_SPEC_WORDS = f"""
SELECT doc_id, line_no, line_id, CAST(i AS BIGINT) AS p, w[i] AS word FROM (
  SELECT doc_id, line_no, line_id, list_filter(list_transform({WS_TOKENS}, lambda x: {_spec('x')}), lambda x: x <> '') AS w
  FROM book_lines
), unnest(range(1, len(w) + 1)) AS r(i)
"""


def _spec_pairs(partition: str) -> str:
    return f"""
SELECT word1, word2, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT least(prev, word) AS word1, greatest(prev, word) AS word2 FROM (
    SELECT word, lag(word) OVER ({partition} ORDER BY doc_id, line_no, line_id, p) AS prev FROM ({_SPEC_WORDS})
  ) WHERE prev IS NOT NULL
) GROUP BY 1, 2
"""


PAIR_REPORT_SPEC_SQL = f"""
SELECT word1, word2, n, CAST(row_number() OVER (ORDER BY n DESC, word1, word2) AS BIGINT) AS pos
FROM ({_spec_pairs('PARTITION BY doc_id')})
"""

PAIR_REPORT_LINKED_SQL = f"""
SELECT word1, word2, n, CAST(row_number() OVER (ORDER BY n DESC, word1, word2) AS BIGINT) AS pos
FROM ({_spec_pairs('')})
"""

NEXT_WORD_MODEL_SQL = f"""
SELECT word, next_word, n, n / sum(n) OVER (PARTITION BY word) AS prob FROM (
  SELECT prev AS word, word AS next_word, CAST(count(*) AS BIGINT) AS n FROM (
    SELECT word, lag(word) OVER (PARTITION BY doc_id ORDER BY line_no, line_id, p) AS prev FROM ({_SPEC_WORDS})
  ) WHERE prev IS NOT NULL GROUP BY 1, 2
)
"""

# ---------------------------------------------------------------- records

_POLL = """
SELECT *, string_split(line, ',') AS f,
  CASE WHEN string_split(line, ',')[1] = 'Code for district' THEN 'header'
       WHEN len(string_split(line, ',')) >= 4
            AND regexp_matches(trim(string_split(line, ',')[4], ' '), '^-?[0-9]+$')
            AND try_cast(trim(string_split(line, ',')[4], ' ') AS BIGINT) IS NOT NULL THEN 'ok'
       ELSE 'bad' END AS status
FROM poll_lines
"""

POLL_LINE_CHECK_SQL = f"SELECT line_id, status FROM ({_POLL})"

VOTER_PROJECTION_SQL = f"""
SELECT line_id, f[1] AS district, CAST(trim(f[4], ' ') AS BIGINT) AS voters FROM ({_POLL}) WHERE status = 'ok'
"""

DISTRICT_TOTALS_SQL = f"""
SELECT district, CAST(sum(voters) AS BIGINT) AS voters, CAST(count(*) AS BIGINT) AS lines
FROM ({VOTER_PROJECTION_SQL}) GROUP BY district
"""

DISTRICT_MEAN_SQL = f"SELECT 'Mean' AS metric, avg(voters) AS value FROM ({DISTRICT_TOTALS_SQL}) HAVING count(*) > 0"
DISTRICT_MEDIAN_SQL = f"SELECT 'Median' AS metric, median(voters) AS value FROM ({DISTRICT_TOTALS_SQL}) HAVING count(*) > 0"

DISTRICTS_SORTED_SQL = f"""
SELECT district, voters, CAST(row_number() OVER (ORDER BY district) AS BIGINT) AS pos FROM ({DISTRICT_TOTALS_SQL})
"""

TOP_DISTRICTS_SQL = f"""
SELECT district, voters, CAST(row_number() OVER (ORDER BY voters DESC, district) AS BIGINT) AS pos
FROM ({DISTRICT_TOTALS_SQL}) ORDER BY voters DESC, district LIMIT 10
"""

DISTRICT_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS districts, CAST(coalesce(sum(voters), 0) AS BIGINT) AS voters,
       avg(voters) AS mean, median(voters) AS median, min(voters) AS min_total, max(voters) AS max_total
FROM ({DISTRICT_TOTALS_SQL})
"""

UNKNOWN_DISTRICTS_SQL = f"""
SELECT district, voters, lines FROM ({DISTRICT_TOTALS_SQL})
WHERE district NOT IN (SELECT district_code FROM districts)
"""

DELIMITED_SCAN_SQL = "SELECT line_id, string_split(line, ',') AS fields FROM poll_lines"

_TAX = r"""
SELECT *, string_split(line, ',') AS f,
  CASE WHEN coalesce(string_split(line, ',')[2] = 'STATE', false) THEN 'header'
       WHEN len(string_split(line, ',')) >= 5
            AND regexp_matches(trim(string_split(line, ',')[4], ' '), '^-?[0-9]+$')
            AND try_cast(trim(string_split(line, ',')[4], ' ') AS INTEGER) IS NOT NULL
            AND regexp_matches(trim(string_split(line, ',')[5], ' '), '^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$')
            AND isfinite(try_cast(trim(string_split(line, ',')[5], ' ') AS DOUBLE)) THEN 'ok'
       ELSE 'bad' END AS status
FROM tax_lines
"""

TAX_LINE_CHECK_SQL = f"SELECT line_id, status FROM ({_TAX})"

TAX_PROJECTION_SQL = f"""
SELECT line_id, f[2] AS state, CAST(trim(f[4], ' ') AS INTEGER) AS level,
       CAST(trim(f[5], ' ') AS DOUBLE) AS n_returns FROM ({_TAX}) WHERE status = 'ok'
"""

STATE_LEVEL_TOTALS_SQL = f"""
SELECT upper(state) AS state, level, sum(n_returns) AS n_returns, CAST(count(*) AS BIGINT) AS lines
FROM ({TAX_PROJECTION_SQL}) GROUP BY 1, 2
"""

STATE_LEVELS_SORTED_SQL = f"""
SELECT state, level, n_returns, CAST(row_number() OVER (ORDER BY state, level) AS BIGINT) AS pos
FROM ({STATE_LEVEL_TOTALS_SQL})
"""

TAX_STATE_TOTALS_SQL = f"""
SELECT state, sum(n_returns) AS n_returns, CAST(sum(lines) AS BIGINT) AS lines FROM ({STATE_LEVEL_TOTALS_SQL}) GROUP BY 1
"""

TAX_LEVEL_TOTALS_SQL = f"""
SELECT level, sum(n_returns) AS n_returns, CAST(count(*) AS BIGINT) AS lines FROM ({TAX_PROJECTION_SQL}) GROUP BY 1
"""

TAX_TOTALS_ZERO_FILLED_SQL = f"""
SELECT s.state_code AS state, CAST(l.level AS INTEGER) AS level, coalesce(t.n_returns, 0.0) AS n_returns
FROM states s CROSS JOIN (SELECT unnest(range(1, 7)) AS level) l
LEFT JOIN ({STATE_LEVEL_TOTALS_SQL}) t ON t.state = s.state_code AND t.level = l.level
"""

TAX_UNKNOWN_STATES_SQL = f"""
SELECT state, sum(n_returns) AS n_returns, CAST(sum(lines) AS BIGINT) AS lines FROM ({STATE_LEVEL_TOTALS_SQL})
WHERE state NOT IN (SELECT state_code FROM states) GROUP BY 1
"""

ZIP_LEVEL_TOTALS_SQL = f"""
SELECT upper(f[2]) AS state, f[3] AS zipcode, CAST(trim(f[4], ' ') AS INTEGER) AS level,
       sum(CAST(trim(f[5], ' ') AS DOUBLE)) AS n_returns, CAST(count(*) AS BIGINT) AS lines
FROM ({_TAX}) WHERE status = 'ok' GROUP BY 1, 2, 3
"""

HEADER_FILTER_SQL = f"""
SELECT 'poll' AS source, line_id, line FROM ({_POLL}) WHERE status <> 'header'
UNION ALL
SELECT 'tax' AS source, line_id, line FROM ({_TAX}) WHERE status <> 'header'
"""

MULTI_INPUT_UNION_SQL = """
SELECT 'book' AS source, line_id, line FROM book_lines
UNION ALL SELECT 'poll' AS source, line_id, line FROM poll_lines
"""

BOOK_LINES_DEDUP_SQL = """
SELECT line_id, doc_id, file_name, line_no, line, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id, line_no, line ORDER BY received_at, line_id) AS k FROM book_lines
) WHERE k = 1
"""

POLL_LINES_DEDUP_SQL = """
SELECT line_id, file_name, line_no, line, reported_at, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no, line ORDER BY received_at, line_id) AS k FROM poll_lines
) WHERE k = 1
"""

WORD_INDEX_SQL = f"""
SELECT word, doc_id, file_name, list_sort(list_distinct(list(line_no))) AS line_nos, CAST(count(*) AS BIGINT) AS n
FROM ({NORMALIZE_WORDS_SPEC_SQL}) JOIN book_lines USING (line_id) GROUP BY word, doc_id, file_name
"""

BOOK_KEYWORDS_SQL = f"""
SELECT doc_id, word, n, score, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS pos FROM (
    SELECT doc_id, word, n, round(n * ln(books / in_books), 6) AS score FROM (
      SELECT doc_id, word, count(*) AS n, count(*) OVER (PARTITION BY word) AS in_books
      FROM ({NORMALIZE_WORDS_SPEC_SQL}) JOIN book_lines USING (line_id) GROUP BY doc_id, word
    ), (
      SELECT count(DISTINCT doc_id) AS books FROM ({NORMALIZE_WORDS_SPEC_SQL}) JOIN book_lines USING (line_id)
    ) WHERE in_books < books
  )
) WHERE pos <= 10
"""

SERIAL_PAIR_REPORT_SQL = f"""
SELECT *, row_number() OVER (ORDER BY n DESC, word1, word2) AS pos FROM (
  SELECT least(prev, word) AS word1, greatest(prev, word) AS word2, count(*) AS n,
         count(*) FILTER (WHERE prev_file <> file_name) AS n_across
  FROM (
    SELECT word, file_name, lag(word) OVER text AS prev, lag(file_name) OVER text AS prev_file FROM (
      SELECT doc_id, file_name, line_no, line_id, i, {_spec('t[i]')} AS word
      FROM (SELECT *, {WS_TOKENS} AS t FROM serial_lines), unnest(range(1, len(t) + 1)) AS r(i)
    ) WHERE word <> '' WINDOW text AS (PARTITION BY doc_id ORDER BY line_no, line_id, i)
  ) WHERE prev IS NOT NULL GROUP BY 1, 2
)
"""

_QUOTED_FIELDS = r"""regexp_extract_all(',' || line, ',((?:[^",]|"[^"]*(?:"|\z))*)', 1)"""
_DISTRICT_CODE = r"trim(f[1], ' ')"

DISTRICT_TURNOUT_SQL = f"""
SELECT district, count(*) AS lines, CAST(sum(voters) AS BIGINT) AS voters, CAST(sum(ballots) AS BIGINT) AS ballots_cast,
       CASE WHEN sum(voters) <> 0 THEN sum(ballots) / sum(voters) END AS turnout
FROM (
  SELECT CASE WHEN regexp_full_match({_DISTRICT_CODE}, '0+') THEN '0' ELSE ltrim({_DISTRICT_CODE}, '0') END AS district,
         CASE WHEN regexp_full_match(trim(f[4], ' '), '[0-9]+') THEN try_cast(trim(f[4], ' ') AS BIGINT) END AS voters,
         CASE WHEN regexp_full_match(trim(f[6], ' '), '[0-9]+') THEN try_cast(trim(f[6], ' ') AS BIGINT) END AS ballots
  FROM (SELECT {_QUOTED_FIELDS} AS f FROM ({POLL_LINES_DEDUP_SQL}))
) WHERE voters IS NOT NULL AND ballots IS NOT NULL GROUP BY district
"""

DISTRICT_REPORT_BY_AREA_SQL = f"""
SELECT area, count(*) AS districts, CAST(sum(voters) AS BIGINT) AS voters, CAST(sum(lines) AS BIGINT) AS lines
FROM ({DISTRICT_TOTALS_SQL}) t LEFT JOIN districts d ON t.district = d.district_code GROUP BY area
"""

TAX_STATEWIDE_CHECK_SQL = f"""
SELECT *, CASE WHEN by_zip <> 0 THEN statewide / by_zip END AS ratio FROM (
  SELECT state, level, sum(n_returns) FILTER (WHERE zipcode = '00000') AS statewide,
         sum(n_returns) FILTER (WHERE zipcode <> '00000') AS by_zip
  FROM ({ZIP_LEVEL_TOTALS_SQL}) GROUP BY state, level
)
"""

STATE_MEDIAN_INCOME_SQL = f"""
WITH counted AS (
  SELECT state_code, state_name, level, sum(n_returns) AS n
  FROM ({TAX_PROJECTION_SQL}) p JOIN states ON trim(upper(p.state), ' ') = state_code
  WHERE level BETWEEN 1 AND 6 AND n_returns >= 0 AND line_id IN (
    SELECT min(line_id) FROM tax_lines WHERE split_part(line, ',', 3) <> '00000' GROUP BY file_name, line_no, line
  ) GROUP BY ALL
), summed AS (
  SELECT *, sum(n) OVER (PARTITION BY state_code ORDER BY level) AS upto, sum(n) OVER (PARTITION BY state_code) AS total FROM counted
)
SELECT state_code AS state, state_name, total AS n_returns, CASE level WHEN 6 THEN 200000.0 ELSE
  [1, 25000, 50000, 75000, 100000][level] + (total / 2 - (upto - n)) / n * [24999, 25000, 25000, 25000, 100000][level] END AS median_income
FROM summed WHERE total > 0 AND upto >= total / 2
QUALIFY row_number() OVER (PARTITION BY state_code ORDER BY level) = 1
"""

_COUNTED_REPORTS = f"""
SELECT CASE WHEN regexp_full_match({_DISTRICT_CODE}, '0+') THEN '0' ELSE ltrim({_DISTRICT_CODE}, '0') END AS district,
       trim(f[3], ' ') AS station, reported_at, line_id,
       CASE WHEN regexp_full_match(trim(f[4], ' '), '[0-9]+') THEN try_cast(trim(f[4], ' ') AS BIGINT) END AS voters
FROM (SELECT *, {_QUOTED_FIELDS} AS f FROM ({POLL_LINES_DEDUP_SQL}))
"""

# The chance of a higher chi-square with 9 degrees of freedom, term by term; it is 0 to 6 decimals from 100 on.
DISTRICT_DIGIT_TEST_SQL = f"""
WITH digits AS (SELECT district, voters % 10 AS digit, count(*) AS seen FROM ({_COUNTED_REPORTS}) WHERE voters >= 100 GROUP BY ALL),
tested AS (SELECT district, CAST(sum(seen) AS BIGINT) AS lines, 10 * sum(seen * seen) / sum(seen) - sum(seen) AS chi2 FROM digits GROUP BY district)
SELECT *, CASE WHEN chi2 >= 100 THEN 0 WHEN chi2 < 1e-9 THEN 1 ELSE round(1 - list_sum(list_transform(range(0, 300),
  lambda k: exp((4.5 + k) * ln(chi2 / 2) - chi2 / 2 - lgamma(5.5 + k)))), 6) END AS p_value
FROM tested
"""

STATION_HISTORY_SQL = f"""
WITH moments AS (
  SELECT district, station, reported_at, voters FROM ({_COUNTED_REPORTS}) WHERE voters IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY district, station, reported_at ORDER BY line_id DESC) = 1
), opening AS (
  SELECT * FROM moments
  QUALIFY voters IS DISTINCT FROM lag(voters) OVER (PARTITION BY district, station ORDER BY reported_at)
)
SELECT district, station, voters, reported_at AS valid_from,
       lead(reported_at) OVER (PARTITION BY district, station ORDER BY reported_at) AS valid_to
FROM opening
"""

PAIR_COUNTS_BY_BOOK_SQL = f"SELECT doc_id, word1, word2, count(*) AS n FROM ({CANONICAL_PAIRS_SQL}) GROUP BY ALL"

BY_QUERY = {
    "whitespace_tokens": WHITESPACE_TOKENS_SQL,
    "normalize_words": NORMALIZE_WORDS_SQL,
    "normalize_words_spec": NORMALIZE_WORDS_SPEC_SQL,
    "word_count": WORD_COUNT_SQL,
    "words_by_frequency": WORDS_BY_FREQUENCY_SQL,
    "word_report": WORD_REPORT_SQL,
    "word_report_spec": WORD_REPORT_SPEC_SQL,
    "top_words": TOP_WORDS_SQL,
    "word_count_by_book": WORD_COUNT_BY_BOOK_SQL,
    "word_document_frequency": WORD_DOCUMENT_FREQUENCY_SQL,
    "word_count_by_language": WORD_COUNT_BY_LANGUAGE_SQL,
    "line_tokens": LINE_TOKENS_SQL,
    "normalize_pair_words": NORMALIZE_PAIR_WORDS_SQL,
    "line_pairs": LINE_PAIRS_SQL,
    "cross_line_pairs": CROSS_LINE_PAIRS_SQL,
    "empty_pair_filter": EMPTY_PAIR_FILTER_SQL,
    "canonical_pairs": CANONICAL_PAIRS_SQL,
    "pair_count": PAIR_COUNT_SQL,
    "pairs_by_frequency": PAIRS_BY_FREQUENCY_SQL,
    "pair_report": PAIR_REPORT_SQL,
    "top_pairs": TOP_PAIRS_SQL,
    "pair_report_spec": PAIR_REPORT_SPEC_SQL,
    "pair_report_linked": PAIR_REPORT_LINKED_SQL,
    "next_word_model": NEXT_WORD_MODEL_SQL,
    "poll_line_check": POLL_LINE_CHECK_SQL,
    "voter_projection": VOTER_PROJECTION_SQL,
    "district_totals": DISTRICT_TOTALS_SQL,
    "district_mean": DISTRICT_MEAN_SQL,
    "district_median": DISTRICT_MEDIAN_SQL,
    "districts_sorted": DISTRICTS_SORTED_SQL,
    "top_districts": TOP_DISTRICTS_SQL,
    "district_summary": DISTRICT_SUMMARY_SQL,
    "unknown_districts": UNKNOWN_DISTRICTS_SQL,
    "delimited_scan": DELIMITED_SCAN_SQL,
    "tax_line_check": TAX_LINE_CHECK_SQL,
    "tax_projection": TAX_PROJECTION_SQL,
    "state_level_totals": STATE_LEVEL_TOTALS_SQL,
    "state_levels_sorted": STATE_LEVELS_SORTED_SQL,
    "tax_state_totals": TAX_STATE_TOTALS_SQL,
    "tax_level_totals": TAX_LEVEL_TOTALS_SQL,
    "tax_totals_zero_filled": TAX_TOTALS_ZERO_FILLED_SQL,
    "tax_unknown_states": TAX_UNKNOWN_STATES_SQL,
    "zip_level_totals": ZIP_LEVEL_TOTALS_SQL,
    "header_filter": HEADER_FILTER_SQL,
    "multi_input_union": MULTI_INPUT_UNION_SQL,
    "book_lines_dedup": BOOK_LINES_DEDUP_SQL,
    "poll_lines_dedup": POLL_LINES_DEDUP_SQL,
    "word_index": WORD_INDEX_SQL,
    "book_keywords": BOOK_KEYWORDS_SQL,
    "serial_pair_report": SERIAL_PAIR_REPORT_SQL,
    "district_turnout": DISTRICT_TURNOUT_SQL,
    "district_report_by_area": DISTRICT_REPORT_BY_AREA_SQL,
    "tax_statewide_check": TAX_STATEWIDE_CHECK_SQL,
    "state_median_income": STATE_MEDIAN_INCOME_SQL,
    "district_digit_test": DISTRICT_DIGIT_TEST_SQL,
    "station_history": STATION_HISTORY_SQL,
    "pair_counts_by_book": PAIR_COUNTS_BY_BOOK_SQL,
}
