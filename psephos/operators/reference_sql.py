"""Reference SQL (DuckDB dialect) stating what queries return, over the raw tables as views.

Each constant is one statement: shared common table expressions (bronze and
silver layers restated in SQL) followed by the query's own SELECT. Tests run
these in DuckDB and compare with the Spark jobs. Dictionaries come from the
same vocabularies the Spark code uses.
"""

from __future__ import annotations

from psephos.functions.vocab import (CENSUS_SUMMARY_PREFIXES, EDUCATION_KEYS, NULL_TOKENS,
                                     PARTY_CODES, STATE_NAMES)
from psephos.sources.bronze import RESULT_DOUBLE_COLUMNS, RESULT_INT_COLUMNS

# White space as Java's Unicode class sees it (RE2's \s is ASCII only).
_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _collapse(x: str) -> str:
    return f"regexp_replace({x}, '{_WS}+', ' ', 'g')"


def _title(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all(lower({x}), '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda p: upper(p[1]) || lower(p[2:])), '')")


def _map(x: str, mapping: dict[str, str]) -> str:
    by_target: dict[str, list[str]] = {}
    for k, v in mapping.items():
        by_target.setdefault(v, []).append(k)
    arms = " ".join(f"WHEN {x} IN ({', '.join(_q(k) for k in ks)}) THEN {_q(v)}"
                    for v, ks in by_target.items())
    return f"CASE {arms} ELSE {x} END"


def _nulltok(x: str) -> str:
    return f"CASE WHEN {x} IN ({', '.join(_q(t) for t in NULL_TOKENS)}) THEN NULL ELSE {x} END"


_PLAIN = f"'^{_WS}*[+-]?[0-9]+([.][0-9]+)?{_WS}*$'"


def _int(x: str, t: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, {_PLAIN}) THEN TRY_CAST(regexp_extract({x}, "
            f"'^{_WS}*([+-]?[0-9]+)', 1) AS {t.upper()}) END")


def _dbl(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, {_PLAIN}) THEN TRY_CAST({_strip(x)} AS DOUBLE) END"


def _round(x: str, d: int) -> str:
    return f"(round_even(({x}) * {10 ** d}.0, 0) / {10 ** d}.0)"


RESULT_HEADERS = (
    "State_Name", "Assembly_No", "Constituency_No", "Year", "month", "Poll_No", "DelimID",
    "Position", "Candidate", "Sex", "Party", "Votes", "Candidate_Type", "Valid_Votes", "Electors",
    "Constituency_Name", "Constituency_Type", "Sub_Region", "N_Cand", "Turnout_Percentage",
    "Vote_Share_Percentage", "Deposit_Lost", "Margin", "Margin_Percentage", "ENOP", "pid",
    "Party_Type_TCPD", "Party_ID", "last_poll", "Contested", "Last_Party", "Last_Party_ID",
    "Last_Constituency_Name", "Same_Constituency", "Same_Party", "No_Terms", "Turncoat",
    "Incumbent", "Recontest", "MyNeta_education", "TCPD_Prof_Main", "TCPD_Prof_Main_Desc",
    "TCPD_Prof_Second", "TCPD_Prof_Second_Desc", "Election_Type")
_ALIASES = {"DelimID": "delim_id", "Candidate": "candidate_name",
            "Vote_Share_Percentage": "vote_share"}


def _bronze_results_select() -> str:
    cols = []
    for h in RESULT_HEADERS:
        name = _ALIASES.get(h, h.lower())
        src = f'"{h}"'
        if name in RESULT_INT_COLUMNS:
            cols.append(f"{_int(src, RESULT_INT_COLUMNS[name])} AS {name}")
        elif name in RESULT_DOUBLE_COLUMNS:
            cols.append(f"{_dbl(src)} AS {name}")
        else:
            cols.append(f"{_nulltok(src)} AS {name}")
    cols += ["source_file", "line_no", "landed_at"]
    return "SELECT " + ", ".join(cols) + " FROM poll_results"


BRONZE_RESULTS_CTE = f"bronze_results AS ({_bronze_results_select()})"

_STATE_RESULT = _map(_title(_strip("replace(state_name, '_', ' ')")), STATE_NAMES)
SILVER_RESULTS_CTE = f"""silver_cleaned AS (
  SELECT year, {_STATE_RESULT} AS state_name,
    {_title(_strip("replace(constituency_name, '_', ' ')"))} AS constituency_name,
    constituency_no, constituency_type, {_title(_strip("candidate_name"))} AS candidate_name, sex,
    {_map(_strip("party"), PARTY_CODES)} AS party, votes, vote_share, position,
    CASE WHEN deposit_lost IN ('yes','Yes','YES','1','True') THEN TRUE
         WHEN deposit_lost IN ('no','No','NO','0','False') THEN FALSE END AS deposit_lost,
    electors, turnout_percentage, valid_votes, n_cand, margin, margin_percentage, candidate_type,
    CASE WHEN incumbent = 'True' THEN TRUE WHEN incumbent = 'False' THEN FALSE END AS incumbent,
    CASE WHEN recontest = 'True' THEN TRUE WHEN recontest = 'False' THEN FALSE END AS recontest,
    myneta_education, election_type, landed_at, source_file, line_no
  FROM bronze_results),
silver_results AS (
  SELECT * EXCLUDE (landed_at, source_file, line_no, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY year, state_name, constituency_name, candidate_name
                                 ORDER BY landed_at, source_file, line_no) AS _rn
    FROM silver_cleaned) WHERE _rn = 1)"""

_SUMMARY = " OR ".join(f"starts_with(lower({_strip('Name')}), {_q(p)})"
                       for p in CENSUS_SUMMARY_PREFIXES)


def _count(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '^{_WS}*[+-]?[0-9]+{_WS}*$') THEN TRY_CAST({_strip(x)} AS BIGINT) END"


BRONZE_CENSUS_CTE = f"""census_states AS (
  SELECT DISTINCT "State" AS state_code, "Name" AS state_name FROM census_rows
  WHERE upper("Level") = 'STATE'),
bronze_census AS (
  SELECT d."State" AS state_code, d."District" AS district_code, s.state_name,
    d."Name" AS district_name, {_count('d."TOT_P"')} AS total_population,
    {_count('d."TOT_M"')} AS male_population, {_count('d."TOT_F"')} AS female_population,
    {_count('d."P_LIT"')} AS total_literate, {_count('d."M_LIT"')} AS male_literate,
    {_count('d."F_LIT"')} AS female_literate, {_count('d."P_SC"')} AS sc_population,
    {_count('d."P_ST"')} AS st_population, {_count('d."TOT_WORK_P"')} AS total_workers,
    d.source_file, d.line_no
  FROM census_rows d LEFT JOIN census_states s ON d."State" = s.state_code
  WHERE upper(d."Level") = 'DISTRICT' AND d."Name" IS NOT NULL AND NOT ({_SUMMARY.replace('Name', 'd."Name"')}))"""


def _place(x: str) -> str:
    return _title(_strip(_collapse(f"replace({x}, '_', ' ')")))


def _pct(a: str, b: str, d: int = 2) -> str:
    return _round(f"CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0) * 100", d)


SILVER_CENSUS_CTE = f"""silver_census AS (
  SELECT {_map(_place('state_name'), STATE_NAMES)} AS state_name,
    {_place('district_name')} AS district_name, total_population, male_population,
    female_population, {_pct('total_literate', 'total_population')} AS literacy_rate,
    {_round("CAST(female_population AS DOUBLE) / NULLIF(CAST(male_population AS DOUBLE), 0) * 1000", 2)}
      AS sex_ratio,
    {_pct('sc_population', 'total_population')} AS sc_percentage,
    {_pct('st_population', 'total_population')} AS st_percentage,
    {_pct('total_workers', 'total_population')} AS worker_participation
  FROM bronze_census WHERE total_population > 0)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_R = _with(BRONZE_RESULTS_CTE)
_S = _with(BRONZE_RESULTS_CTE, SILVER_RESULTS_CTE)
_C = _with(BRONZE_CENSUS_CTE, SILVER_CENSUS_CTE)
_SC = _with(BRONZE_RESULTS_CTE, SILVER_RESULTS_CTE, BRONZE_CENSUS_CTE, SILVER_CENSUS_CTE)

_EDU = "CASE " + " ".join(f"WHEN contains(lower({_strip('education')}), {_q(k)}) THEN {_q(b)}"
                          for k, b in EDUCATION_KEYS) + " ELSE 'Others' END"

_MONEY_T = f"regexp_replace(regexp_extract(lower(raw), '^([^~]*)', 1), '[,]|{_WS}', '', 'g')"
_MONEY_RX = "'^(?:rs\\.?)?([0-9]+(?:[.][0-9]+)?|[.][0-9]+)(crore|cr|lakh|lac)?s?\\+?$'"
_PYFLOAT = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def _pyfloat(x: str) -> str:
    s = _strip(x)
    return f"CASE WHEN regexp_matches({s}, {_PYFLOAT}) THEN TRY_CAST({s} AS DOUBLE) END"


def _legacy() -> str:
    s = f"regexp_replace({_strip('raw')}, '[, ]', '', 'g')"
    low = f"lower({s})"
    cr = _pyfloat(f"replace(replace(replace(replace({low}, 'crore', ''), 'cr', ''), 'rs', ''), '.', '')")
    lk = _pyfloat(f"replace(replace(replace(replace({low}, 'lakh', ''), 'lac', ''), 'rs', ''), '.', '')")
    plain = _pyfloat(f"replace(replace({s}, 'Rs', ''), 'rs', '')")
    return (f"coalesce(CASE WHEN contains({low}, 'cr') THEN TRY_CAST(trunc({cr} * 1e7) AS BIGINT) END, "
            f"CASE WHEN contains({low}, 'lakh') OR contains({low}, 'lac') THEN "
            f"TRY_CAST(trunc({lk} * 1e5) AS BIGINT) END, TRY_CAST(trunc({plain}) AS BIGINT))")


PARSE_MONEY_SQL = f"""WITH texts AS (
  SELECT DISTINCT raw FROM (SELECT total_assets AS raw FROM affidavit_rows
                            UNION ALL SELECT total_liabilities FROM affidavit_rows)
  WHERE raw IS NOT NULL),
parts AS (SELECT raw, {_MONEY_T} AS t FROM texts)
SELECT raw,
  CASE WHEN regexp_matches(t, {_MONEY_RX}) THEN TRY_CAST(trunc(
    CAST(regexp_extract(t, {_MONEY_RX}, 1) AS DECIMAL(38,8)) *
    CASE WHEN regexp_extract(t, {_MONEY_RX}, 2) IN ('crore', 'cr') THEN 10000000
         WHEN regexp_extract(t, {_MONEY_RX}, 2) IN ('lakh', 'lac') THEN 100000 ELSE 1 END)
    AS BIGINT) END AS amount,
  {_legacy()} AS legacy_amount
FROM parts"""

CANONICAL_STATE_SQL = f"""SELECT raw, name, {_map('name', STATE_NAMES)} AS state FROM (
  SELECT raw, {_title(_strip("replace(raw, '_', ' ')"))} AS name FROM (
    SELECT DISTINCT "State_Name" AS raw FROM poll_results WHERE "State_Name" IS NOT NULL))"""

CANONICAL_PARTY_SQL = f"""SELECT raw, {_map(_strip('raw'), PARTY_CODES)} AS party FROM (
  SELECT DISTINCT raw FROM (SELECT "Party" AS raw FROM poll_results
                            UNION ALL SELECT party FROM affidavit_rows) WHERE raw IS NOT NULL)"""

BUCKET_EDUCATION_SQL = f"""SELECT education, {_EDU} AS bucket FROM (
  SELECT DISTINCT education FROM affidavit_rows)"""

BRONZE_RESULTS_SQL = _R + "SELECT * FROM bronze_results"
SILVER_RESULTS_SQL = _S + "SELECT * FROM silver_results"
BRONZE_CENSUS_SQL = _with(BRONZE_CENSUS_CTE) + "SELECT * FROM bronze_census"
SILVER_CENSUS_SQL = _C + "SELECT * FROM silver_census"


def _check(name: str, viol: str, total: str, passed: str | None = None,
           src: str = "bronze_results") -> str:
    ok = passed or "violations = 0"
    return (_R + f"SELECT '{name}' AS \"check\", {ok} AS passed, violations, total FROM ("
            f"SELECT CAST({viol} AS BIGINT) AS violations, CAST({total} AS BIGINT) AS total "
            f"FROM {src})")


CHECK_NOT_NULL_SQL = _check("not_null", "count(*) FILTER (WHERE constituency_name IS NULL)",
                            "count(*)")
CHECK_RANGE_SQL = _check("range", "count(*) FILTER (WHERE vote_share < 0 OR vote_share > 100)",
                         "count(vote_share)")
CHECK_POSITIVE_SQL = _check("positive", "count(*) FILTER (WHERE position <= 0)",
                            "count(position)")
CHECK_YEAR_BOUNDS_SQL = _check("year_bounds",
                               "count(*) FILTER (WHERE year < 1950 OR year > 2030)",
                               "count(year)", "total > 0 AND violations = 0")
CHECK_UNIQUE_SQL = _R + """SELECT 'unique' AS "check", violations = 0 AS passed, violations, total
FROM (SELECT CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS violations,
             CAST(coalesce(sum(n), 0) AS BIGINT) AS total
      FROM (SELECT count(*) AS n FROM bronze_results
            GROUP BY year, state_name, constituency_name, candidate_name))"""
CHECK_GROUP_SUM_SQL = _R + """SELECT 'group_sum' AS "check",
  total > 0 AND (total - violations) >= 0.95 * total AS passed, violations, total
FROM (SELECT CAST(count(*) FILTER (WHERE s < 95 OR s > 105) AS BIGINT) AS violations,
             CAST(count(*) AS BIGINT) AS total
      FROM (SELECT coalesce(sum(vote_share), 0) AS s FROM bronze_results
            WHERE year IS NOT NULL AND state_name IS NOT NULL AND constituency_name IS NOT NULL
            GROUP BY year, state_name, constituency_name))"""

LOAD_SUMMARY_SQL = _R + """SELECT min(year) AS min_year, max(year) AS max_year,
  CAST(count(DISTINCT year) AS BIGINT) AS elections,
  CAST(count(DISTINCT state_name) AS BIGINT) AS states FROM bronze_results"""

CANDIDATES_PER_YEAR_SQL = _S + """SELECT year, CAST(count(*) AS BIGINT) AS candidates
FROM silver_results WHERE year IS NOT NULL GROUP BY year ORDER BY year"""

TOP_PARTIES_BY_CANDIDATES_SQL = _S + """SELECT CAST(row_number() OVER (ORDER BY candidates DESC,
  party ASC NULLS LAST) AS INTEGER) AS rank, party, candidates FROM (
  SELECT party, CAST(count(*) AS BIGINT) AS candidates FROM silver_results WHERE year = 2019
  GROUP BY party) ORDER BY rank LIMIT 10"""

MAJOR_PARTY_PERFORMANCE_SQL = _S + """SELECT party, total_candidates, total_wins, avg_vote_share,
  CAST(total_wins AS DOUBLE) / total_candidates * 100 AS win_rate_pct FROM (
  SELECT party, CAST(count(candidate_name) AS BIGINT) AS total_candidates,
    CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS total_wins,
    avg(vote_share) AS avg_vote_share
  FROM silver_results WHERE party IS NOT NULL GROUP BY party)
WHERE total_candidates >= 50 ORDER BY win_rate_pct DESC, party ASC LIMIT 15"""

STATE_TURNOUT_SQL = _S + """SELECT CAST(row_number() OVER (ORDER BY turnout_percentage DESC,
  state_name) AS INTEGER) AS ordinal, state_name, turnout_percentage FROM (
  SELECT state_name, avg(turnout_percentage) AS turnout_percentage FROM silver_results
  WHERE state_name IS NOT NULL GROUP BY state_name) WHERE turnout_percentage IS NOT NULL"""

CLASS_BALANCE_SQL = _S + f"""SELECT lost, won, {_round('CAST(lost AS DOUBLE) / (lost + won) * 100', 2)} AS lost_pct,
  {_round('CAST(won AS DOUBLE) / (lost + won) * 100', 2)} AS won_pct,
  CAST(lost // greatest(1, won) AS BIGINT) AS imbalance_ratio FROM (
  SELECT CAST(count(*) FILTER (WHERE coalesce(position = 1, FALSE) = FALSE) AS BIGINT) AS lost,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS won FROM silver_results)"""

STATE_PARTY_SEATS_SQL = _S + """SELECT year, state_name, party,
  CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS seats,
  CAST(count(*) AS BIGINT) AS contested FROM silver_results
WHERE year IS NOT NULL AND state_name IS NOT NULL AND party IS NOT NULL
GROUP BY year, state_name, party HAVING count(*) FILTER (WHERE position = 1) >= 1"""

STATE_DEMOGRAPHICS_SQL = _C + """SELECT state_name, avg(literacy_rate) AS literacy_rate,
  avg(sex_ratio) AS sex_ratio, avg(sc_percentage) AS sc_percentage,
  avg(st_percentage) AS st_percentage, avg(worker_participation) AS worker_participation
FROM silver_census WHERE state_name IS NOT NULL GROUP BY state_name"""

TOP_DISTRICTS_SQL = _C + """SELECT CAST(row_number() OVER (ORDER BY total_population DESC,
  state_name ASC NULLS LAST, district_name ASC NULLS LAST) AS INTEGER) AS rank, state_name,
  district_name, total_population, literacy_rate, sex_ratio FROM silver_census
ORDER BY rank LIMIT 10"""

_STATE_LIT = """state_lit AS (SELECT state_name, avg(literacy_rate) AS literacy_rate
  FROM silver_census WHERE state_name IS NOT NULL GROUP BY state_name
  HAVING avg(literacy_rate) IS NOT NULL)"""

LITERACY_EXTREMES_SQL = _with(BRONZE_CENSUS_CTE, SILVER_CENSUS_CTE, _STATE_LIT) + """,
ranked AS (SELECT CAST(row_number() OVER (ORDER BY literacy_rate DESC, state_name) AS INTEGER)
  AS rank, state_name, literacy_rate, count(*) OVER () AS n FROM state_lit)
SELECT 'top' AS tag, rank, state_name, literacy_rate FROM ranked WHERE rank <= 5
UNION ALL
SELECT 'bottom' AS tag, rank, state_name, literacy_rate FROM ranked WHERE rank > n - 5"""

LITERACY_VS_TURNOUT_SQL = _with(BRONZE_RESULTS_CTE, SILVER_RESULTS_CTE, BRONZE_CENSUS_CTE,
                                SILVER_CENSUS_CTE, _STATE_LIT) + """
SELECT l.state_name, l.literacy_rate, t.avg_turnout FROM state_lit l JOIN (
  SELECT state_name, avg(turnout_percentage) AS avg_turnout FROM silver_results
  GROUP BY state_name) t ON l.state_name = t.state_name"""

LINEAR_TREND_SQL = "WITH pairs AS (" + LITERACY_VS_TURNOUT_SQL + """)
SELECT CAST(count(*) AS BIGINT) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(literacy_rate) > 0 AND var_pop(avg_turnout) > 0
       THEN corr(avg_turnout, literacy_rate) END AS r,
  CASE WHEN count(*) >= 2 AND var_pop(literacy_rate) > 0
       THEN regr_slope(avg_turnout, literacy_rate) END AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(literacy_rate) > 0
       THEN regr_intercept(avg_turnout, literacy_rate) END AS intercept
FROM pairs WHERE literacy_rate IS NOT NULL AND avg_turnout IS NOT NULL"""

VALIDATE_PROFILES_SQL = """SELECT profile_id, party, criminal_cases, serious_criminal_cases,
  education, total_assets, total_liabilities, total_population, literacy_rate, sex_ratio,
  sc_percentage, st_percentage, worker_participation, electors, turnout_percentage,
  total_candidates, error IS NULL AS valid, error FROM (
  SELECT *, NULLIF(concat_ws(',',
      CASE WHEN criminal_cases < 0 THEN 'criminal_cases' END,
      CASE WHEN serious_criminal_cases < 0 THEN 'serious_criminal_cases' END,
      CASE WHEN turnout_percentage < 0 OR turnout_percentage > 100
           THEN 'turnout_percentage' END,
      CASE WHEN total_candidates < 2 THEN 'total_candidates' END), '') AS error
  FROM (SELECT profile_id, coalesce(party, 'IND') AS party,
      coalesce(criminal_cases, 0) AS criminal_cases,
      coalesce(serious_criminal_cases, 0) AS serious_criminal_cases,
      coalesce(education, 'Graduate') AS education, total_assets, total_liabilities,
      total_population, literacy_rate, sex_ratio, sc_percentage, st_percentage,
      worker_participation, electors, CAST(coalesce(turnout_percentage, 65.0) AS DOUBLE)
      AS turnout_percentage, coalesce(total_candidates, 10) AS total_candidates
    FROM score_requests))"""

OPEN_DATA_COVERAGE_SQL = """WITH p AS (
  SELECT resource_id,
    coalesce(json_valid(body) AND json_type(body, '$') = 'OBJECT'
             AND json_type(body, '$.records') = 'ARRAY', FALSE) AS good, body
  FROM open_data_pages)
SELECT resource_id, CAST(count(*) AS BIGINT) AS pages,
  CAST(count(*) FILTER (WHERE NOT good) AS BIGINT) AS bad_pages,
  CAST(coalesce(sum(CASE WHEN good THEN json_array_length(body, '$.records') END), 0) AS BIGINT)
    AS records,
  max(CASE WHEN good THEN TRY_CAST(json_extract(body, '$.total') AS BIGINT) END) AS stated_total,
  coalesce(CAST(coalesce(sum(CASE WHEN good THEN json_array_length(body, '$.records') END), 0)
                AS BIGINT) = max(CASE WHEN good THEN TRY_CAST(json_extract(body, '$.total')
                AS BIGINT) END), FALSE) AS complete
FROM p GROUP BY resource_id"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "bronze_results": BRONZE_RESULTS_SQL,
    "silver_results": SILVER_RESULTS_SQL,
    "bronze_census": BRONZE_CENSUS_SQL,
    "silver_census": SILVER_CENSUS_SQL,
    "canonical_state": CANONICAL_STATE_SQL,
    "canonical_party": CANONICAL_PARTY_SQL,
    "bucket_education": BUCKET_EDUCATION_SQL,
    "parse_money": PARSE_MONEY_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_range": CHECK_RANGE_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_group_sum": CHECK_GROUP_SUM_SQL,
    "check_positive": CHECK_POSITIVE_SQL,
    "check_year_bounds": CHECK_YEAR_BOUNDS_SQL,
    "load_summary": LOAD_SUMMARY_SQL,
    "candidates_per_year": CANDIDATES_PER_YEAR_SQL,
    "top_parties_by_candidates": TOP_PARTIES_BY_CANDIDATES_SQL,
    "major_party_performance": MAJOR_PARTY_PERFORMANCE_SQL,
    "state_turnout": STATE_TURNOUT_SQL,
    "class_balance": CLASS_BALANCE_SQL,
    "state_party_seats": STATE_PARTY_SEATS_SQL,
    "state_demographics": STATE_DEMOGRAPHICS_SQL,
    "top_districts": TOP_DISTRICTS_SQL,
    "literacy_extremes": LITERACY_EXTREMES_SQL,
    "literacy_vs_turnout": LITERACY_VS_TURNOUT_SQL,
    "linear_trend": LINEAR_TREND_SQL,
    "validate_profiles": VALIDATE_PROFILES_SQL,
    "open_data_coverage": OPEN_DATA_COVERAGE_SQL,
}
