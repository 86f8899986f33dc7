"""Reference SQL for DuckDB stating what the batch jobs return.

Each constant is a complete DuckDB query over the input tables registered as
views under their names (``stt_feed1``, ``stt_feed2``, ``stt1_staged``,
``stt2_staged``, ``feed_lines``).  They are written independently of the Spark
jobs (window functions instead of grouped maxima) so that comparing the two
checks both.  :func:`oracle_queries` maps each job's name to its SQL.
"""

from __future__ import annotations

from ledgerkit.functions.cleaning import NA_TOKENS, WHITESPACE

_WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)
_NA = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def _missing(col: str) -> str:
    return f"({col} IS NULL OR {col} IN ({_NA}))"


# Both feeds with every row's cleaning outcome; ``reason`` is null for kept rows.
CLASSIFIED_FEEDS_SQL = f"""
raw AS (
  SELECT 1 AS feed, number AS stt, date, client_code, client_type, amount,
         src_file, line_no, received_at FROM stt_feed1
  UNION ALL
  SELECT 2, stt, date, client_code, client_type, amount,
         src_file, line_no, received_at FROM stt_feed2
),
trimmed AS (
  SELECT *, trim(date, {_WS}) AS d_txt, trim(amount, {_WS}) AS a_txt FROM raw
),
parsed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(d_txt, '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,6}})?)?)?')
        THEN TRY_CAST(replace(d_txt, 'T', ' ') AS TIMESTAMP)
      WHEN regexp_full_match(d_txt, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime(d_txt, '%m/%d/%Y')
      WHEN regexp_full_match(d_txt, '\\d{{4}}/\\d{{1,2}}/\\d{{1,2}}') THEN try_strptime(d_txt, '%Y/%m/%d')
    END AS c_date,
    CASE WHEN regexp_full_match(a_txt, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
      THEN TRY_CAST(a_txt AS DECIMAL(28,6)) END AS parsed_amount
  FROM trimmed
),
classified AS (
  SELECT feed, stt AS raw_stt, date AS raw_date, client_code AS raw_client_code,
    client_type AS raw_client_type, amount AS raw_amount, src_file, line_no, received_at,
    CASE
      WHEN {_missing('stt')} THEN 'missing_stt'
      WHEN {_missing('date')} THEN 'missing_date'
      WHEN {_missing('client_code')} THEN 'missing_client_code'
      WHEN {_missing('client_type')} THEN 'missing_client_type'
      WHEN {_missing('amount')} THEN 'missing_amount'
      WHEN c_date IS NULL THEN 'invalid_date'
    END AS reason,
    parsed_amount IS NULL AS amount_zeroed,
    trim(stt, {_WS}) AS stt, c_date AS date, trim(client_code, {_WS}) AS client_code,
    trim(upper(client_type), {_WS}) AS client_type,
    coalesce(parsed_amount, CAST(0 AS DECIMAL(28,6))) AS amount
  FROM parsed
),
clean AS (
  SELECT feed, stt, date, client_code, client_type, amount, src_file, line_no, received_at
  FROM classified WHERE reason IS NULL
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, stt
      ORDER BY CAST(date AS DATE) DESC, received_at DESC, src_file DESC, line_no DESC) AS rn
    FROM clean) WHERE rn = 1
),
ledger AS (
  SELECT stt, CAST(date AS DATE) AS date, client_code, client_type, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY stt ORDER BY feed DESC) AS pick FROM latest
  ) WHERE pick = 1
),
recency AS (
  SELECT stt, date, client_code, client_type, amount, feed FROM (
    SELECT *, row_number() OVER (PARTITION BY stt
      ORDER BY date DESC, feed DESC, received_at DESC, src_file DESC, line_no DESC) AS rn
    FROM clean) WHERE rn = 1
),
summary AS (
  SELECT date, client_code, CAST(count(*) AS BIGINT) AS stt_count,
    CAST(trunc(coalesce(sum(amount) FILTER (WHERE client_type = 'C'), 0)) AS BIGINT) AS debit,
    CAST(trunc(coalesce(sum(amount) FILTER (WHERE client_type = 'V'), 0)) AS BIGINT) AS credit
  FROM ledger GROUP BY date, client_code
)"""


def _with(body: str, extra: str = "") -> str:
    return f"WITH {CLASSIFIED_FEEDS_SQL}{extra}\n{body}"


CLEAN_FEED_SQL = _with("SELECT * FROM clean")
LATEST_PER_KEY_SQL = _with(
    "SELECT feed, stt, CAST(date AS DATE) AS date, client_code, client_type, amount FROM latest"
)
MERGE_BY_PRIORITY_SQL = _with("SELECT * FROM ledger")
MERGE_BY_RECENCY_SQL = _with("SELECT * FROM recency")
BILLING_SUMMARY_SQL = _with("SELECT * FROM summary")
TOTALS_BY_TYPE_SQL = _with(
    "SELECT date, client_code, client_type, CAST(sum(amount) AS DECIMAL(38,6)) AS total_amount,"
    " CAST(count(*) AS BIGINT) AS stt_count FROM ledger GROUP BY ALL"
)
UNBILLED_SIDE_RECEIPTS_SQL = _with("SELECT * FROM ledger WHERE client_type NOT IN ('C', 'V')")
CLIENT_MONTH_BILLING_SQL = _with(
    "SELECT client_code, CAST(date_trunc('month', date) AS DATE) AS month,"
    " CAST(count(*) AS BIGINT) AS days, CAST(sum(stt_count) AS BIGINT) AS stt_count,"
    " CAST(sum(debit) AS BIGINT) AS debit, CAST(sum(credit) AS BIGINT) AS credit"
    " FROM summary GROUP BY ALL"
)
CLIENT_BILLING_LOOKUP_SQL = _with(
    "SELECT * FROM summary WHERE client_code = 'KN000001'"
    " AND date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'"
)
BILLING_AS_OF_CUTOFF_SQL = _with("SELECT * FROM summary").replace(
    "FROM stt_feed1", "FROM stt_feed1 WHERE received_at < TIMESTAMP '2026-04-01 00:00:00'"
).replace("FROM stt_feed2", "FROM stt_feed2 WHERE received_at < TIMESTAMP '2026-04-01 00:00:00'")
FEED_QUARANTINE_SQL = _with(
    "SELECT feed, src_file, line_no, raw_stt AS stt, raw_date AS date,"
    " raw_client_code AS client_code, raw_client_type AS client_type, raw_amount AS amount, reason"
    " FROM classified WHERE reason IS NOT NULL"
)
AMOUNT_COERCIONS_SQL = _with(
    "SELECT feed, src_file, line_no, raw_stt AS stt, raw_amount FROM classified"
    " WHERE reason IS NULL AND amount_zeroed"
)
FEED_QUALITY_PROFILE_SQL = _with(
    "SELECT feed, coalesce(reason, CASE WHEN amount_zeroed THEN 'amount_zeroed' ELSE 'kept' END)"
    " AS outcome, CAST(count(*) AS BIGINT) AS rows FROM classified GROUP BY ALL"
)
FILE_CONTROL_TOTALS_SQL = _with(
    "SELECT feed, src_file, min(received_at) AS first_received_at, CAST(count(*) AS BIGINT) AS rows,"
    " CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS kept_rows,"
    " CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS dropped_rows,"
    " CAST(coalesce(sum(amount) FILTER (WHERE reason IS NULL), 0) AS DECIMAL(38,6)) AS kept_amount"
    " FROM classified GROUP BY feed, src_file"
)
REPEATED_FILE_LOADS_SQL = _with(
    "SELECT feed, src_file, CAST(count(DISTINCT line_no) AS BIGINT) AS lines,"
    " CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(DISTINCT line_no) AS BIGINT) AS extra_rows"
    " FROM raw GROUP BY feed, src_file HAVING count(*) > count(DISTINCT line_no)"
)
ARRIVAL_LAG_PROFILE_SQL = _with(
    "SELECT feed, CAST(CAST(received_at AS DATE) - CAST(date AS DATE) AS INTEGER) AS lag_days,"
    " CAST(count(*) AS BIGINT) AS rows FROM clean GROUP BY ALL"
)
IN_FEED_DUPLICATE_RECEIPTS_SQL = _with(
    "SELECT feed, stt, CAST(count(*) AS BIGINT) AS rows,"
    " CAST(count(DISTINCT (date, client_code, client_type, amount)) AS BIGINT) AS versions,"
    " min(date) AS first_date, max(date) AS last_date FROM clean GROUP BY feed, stt HAVING count(*) > 1"
)
TRIM_COLLISIONS_SQL = _with(
    "SELECT stt, list_sort(list(DISTINCT raw_stt)) AS raw_ids, CAST(count(*) AS BIGINT) AS rows"
    " FROM classified WHERE reason IS NULL GROUP BY stt HAVING count(DISTINCT raw_stt) >= 2"
)
_PAIRS = """,
pairs AS (
  SELECT o.stt, CAST(o.date AS DATE) AS od, CAST(n.date AS DATE) AS nd,
    o.client_code AS oc, n.client_code AS nc, o.client_type AS ot, n.client_type AS nt,
    o.amount AS oa, n.amount AS na
  FROM latest o JOIN latest n ON o.stt = n.stt AND o.feed = 1 AND n.feed = 2
)"""
OVERRIDE_AUDIT_SQL = _with(
    "SELECT stt, od AS old_date, nd AS new_date, oc AS old_client_code, nc AS new_client_code,"
    " ot AS old_client_type, nt AS new_client_type, oa AS old_amount, na AS new_amount,"
    " list_filter([CASE WHEN od <> nd THEN 'date' END, CASE WHEN oc <> nc THEN 'client_code' END,"
    " CASE WHEN ot <> nt THEN 'client_type' END, CASE WHEN oa <> na THEN 'amount' END],"
    " lambda x: x IS NOT NULL) AS changed FROM pairs",
    _PAIRS,
)
BACKDATED_CORRECTIONS_SQL = _with(
    "SELECT stt, od AS feed1_date, nd AS feed2_date, CAST(od - nd AS INTEGER) AS days_earlier"
    " FROM pairs WHERE nd < od",
    _PAIRS,
)
CLIENT_MOVES_SQL = _with(
    "SELECT stt, od AS from_date, oc AS from_client, oa AS from_amount, nd AS to_date,"
    " nc AS to_client, na AS to_amount FROM pairs WHERE od <> nd OR oc <> nc",
    _PAIRS,
)
POLICY_DISAGREEMENT_SQL = _with(
    "SELECT p.stt, p.date AS p_date, r.date AS r_date, p.client_code AS p_client_code,"
    " r.client_code AS r_client_code, p.client_type AS p_client_type, r.client_type AS r_client_type,"
    " p.amount AS p_amount, r.amount AS r_amount FROM ledger p JOIN recency r USING (stt)"
    " WHERE p.date <> CAST(r.date AS DATE) OR p.client_code <> r.client_code"
    " OR p.client_type <> r.client_type OR p.amount <> r.amount"
)
_REJECTED = """,
rejected AS (
  SELECT c.src_file, c.line_no, c.stt, c.reason, l.date AS kept_date, l.amount AS kept_amount
  FROM classified c JOIN ledger l ON l.stt = c.stt
  WHERE c.feed = 2 AND c.reason IS NOT NULL AND NOT (c.raw_stt IS NULL OR c.raw_stt IN ({na}))
    AND c.stt IN (SELECT stt FROM clean WHERE feed = 1)
    AND c.stt NOT IN (SELECT stt FROM clean WHERE feed = 2)
)""".format(na=_NA)
INCOMPLETE_CORRECTIONS_SQL = _with("SELECT * FROM rejected", _REJECTED)
MERGE_OVERLAP_STATS_SQL = _with(
    """SELECT
  (SELECT CAST(count(DISTINCT stt) AS BIGINT) FROM clean WHERE feed = 1) AS feed1_receipts,
  (SELECT CAST(count(DISTINCT stt) AS BIGINT) FROM clean WHERE feed = 2) AS feed2_receipts,
  (SELECT CAST(count(*) AS BIGINT) FROM (
     SELECT stt FROM classified WHERE feed = 1 AND NOT (raw_stt IS NULL OR raw_stt IN ({na}))
     INTERSECT
     SELECT stt FROM classified WHERE feed = 2 AND NOT (raw_stt IS NULL OR raw_stt IN ({na})))) AS shared_ids,
  (SELECT CAST(count(*) AS BIGINT) FROM (
     SELECT stt FROM clean WHERE feed = 1 INTERSECT SELECT stt FROM clean WHERE feed = 2)) AS overrides,
  (SELECT CAST(count(DISTINCT stt) AS BIGINT) FROM rejected) AS rejected_corrections,
  (SELECT CAST(count(*) AS BIGINT) FROM ledger) AS merged_receipts""".format(na=_NA),
    _REJECTED,
)
BILLING_RUN_METRICS_SQL = _with(
    "SELECT (SELECT CAST(count(*) AS BIGINT) FROM clean WHERE feed = 1) AS stt1_rows,"
    " (SELECT CAST(count(*) AS BIGINT) FROM clean WHERE feed = 2) AS stt2_rows,"
    " (SELECT CAST(count(*) AS BIGINT) FROM ledger) AS merged_rows,"
    " (SELECT CAST(count(*) AS BIGINT) FROM summary) AS summary_rows"
)
SUMMARY_RECONCILIATION_CHECKS_SQL = _with(
    """, figures AS (
  SELECT (SELECT count(*) FROM ledger) AS n, (SELECT count(DISTINCT stt) FROM ledger) AS nd,
    (SELECT coalesce(sum(amount), 0) FROM ledger WHERE client_type = 'C') AS ce,
    (SELECT coalesce(sum(amount), 0) FROM ledger WHERE client_type = 'V') AS ve,
    (SELECT coalesce(sum(stt_count), 0) FROM summary) AS sc,
    (SELECT coalesce(sum(debit), 0) FROM summary) AS sd,
    (SELECT coalesce(sum(credit), 0) FROM summary) AS scr,
    (SELECT count(*) FROM summary) AS rows
)
SELECT check_name, CAST(expected AS DECIMAL(38,6)) AS expected, CAST(actual AS DECIMAL(38,6)) AS actual, passed
FROM (
  SELECT 'ledger_unique' AS check_name, n AS expected, nd AS actual, n = nd AS passed FROM figures
  UNION ALL SELECT 'count_total', n, sc, n = sc FROM figures
  UNION ALL SELECT 'debit_total', ce, sd, abs(ce - sd) < rows FROM figures
  UNION ALL SELECT 'credit_total', ve, scr, abs(ve - scr) < rows FROM figures
)"""
)
MAX_SIDE = """,
max_side AS (
  SELECT date, client_code,
    CAST(greatest(count(*) FILTER (WHERE client_type = 'C'), count(*) FILTER (WHERE client_type = 'V')) AS BIGINT) AS "STT Count",
    CAST(trunc(coalesce(sum(amount) FILTER (WHERE client_type = 'C'), 0)) AS BIGINT) AS "Debit",
    CAST(trunc(coalesce(sum(amount) FILTER (WHERE client_type = 'V'), 0)) AS BIGINT) AS "Credit"
  FROM recency WHERE client_type IN ('C', 'V') GROUP BY date, client_code
)"""
BILLING_SUMMARY_MAX_SIDE_SQL = _with("SELECT * FROM max_side", MAX_SIDE)
POLICY_SUMMARY_DIFF_SQL = _with(
    """, r AS (
  SELECT CAST(date AS DATE) AS date, client_code, CAST(sum("STT Count") AS BIGINT) AS r_stt_count,
    CAST(sum("Debit") AS BIGINT) AS r_debit, CAST(sum("Credit") AS BIGINT) AS r_credit
  FROM max_side GROUP BY ALL
)
SELECT coalesce(d.date, r.date) AS date, coalesce(d.client_code, r.client_code) AS client_code,
  d.stt_count AS d_stt_count, r.r_stt_count, d.debit AS d_debit, r.r_debit, d.credit AS d_credit, r.r_credit
FROM summary d FULL OUTER JOIN r ON d.date = r.date AND d.client_code = r.client_code
WHERE d.stt_count IS DISTINCT FROM r.r_stt_count OR d.debit IS DISTINCT FROM r.r_debit
  OR d.credit IS DISTINCT FROM r.r_credit""",
    MAX_SIDE,
)

# Staging history, alone and with the current feeds pending as the next load.
_STAGED = """,
history AS (
  SELECT 1 AS feed, stt, date, client_code, client_type, amount, load_id, seq,
    NULL::TIMESTAMP AS p_recv, NULL::VARCHAR AS p_src, NULL::BIGINT AS p_line FROM stt1_staged
  UNION ALL
  SELECT 2, stt, date, client_code, client_type, amount, load_id, seq, NULL, NULL, NULL FROM stt2_staged
),
next_load AS (SELECT coalesce(max(load_id), 0) + 1 AS id FROM history),
everything AS (
  SELECT *, false AS pending FROM history
  UNION ALL
  SELECT feed, stt, CAST(date AS DATE), client_code, client_type, amount,
    (SELECT id FROM next_load), NULL, received_at, src_file, line_no, true FROM clean
),
ranked_all AS (
  SELECT *, row_number() OVER (PARTITION BY stt ORDER BY feed DESC, date DESC, load_id DESC,
    seq DESC NULLS LAST, p_recv DESC, p_src DESC, p_line DESC) AS rk FROM everything
),
rerun_ledger AS (SELECT stt, date, client_code, client_type, amount FROM ranked_all WHERE rk = 1),
rerun_summary AS (
  SELECT date, client_code, CAST(count(*) AS BIGINT) AS stt_count,
    CAST(trunc(coalesce(sum(amount) FILTER (WHERE client_type = 'C'), 0)) AS BIGINT) AS debit,
    CAST(trunc(coalesce(sum(amount) FILTER (WHERE client_type = 'V'), 0)) AS BIGINT) AS credit
  FROM rerun_ledger GROUP BY date, client_code
),
history_ledger AS (
  SELECT stt, date, client_code, client_type, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY stt ORDER BY feed DESC, date DESC, load_id DESC, seq DESC) AS rk
    FROM history) WHERE rk = 1
),
history_summary AS (
  SELECT date, client_code, CAST(count(*) AS BIGINT) AS stt_count,
    CAST(trunc(coalesce(sum(amount) FILTER (WHERE client_type = 'C'), 0)) AS BIGINT) AS debit,
    CAST(trunc(coalesce(sum(amount) FILTER (WHERE client_type = 'V'), 0)) AS BIGINT) AS credit
  FROM history_ledger GROUP BY date, client_code
)"""
ACCUMULATED_BILLING_RERUN_SQL = _with("SELECT * FROM rerun_summary", _STAGED)
ORPHANED_STAGED_RECEIPTS_SQL = _with(
    "SELECT l.*, (SELECT max(load_id) FROM history h WHERE h.stt = l.stt) AS last_load_id"
    " FROM rerun_ledger l WHERE l.stt NOT IN (SELECT stt FROM clean)",
    _STAGED,
)
STALE_OVERRIDE_CHECK_SQL = _with(
    """SELECT w.stt, w.load_id AS f2_load_id, w.date AS f2_date, w.amount AS f2_amount,
  f.load_id AS f1_load_id, f.date AS f1_date, f.amount AS f1_amount
FROM ranked_all w
JOIN (SELECT *, row_number() OVER (PARTITION BY stt ORDER BY date DESC, load_id DESC,
        seq DESC NULLS LAST, p_recv DESC, p_src DESC, p_line DESC) AS r1 FROM everything WHERE feed = 1) f
  ON f.stt = w.stt AND f.r1 = 1
WHERE w.rk = 1 AND w.feed = 2
  AND w.load_id < (SELECT max(load_id) FROM everything e WHERE e.stt = w.stt AND e.feed = 1)""",
    _STAGED,
)
SUMMARY_CHANGE_BY_RUN_SQL = _with(
    """SELECT coalesce(o.date, n.date) AS date, coalesce(o.client_code, n.client_code) AS client_code,
  CASE WHEN o.date IS NULL THEN 'added' WHEN n.date IS NULL THEN 'removed' ELSE 'changed' END AS status,
  o.stt_count AS old_stt_count, n.stt_count AS new_stt_count, o.debit AS old_debit, n.debit AS new_debit,
  o.credit AS old_credit, n.credit AS new_credit
FROM history_summary o FULL OUTER JOIN rerun_summary n ON o.date = n.date AND o.client_code = n.client_code
WHERE o.stt_count IS DISTINCT FROM n.stt_count OR o.debit IS DISTINCT FROM n.debit
  OR o.credit IS DISTINCT FROM n.credit""",
    _STAGED,
)
STAGING_DUPLICATE_LOADS_SQL = _with(
    """SELECT feed, load_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM history e WHERE e.feed = h.feed AND e.stt = h.stt AND e.date = h.date
      AND e.client_code = h.client_code AND e.client_type = h.client_type
      AND e.amount = h.amount AND e.load_id < h.load_id)) AS BIGINT) AS repeated_rows
FROM history h GROUP BY feed, load_id""",
    _STAGED,
)
RECEIPT_VERSION_HISTORY_SQL = _with(
    """SELECT stt, feed, load_id, seq, date, client_code, client_type, amount,
  CAST(row_number() OVER (PARTITION BY stt ORDER BY feed DESC, date DESC, load_id DESC, seq DESC) AS INTEGER) AS rank,
  CAST(count(*) OVER (PARTITION BY stt) AS BIGINT) AS versions
FROM history""",
    _STAGED,
)
KEYED_UPSERT_SQL = _with(
    """SELECT stt, date, client_code, client_type, amount FROM history_ledger
WHERE stt NOT IN (SELECT stt FROM latest WHERE feed = 2)
UNION ALL
SELECT stt, CAST(date AS DATE), client_code, client_type, amount FROM latest WHERE feed = 2""",
    _STAGED,
)
BILLING_AS_OF_EACH_LOAD_SQL = _with(
    """, loads AS (SELECT DISTINCT load_id AS k FROM history),
per_load AS (
  SELECT k AS load_id, stt, date, client_code, client_type, amount FROM (
    SELECT l.k, h.*, row_number() OVER (PARTITION BY l.k, h.stt
      ORDER BY h.feed DESC, h.date DESC, h.load_id DESC, h.seq DESC) AS rk
    FROM loads l JOIN history h ON h.load_id <= l.k) WHERE rk = 1
)
SELECT load_id, date, client_code, CAST(count(*) AS BIGINT) AS stt_count,
  CAST(trunc(coalesce(sum(amount) FILTER (WHERE client_type = 'C'), 0)) AS BIGINT) AS debit,
  CAST(trunc(coalesce(sum(amount) FILTER (WHERE client_type = 'V'), 0)) AS BIGINT) AS credit
FROM per_load GROUP BY load_id, date, client_code""",
    _STAGED,
)

CLIENT_ACCOUNT_STATEMENT_SQL = _with(
    """SELECT client_code, date, CAST(closing - debit + credit AS BIGINT) AS opening_balance, debit, credit,
  CAST(closing AS BIGINT) AS closing_balance
FROM (SELECT *, sum(debit - credit) OVER (PARTITION BY client_code ORDER BY date) AS closing FROM summary)"""
)
LATE_ROW_IMPACT_SQL = _with(
    """SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS receipts,
  CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_receipts,
  CAST(coalesce(sum(amount) FILTER (WHERE late AND client_type = 'C'), 0) AS DECIMAL(38,6)) AS late_debit,
  CAST(coalesce(sum(amount) FILTER (WHERE late AND client_type = 'V'), 0) AS DECIMAL(38,6)) AS late_credit
FROM (SELECT *, CAST(received_at AS DATE) - CAST(date AS DATE) > 7 AS late,
        row_number() OVER (PARTITION BY stt ORDER BY feed DESC) AS pick FROM latest)
WHERE pick = 1 GROUP BY 1"""
)
POSSIBLE_DOUBLE_BILLING_SQL = _with(
    """SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY date, client_code, client_type, amount) AS same_receipts
  FROM ledger WHERE client_type IN ('C', 'V') AND amount <> 0) WHERE same_receipts > 1"""
)
CLIENT_SUMMARY_RESTATEMENT_SQL = _with(
    """, o AS (SELECT client_code, date_trunc('month', date) AS m, sum(stt_count) AS n, sum(debit) AS d, sum(credit) AS c
  FROM history_summary GROUP BY ALL),
a AS (SELECT client_code, date_trunc('month', date) AS m, sum(stt_count) AS n, sum(debit) AS d, sum(credit) AS c
  FROM rerun_summary GROUP BY ALL)
SELECT coalesce(o.client_code, a.client_code) AS client_code, CAST(coalesce(o.m, a.m) AS DATE) AS month,
  o.n AS old_stt_count, a.n AS new_stt_count, o.d AS old_debit, a.d AS new_debit, o.c AS old_credit, a.c AS new_credit
FROM o FULL OUTER JOIN a ON o.client_code = a.client_code AND o.m = a.m
WHERE (o.n, o.d, o.c) IS DISTINCT FROM (a.n, a.d, a.c)""",
    _STAGED,
)
STAGING_COMPACTION_SQL = """SELECT feed, stt, date, client_code, client_type, amount, load_id, seq, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY feed, stt ORDER BY date DESC, load_id DESC, seq DESC) AS rk
  FROM (SELECT 1 AS feed, * FROM stt1_staged UNION ALL BY NAME SELECT 2 AS feed, * FROM stt2_staged)) WHERE rk = 1"""


# The ledger is ranked anew for every moment at which a receipt's rows landed.
RECEIPT_LEDGER_TIMELINE_SQL = _with(
    """SELECT stt, valid_from, lead(valid_from) OVER (PARTITION BY stt ORDER BY valid_from) AS valid_to,
  date, client_code, client_type, amount FROM changes WHERE former IS DISTINCT FROM v""",
    """,
moments AS (SELECT DISTINCT stt, received_at AS valid_from FROM clean),
known AS (
  SELECT m.stt, m.valid_from, CAST(c.date AS DATE) AS date, c.client_code, c.client_type, c.amount,
    row_number() OVER (PARTITION BY m.stt, m.valid_from ORDER BY c.feed DESC, CAST(c.date AS DATE) DESC,
      c.received_at DESC, c.src_file DESC, c.line_no DESC) AS rn
  FROM moments m JOIN clean c ON c.stt = m.stt AND c.received_at <= m.valid_from
),
valued AS (SELECT *, row(date, client_code, client_type, amount) AS v FROM known WHERE rn = 1),
changes AS (SELECT *, lag(v) OVER (PARTITION BY stt ORDER BY valid_from) AS former FROM valued)""",
)
DELIVERED_ROW_TRACE_SQL = _with(
    """SELECT DISTINCT c.feed, c.src_file, c.line_no,
  CASE WHEN c.reason IS DISTINCT FROM 'missing_stt' THEN c.stt END AS stt,
  CASE WHEN c.reason IS NOT NULL THEN 'dropped'
    WHEN (c.feed, c.src_file, c.line_no) = (w.feed, w.src_file, w.line_no) THEN 'billed' ELSE 'superseded' END AS outcome,
  c.reason,
  CASE WHEN (c.feed, c.src_file, c.line_no) <> (w.feed, w.src_file, w.line_no) THEN w.feed END AS by_feed,
  CASE WHEN (c.feed, c.src_file, c.line_no) <> (w.feed, w.src_file, w.line_no) THEN w.src_file END AS by_file,
  CASE WHEN (c.feed, c.src_file, c.line_no) <> (w.feed, w.src_file, w.line_no) THEN w.line_no END AS by_line,
  CAST(w.date AS DATE) AS bill_date, w.client_code AS bill_client_code
FROM classified c LEFT JOIN won w ON c.reason IS NULL AND c.stt = w.stt""",
    """,
won AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stt ORDER BY feed DESC) AS pick FROM latest) WHERE pick = 1
)""",
)
# The whole ledger is rebuilt for every month's close and the one before it.
MONTHLY_INVOICES_SQL = _with(
    """SELECT client_code, month, CAST(sum(debit) AS BIGINT) AS debit, CAST(sum(credit) AS BIGINT) AS credit,
  CAST(sum(later_debit) AS BIGINT) AS adjusted_debit, CAST(sum(later_credit) AS BIGINT) AS adjusted_credit
FROM lines WHERE month IN (SELECT m FROM months) GROUP BY client_code, month
HAVING sum(debit) <> 0 OR sum(credit) <> 0 OR sum(later_debit) <> 0 OR sum(later_credit) <> 0""",
    """,
months AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS m FROM clean
  UNION SELECT CAST(date_trunc('month', received_at - INTERVAL 7 DAY) AS DATE) FROM clean
),
cuts AS (SELECT m FROM months UNION SELECT CAST(m - INTERVAL 1 MONTH AS DATE) FROM months),
ranked AS (
  SELECT m, stt, CAST(date AS DATE) AS date, client_code, client_type, amount,
    row_number() OVER (PARTITION BY m, stt ORDER BY feed DESC, CAST(date AS DATE) DESC,
      received_at DESC, src_file DESC, line_no DESC) AS rn
  FROM clean JOIN cuts ON received_at < m + INTERVAL 1 MONTH + INTERVAL 7 DAY
),
known AS (
  SELECT m, date, client_code,
    trunc(coalesce(sum(amount) FILTER (WHERE client_type = 'C'), 0)) AS debit,
    trunc(coalesce(sum(amount) FILTER (WHERE client_type = 'V'), 0)) AS credit
  FROM ranked WHERE rn = 1 GROUP BY m, date, client_code
),
lines AS (
  SELECT client_code, m AS month, debit, credit, 0 AS later_debit, 0 AS later_credit
  FROM known WHERE date_trunc('month', date) = m
  UNION ALL SELECT client_code, m, 0, 0, debit, credit FROM known WHERE date < m
  UNION ALL SELECT client_code, CAST(m + INTERVAL 1 MONTH AS DATE), 0, 0, -debit, -credit
  FROM known WHERE date < m + INTERVAL 1 MONTH
)""",
)
UNUSUAL_RECEIPT_AMOUNTS_SQL = _with(
    """SELECT l.*, m.amount AS typical_amount
FROM ledger l JOIN ranked m ON l.client_code = m.client_code AND l.client_type = m.client_type AND m.place = (m.n + 1) // 2
WHERE l.amount > 0 AND (l.amount >= 10 * m.amount OR 10 * l.amount <= m.amount)""",
    """,
ranked AS (
  SELECT client_code, client_type, amount, count(*) OVER (PARTITION BY client_code, client_type) AS n,
    row_number() OVER (PARTITION BY client_code, client_type ORDER BY amount) AS place
  FROM ledger WHERE client_type IN ('C', 'V') AND amount > 0
)""",
)


def oracle_queries() -> dict[str, str]:
    """Reference SQL per job name (jobs whose result SQL can state)."""
    return {
        "clean_feed": CLEAN_FEED_SQL,
        "latest_per_key": LATEST_PER_KEY_SQL,
        "merge_by_priority": MERGE_BY_PRIORITY_SQL,
        "merge_by_recency": MERGE_BY_RECENCY_SQL,
        "billing_summary": BILLING_SUMMARY_SQL,
        "billing_summary_max_side": BILLING_SUMMARY_MAX_SIDE_SQL,
        "totals_by_type": TOTALS_BY_TYPE_SQL,
        "unbilled_side_receipts": UNBILLED_SIDE_RECEIPTS_SQL,
        "client_month_billing": CLIENT_MONTH_BILLING_SQL,
        "client_billing_lookup": CLIENT_BILLING_LOOKUP_SQL,
        "billing_as_of_cutoff": BILLING_AS_OF_CUTOFF_SQL,
        "summary_reconciliation_checks": SUMMARY_RECONCILIATION_CHECKS_SQL,
        "policy_summary_diff": POLICY_SUMMARY_DIFF_SQL,
        "override_audit": OVERRIDE_AUDIT_SQL,
        "backdated_corrections": BACKDATED_CORRECTIONS_SQL,
        "client_moves": CLIENT_MOVES_SQL,
        "policy_disagreement": POLICY_DISAGREEMENT_SQL,
        "incomplete_corrections": INCOMPLETE_CORRECTIONS_SQL,
        "merge_overlap_stats": MERGE_OVERLAP_STATS_SQL,
        "in_feed_duplicate_receipts": IN_FEED_DUPLICATE_RECEIPTS_SQL,
        "trim_collisions": TRIM_COLLISIONS_SQL,
        "feed_quarantine": FEED_QUARANTINE_SQL,
        "amount_coercions": AMOUNT_COERCIONS_SQL,
        "feed_quality_profile": FEED_QUALITY_PROFILE_SQL,
        "file_control_totals": FILE_CONTROL_TOTALS_SQL,
        "repeated_file_loads": REPEATED_FILE_LOADS_SQL,
        "arrival_lag_profile": ARRIVAL_LAG_PROFILE_SQL,
        "streaming_ledger_upsert": MERGE_BY_PRIORITY_SQL,
        "streaming_billing_summary": BILLING_SUMMARY_SQL,
        "streaming_feed_quarantine": FEED_QUARANTINE_SQL,
        "orphaned_staged_receipts": ORPHANED_STAGED_RECEIPTS_SQL,
        "stale_override_check": STALE_OVERRIDE_CHECK_SQL,
        "summary_change_by_run": SUMMARY_CHANGE_BY_RUN_SQL,
        "staging_duplicate_loads": STAGING_DUPLICATE_LOADS_SQL,
        "receipt_version_history": RECEIPT_VERSION_HISTORY_SQL,
        "client_account_statement": CLIENT_ACCOUNT_STATEMENT_SQL,
        "late_row_impact": LATE_ROW_IMPACT_SQL,
        "possible_double_billing": POSSIBLE_DOUBLE_BILLING_SQL,
        "monthly_invoices": MONTHLY_INVOICES_SQL,
        "delivered_row_trace": DELIVERED_ROW_TRACE_SQL,
        "receipt_ledger_timeline": RECEIPT_LEDGER_TIMELINE_SQL,
        "unusual_receipt_amounts": UNUSUAL_RECEIPT_AMOUNTS_SQL,
        "client_summary_restatement": CLIENT_SUMMARY_RESTATEMENT_SQL,
        "billing_as_of_each_load": BILLING_AS_OF_EACH_LOAD_SQL,
    }
