"""Reference SQL (DuckDB dialect) for the record-level jobs of ``records.py``.

Each constant is a complete query over the raw tables, registered as views
under their names; the tests run them and compare with the Spark jobs.
The common table expressions are shared by the other ``*_sql`` modules.
"""

# Registry lines split into unquoted, NULL-marked fields, with the first
# reason a line is rejected (NULL when accepted).
REGISTRY_CTES = r"""
registry_raw AS (
  SELECT line_id, source_file, line_no,
         regexp_extract_all(
           CASE WHEN ends_with(line, chr(13)) THEN line[1:-2] ELSE line END || ';',
           '("(?:[^"]|"")*"|[^;]*);', 1) AS raw
  FROM candidacy_lines),
registry_fields AS (
  SELECT line_id, source_file, line_no,
         list_transform(
           list_transform(raw, lambda f: CASE
             WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
             THEN replace(f[2:-2], '""', '"') ELSE f END),
           lambda u: CASE WHEN u IN ('', '#NULO#') THEN NULL ELSE u END) AS a
  FROM registry_raw),
registry_checked AS (
  SELECT *,
    CASE WHEN len(a) < 45 THEN 'short'
         WHEN NOT coalesce(length(a[14]) = 11 AND translate(a[14], '0123456789', '') = '', false)
           THEN 'bad_tax_id'
         WHEN NOT ((a[7] IS NULL OR (regexp_full_match(a[7], '[+-]?[0-9]+')
                                     AND TRY_CAST(a[7] AS BIGINT) IS NOT NULL))
               AND (a[13] IS NULL OR (regexp_full_match(a[13], '[+-]?[0-9]+')
                                      AND TRY_CAST(a[13] AS BIGINT) IS NOT NULL))
               AND (a[44] IS NULL OR (regexp_full_match(a[44], '[+-]?[0-9]+')
                                      AND TRY_CAST(a[44] AS BIGINT) IS NOT NULL)))
           THEN 'bad_number'
    END AS reason
  FROM registry_fields),
candidacies AS (
  SELECT line_id, CAST(a[7] AS BIGINT) AS city_code, a[8] AS city, a[10] AS office,
         a[11] AS name, CAST(a[13] AS BIGINT) AS ballot_number, a[14] AS tax_id,
         a[19] AS party, a[27] AS birth_date, a[31] AS gender,
         CAST(a[44] AS BIGINT) AS status_code, a[45] AS status
  FROM registry_checked WHERE reason IS NULL)"""

# Every filing typed once, with the first reason it is rejected; and the
# valid receipts (accepted filings, each entry_id once).
RECEIPT_CTES = r"""
receipts_checked AS (
  SELECT DISTINCT entry_id, receipt_no,
    CASE WHEN regexp_full_match(donation_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           THEN CAST(try_strptime(donation_date, '%d/%m/%Y') AS DATE)
         WHEN regexp_full_match(donation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN TRY_CAST(donation_date AS DATE) END AS donation_date,
    city_code, trim(recipient_id) AS recipient_id, trim(donor_id) AS donor_id,
    recipient_id AS recipient_text, amount_text, donor_name, donor_kind,
    CASE WHEN coalesce(regexp_full_match(trim(amount_text), '[0-9]+(,[0-9]{1,2})?'), false)
         THEN TRY_CAST(replace(trim(amount_text), ',', '.') AS DECIMAL(18,2)) END AS amount,
    description, filed_at,
    CASE WHEN coalesce(trim(donor_id), '') = '' THEN 'missing_donor'
         WHEN coalesce(trim(recipient_id), '') = '' THEN 'missing_recipient'
         WHEN NOT coalesce(regexp_full_match(trim(amount_text), '[0-9]+(,[0-9]{1,2})?'), false)
           THEN 'bad_amount' END AS reason
  FROM donation_receipts),
valid AS (
  SELECT entry_id, receipt_no, donation_date, city_code, recipient_id, donor_id, donor_name,
         donor_kind, amount, description, filed_at
  FROM receipts_checked WHERE reason IS NULL)"""

PARSE_CANDIDACY_LINES_SQL = "WITH " + REGISTRY_CTES + "\nSELECT * FROM candidacies"

CANDIDACY_LINE_REJECTS_SQL = "WITH " + REGISTRY_CTES + """
SELECT line_id, source_file, line_no, reason FROM registry_checked WHERE reason IS NOT NULL"""

PARSE_DONATION_RECEIPTS_SQL = "WITH " + RECEIPT_CTES + "\nSELECT * FROM valid"

DONATION_RECEIPT_REJECTS_SQL = "WITH " + RECEIPT_CTES + """
SELECT entry_id, recipient_text AS recipient_id, amount_text, reason
FROM receipts_checked WHERE reason IS NOT NULL"""

# Winning usable correction per (recipient_id, receipt_no).
CORRECTION_CTES = r"""
usable AS (
  SELECT DISTINCT amendment_id, recipient_id, receipt_no, action, amended_at,
         TRY_CAST(replace(trim(amount_text), ',', '.') AS DECIMAL(18,2)) AS new_amount
  FROM receipt_amendments
  WHERE receipt_no IS NOT NULL
    AND (action = 'EXCLUSAO'
         OR (action = 'RETIFICACAO'
             AND coalesce(regexp_full_match(trim(amount_text), '[0-9]+(,[0-9]{1,2})?'), false)))),
winning AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY recipient_id, receipt_no
                                 ORDER BY amended_at DESC, amendment_id DESC) AS rn
    FROM usable) WHERE rn = 1),
corrected AS (
  SELECT r.entry_id, r.receipt_no, r.recipient_id, r.donor_id,
         CASE WHEN w.action = 'RETIFICACAO' THEN w.new_amount ELSE r.amount END AS amount,
         coalesce(w.action = 'RETIFICACAO', false) AS amended
  FROM valid r LEFT JOIN winning w
    ON w.recipient_id = r.recipient_id AND w.receipt_no = r.receipt_no
  WHERE w.action IS NULL OR w.action <> 'EXCLUSAO')"""

APPLY_RECEIPT_AMENDMENTS_SQL = ("WITH " + RECEIPT_CTES + "," + CORRECTION_CTES
                                + "\nSELECT * FROM corrected")

UNMATCHED_AMENDMENTS_SQL = "WITH " + RECEIPT_CTES + """
SELECT DISTINCT amendment_id, recipient_id, receipt_no, action, amended_at
FROM receipt_amendments a
WHERE a.receipt_no IS NULL OR NOT EXISTS (
  SELECT 1 FROM valid r WHERE r.recipient_id = a.recipient_id AND r.receipt_no = a.receipt_no)"""

STATUS_CTES = r"""
changes AS (SELECT DISTINCT log_id, tax_id, election_year, status_code, status, changed_at
            FROM candidacy_status_log),
history AS (
  SELECT log_id, tax_id, status_code, status, changed_at AS valid_from,
         lead(changed_at) OVER (PARTITION BY tax_id ORDER BY changed_at, log_id) AS valid_to,
         lead(log_id) OVER (PARTITION BY tax_id ORDER BY changed_at, log_id) IS NULL AS is_current
  FROM changes)"""

CANDIDACY_STATUS_CURRENT_SQL = "WITH " + STATUS_CTES + """
SELECT tax_id, status_code, status, changed_at, n_changes FROM (
  SELECT tax_id, status_code, status, changed_at,
         count(*) OVER (PARTITION BY tax_id) AS n_changes,
         row_number() OVER (PARTITION BY tax_id ORDER BY changed_at DESC, log_id DESC) AS rn
  FROM changes) WHERE rn = 1"""

CANDIDACY_STATUS_HISTORY_SQL = "WITH " + STATUS_CTES + "\nSELECT * FROM history"

RECEIPTS_STATUS_ASOF_SQL = "WITH " + RECEIPT_CTES + "," + STATUS_CTES + """
SELECT r.entry_id, r.recipient_id, r.donation_date,
       arg_max(h.status_code, (h.valid_from, h.log_id)) AS status_code,
       coalesce(arg_max(h.status_code, (h.valid_from, h.log_id)) IN (14, 16), false) AS inactive
FROM valid r LEFT JOIN history h
  ON h.tax_id = r.recipient_id
 AND timezone('UTC', h.valid_from) < CAST(r.donation_date + INTERVAL 1 DAY AS TIMESTAMP)
WHERE r.donation_date IS NOT NULL
GROUP BY r.entry_id, r.recipient_id, r.donation_date"""

DAILY_RECEIPTS_BY_CITY_SQL = "WITH " + RECEIPT_CTES + """
SELECT v.city_code, v.donation_date, m.city_name, count(*) AS n_receipts,
       CAST(sum(v.amount) AS DECIMAL(28,2)) AS total_amount,
       count(DISTINCT v.donor_id) AS n_donors
FROM valid v LEFT JOIN municipalities m ON m.city_code = v.city_code
WHERE v.donation_date IS NOT NULL
GROUP BY v.city_code, v.donation_date, m.city_name"""

INCREMENTAL_NETWORK_REFRESH_SQL = "WITH " + RECEIPT_CTES + """
SELECT donor_id AS src, recipient_id AS dst, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
       count(*) AS n_receipts
FROM valid WHERE donor_id <> recipient_id GROUP BY donor_id, recipient_id"""
