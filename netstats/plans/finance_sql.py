"""Reference SQL (DuckDB dialect) for the campaign-finance reports of ``finance.py``.

Approximate reports (sketch-based distinct counts and quantiles) have no
reference query here: their tests check error bounds against exact values.
"""

from netstats.plans.inputs import DEFAULT_CITY
from netstats.plans.network_sql import MERGED_CTE, _literal, _seeds
from netstats.plans.records_sql import RECEIPT_CTES, REGISTRY_CTES

REGISTRY_ROW_CTE = """
registry AS (
  SELECT tax_id,
         first(name ORDER BY name NULLS LAST, party NULLS LAST, city NULLS LAST, office NULLS LAST)
           AS name,
         first(party ORDER BY name NULLS LAST, party NULLS LAST, city NULLS LAST, office NULLS LAST)
           AS party,
         first(city ORDER BY name NULLS LAST, party NULLS LAST, city NULLS LAST, office NULLS LAST)
           AS city,
         first(office ORDER BY name NULLS LAST, party NULLS LAST, city NULLS LAST, office NULLS LAST)
           AS office,
         count(*) AS n_lines
  FROM candidacies GROUP BY tax_id)"""

_BOTH = "WITH " + REGISTRY_CTES + "," + RECEIPT_CTES + "," + REGISTRY_ROW_CTE
_RECEIPTS = "WITH " + RECEIPT_CTES

CANDIDATE_REGISTRY_SQL = ("WITH " + REGISTRY_CTES + "," + REGISTRY_ROW_CTE
                          + "\nSELECT * FROM registry")

REGISTRY_CONFLICTS_SQL = "WITH " + REGISTRY_CTES + """,
versions AS (SELECT DISTINCT city_code, city, office, name, ballot_number, tax_id, party,
                             birth_date, gender, status_code, status FROM candidacies)
SELECT v.tax_id, l.n_lines, count(*) AS n_versions,
       list_sort(list_distinct(list(v.city))) AS cities,
       list_sort(list_distinct(list(v.party))) AS parties
FROM versions v JOIN (SELECT tax_id, count(*) AS n_lines FROM candidacies GROUP BY tax_id) l
  ON l.tax_id = v.tax_id
GROUP BY v.tax_id, l.n_lines HAVING count(*) > 1"""

DONOR_TOTALS_SQL = _RECEIPTS + """
SELECT donor_id, count(*) AS n_receipts, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       count(DISTINCT recipient_id) AS n_recipients, min(donation_date) AS first_date,
       max(donation_date) AS last_date
FROM valid GROUP BY donor_id"""

RECIPIENT_FUNDING_PROFILE_SQL = _RECEIPTS + """
SELECT recipient_id, count(*) AS n_receipts, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE donor_kind = 'RECURSOS PROPRIOS'), 0)
       AS DECIMAL(28,2)) AS own_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE donor_kind = 'RECURSOS DE PESSOAS FISICAS'), 0)
       AS DECIMAL(28,2)) AS persons_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE donor_kind = 'PARTIDO POLITICO'), 0)
       AS DECIMAL(28,2)) AS party_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE donor_kind = 'RECURSOS DE OUTROS CANDIDATOS'), 0)
       AS DECIMAL(28,2)) AS candidates_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE donor_kind IS NULL OR donor_kind NOT IN (
       'RECURSOS PROPRIOS', 'RECURSOS DE PESSOAS FISICAS', 'PARTIDO POLITICO',
       'RECURSOS DE OUTROS CANDIDATOS')), 0) AS DECIMAL(28,2)) AS other_amount
FROM valid GROUP BY recipient_id"""

TOP_DONORS_PER_CITY_SQL = _RECEIPTS + """
SELECT city_code, CAST(rank AS INTEGER) AS rank, donor_id, total_amount FROM (
  SELECT city_code, donor_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
         row_number() OVER (PARTITION BY city_code
                            ORDER BY sum(amount) DESC, donor_id) AS rank
  FROM valid GROUP BY city_code, donor_id)
WHERE rank <= 10"""

HUB_DONORS_SQL = _RECEIPTS + "," + MERGED_CTE + """
SELECT CAST(rank AS INTEGER) AS rank, donor_id, n_recipients, total_amount FROM (
  SELECT src AS donor_id, count(*) AS n_recipients,
         CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
         row_number() OVER (ORDER BY count(*) DESC, sum(amount) DESC, src) AS rank
  FROM m GROUP BY src)
WHERE rank <= 100"""

RECIPROCAL_DONATION_PAIRS_SQL = _RECEIPTS + "," + MERGED_CTE + """
SELECT f.src AS a, f.dst AS b, f.amount AS amount_ab, r.amount AS amount_ba
FROM m f JOIN m r ON r.src = f.dst AND r.dst = f.src
WHERE f.src < f.dst"""

_PARTY_EDGES = _BOTH + "," + MERGED_CTE + """,
pe AS (SELECT m.src, m.dst, m.amount, s.party AS src_party, d.party AS dst_party,
              d.city AS dst_city
       FROM m JOIN registry s ON s.tax_id = m.src JOIN registry d ON d.tax_id = m.dst
       WHERE s.party IS NOT NULL AND d.party IS NOT NULL)"""

PARTY_FLOW_MATRIX_SQL = _PARTY_EDGES + """
SELECT src_party, dst_party, count(*) AS n_edges, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM pe GROUP BY src_party, dst_party"""

PARTY_HOMOPHILY_SQL = _PARTY_EDGES + """
SELECT dst_city AS city, count(*) AS n_edges,
       count(*) FILTER (WHERE src_party = dst_party) AS n_same_party,
       CAST(count(*) FILTER (WHERE src_party = dst_party) AS DOUBLE) / count(*)
         AS same_party_share
FROM pe GROUP BY dst_city"""

CROSS_CITY_DONATIONS_SQL = _BOTH + """
SELECT s.city AS donor_city, d.city AS recipient_city, count(*) AS n_receipts,
       CAST(sum(r.amount) AS DECIMAL(28,2)) AS amount
FROM valid r JOIN registry s ON s.tax_id = r.donor_id JOIN registry d ON d.tax_id = r.recipient_id
WHERE r.donor_id <> r.recipient_id AND s.city IS NOT NULL AND d.city IS NOT NULL
  AND s.city <> d.city
GROUP BY s.city, d.city"""

SELF_FUNDING_SHARE_SQL = _RECEIPTS + """
SELECT recipient_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE donor_id = recipient_id), 0) AS DECIMAL(28,2))
         AS own_amount,
       CASE WHEN sum(amount) <> 0 THEN
         CAST(coalesce(sum(amount) FILTER (WHERE donor_id = recipient_id), 0) AS DOUBLE)
         / CAST(sum(amount) AS DOUBLE) END AS own_share
FROM valid GROUP BY recipient_id"""

DONOR_NAME_VARIANTS_SQL = _RECEIPTS + """,
names AS (SELECT DISTINCT donor_id, donor_name FROM valid WHERE donor_name IS NOT NULL),
normal AS (SELECT donor_id, donor_name,
                  strip_accents(upper(regexp_replace(trim(donor_name), '\\s+', ' ', 'g')))
                    AS normal FROM names)
SELECT donor_id, count(*) AS n_raw_names, count(DISTINCT normal) AS n_normalized_names,
       min(normal) AS normalized_name
FROM normal GROUP BY donor_id HAVING count(*) > 1"""

REUSED_RECEIPT_NUMBERS_SQL = _RECEIPTS + """
SELECT recipient_id, receipt_no, count(*) AS n_entries, count(DISTINCT donor_id) AS n_donors,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM valid WHERE receipt_no IS NOT NULL
GROUP BY recipient_id, receipt_no HAVING count(*) > 1"""

UNREGISTERED_RECIPIENTS_SQL = ("WITH " + REGISTRY_CTES + "," + RECEIPT_CTES + """
SELECT recipient_id, count(*) AS n_receipts, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM valid WHERE recipient_id NOT IN (SELECT tax_id FROM candidacies)
GROUP BY recipient_id""")

CANDIDATES_WITHOUT_RECEIPTS_SQL = _BOTH + """
SELECT tax_id, city, party, office FROM registry
WHERE tax_id NOT IN (SELECT recipient_id FROM valid)"""

CUMULATIVE_DAILY_RECEIPTS_SQL = _RECEIPTS + """
SELECT recipient_id, donation_date, day_amount, day_receipts,
       CAST(sum(day_amount) OVER w AS DECIMAL(28,2)) AS cumulative_amount,
       CAST(sum(day_receipts) OVER w AS BIGINT) AS cumulative_receipts
FROM (SELECT recipient_id, donation_date, CAST(sum(amount) AS DECIMAL(28,2)) AS day_amount,
             count(*) AS day_receipts
      FROM valid WHERE donation_date IS NOT NULL GROUP BY recipient_id, donation_date)
WINDOW w AS (PARTITION BY recipient_id ORDER BY donation_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

LATE_FILED_RECEIPTS_SQL = _RECEIPTS + """
SELECT entry_id, recipient_id, donation_date, filed_at,
       CAST(CAST(timezone('UTC', filed_at) AS DATE) - donation_date AS INTEGER) AS lag_days
FROM valid
WHERE donation_date IS NOT NULL
  AND CAST(timezone('UTC', filed_at) AS DATE) - donation_date > 15"""

SHARED_DONOR_PAIRS_SQL = ("WITH " + REGISTRY_CTES + "," + RECEIPT_CTES + ","
                          + _seeds(f"city = {_literal(DEFAULT_CITY)}") + "," + MERGED_CTE + """,
sm AS (SELECT * FROM m WHERE dst IN (SELECT id FROM seeds))
SELECT x.dst AS a, y.dst AS b, count(*) AS n_shared,
       CAST(sum(x.amount + y.amount) AS DECIMAL(28,2)) AS shared_amount
FROM sm x JOIN sm y ON x.src = y.src AND x.dst < y.dst
WHERE x.src <> x.dst AND x.src <> y.dst
GROUP BY x.dst, y.dst HAVING count(*) >= 2""")

FUNDING_GAP_BY_CANDIDATE_GROUP_SQL = "WITH " + REGISTRY_CTES + "," + RECEIPT_CTES + """,
details AS (
  SELECT DISTINCT ON (tax_id) tax_id, office, gender, status FROM candidacies
  ORDER BY tax_id, name NULLS LAST, party NULLS LAST, city NULLS LAST, office NULLS LAST, line_id),
income AS (SELECT recipient_id, sum(amount) AS amount FROM valid GROUP BY recipient_id)
SELECT office, gender, status, count(*) AS n_candidates, count(i.recipient_id) AS n_funded,
       CAST(sum(coalesce(amount, 0)) AS DECIMAL(28,2)) AS total_amount,
       median(CAST(coalesce(amount, 0) AS DOUBLE)) AS median_amount
FROM details LEFT JOIN income i ON recipient_id = tax_id GROUP BY office, gender, status"""

PASS_THROUGH_DONATIONS_SQL = _RECEIPTS + """
SELECT a.entry_id AS in_entry_id, b.entry_id AS out_entry_id, a.donor_id AS origin_id,
       a.recipient_id AS via_id, b.recipient_id AS final_id,
       CAST(b.donation_date - a.donation_date AS INTEGER) AS days,
       a.amount AS amount_in, b.amount AS amount_out
FROM valid a JOIN valid b ON b.donor_id = a.recipient_id
WHERE a.donor_id <> a.recipient_id AND b.recipient_id <> b.donor_id AND a.donor_id <> b.recipient_id
  AND b.donation_date - a.donation_date BETWEEN 0 AND 7
  AND a.amount > 0 AND b.amount <= a.amount AND 10 * b.amount >= 9 * a.amount"""

RECOVER_MISSING_DONORS_SQL = _RECEIPTS + """,
names AS (
  SELECT strip_accents(upper(regexp_replace(trim(donor_name), '\\s+', ' ', 'g'))) AS normal,
         count(DISTINCT donor_id) AS n, min(donor_id) AS donor_id
  FROM valid WHERE trim(donor_name) <> '' GROUP BY 1)
SELECT r.entry_id, r.recipient_text AS recipient_id, r.donor_name, coalesce(n, 0) AS n_matches,
       CASE WHEN n = 1 THEN names.donor_id END AS donor_id
FROM (SELECT DISTINCT entry_id, recipient_text, donor_name FROM receipts_checked
      WHERE reason = 'missing_donor') r
LEFT JOIN names ON normal = strip_accents(upper(regexp_replace(trim(r.donor_name), '\\s+', ' ', 'g')))"""
