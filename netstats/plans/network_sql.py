"""Reference SQL (DuckDB dialect) for the network jobs of ``network.py`` and ``reports.py``.

The queries are deliberately brute force (recursive searches, all-pairs
reachability, label propagation unrolled round by round) so that they check
the distributed operators by an independent route. Each constant is a full
query for the default city, whole registry or one ego network.
"""

from netstats.plans.inputs import DEFAULT_CITY
from netstats.plans.records_sql import CORRECTION_CTES, RECEIPT_CTES, REGISTRY_CTES

LANDMARKS = 400
SEED = 42
ROUNDS = 20


def _literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _seeds(where: str) -> str:
    return f"""
seeds AS (
  SELECT tax_id AS id,
         first(name ORDER BY name NULLS LAST, party NULLS LAST) AS name,
         first(party ORDER BY name NULLS LAST, party NULLS LAST) AS party
  FROM candidacies WHERE {where} GROUP BY tax_id)"""


MERGED_CTE = """
m AS (SELECT donor_id AS src, recipient_id AS dst, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
      FROM valid WHERE donor_id <> recipient_id GROUP BY donor_id, recipient_id)"""

AMENDED_MERGED_CTE = """
m AS (SELECT donor_id AS src, recipient_id AS dst, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
      FROM corrected WHERE donor_id <> recipient_id GROUP BY donor_id, recipient_id)"""

# The clean network (v, e) and the per-vertex tables every statistic uses.
GRAPH_CTES = f"""
outs AS (
  SELECT id, CASE WHEN bool_or(d) AND bool_or(r) THEN 'both'
                  WHEN bool_or(d) THEN 'donor' ELSE 'recipient' END AS role
  FROM (SELECT src AS id, true AS d, false AS r FROM m WHERE dst IN (SELECT id FROM seeds)
        UNION ALL
        SELECT dst AS id, false AS d, true AS r FROM m WHERE src IN (SELECT id FROM seeds))
  WHERE id NOT IN (SELECT id FROM seeds) GROUP BY id),
v AS (SELECT id, name, party FROM seeds
      UNION ALL SELECT id, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM outs),
e AS (SELECT src, dst, amount FROM m
      WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)),
deg AS (
  SELECT v.id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree
  FROM v LEFT JOIN (SELECT dst AS id, count(*) AS n FROM e GROUP BY dst) i ON i.id = v.id
         LEFT JOIN (SELECT src AS id, count(*) AS n FROM e GROUP BY src) o ON o.id = v.id),
nbr AS (SELECT src AS id, dst AS nbr FROM e UNION SELECT dst AS id, src AS nbr FROM e),
nk AS (SELECT v.id, count(n.nbr) AS k FROM v LEFT JOIN nbr n ON n.id = v.id GROUP BY v.id),
links AS (
  SELECT v.id, coalesce(t.n, 0) AS n_links
  FROM v LEFT JOIN (SELECT n1.id, count(*) AS n
                    FROM nbr n1 JOIN e ON e.src = n1.nbr
                    JOIN nbr n2 ON n2.id = n1.id AND n2.nbr = e.dst
                    GROUP BY n1.id) t ON t.id = v.id),
cc AS (SELECT nk.id, CAST(l.n_links AS DOUBLE) / (nk.k * (nk.k - 1)) AS clustering_coefficient
       FROM nk JOIN links l ON l.id = nk.id WHERE nk.k >= 2),
xy AS (
  SELECT greatest(s.in_degree - 1, 0) + greatest(d.in_degree - 1, 0) AS x,
         greatest(s.out_degree - 1, 0) + greatest(d.out_degree - 1, 0) AS y
  FROM e JOIN deg s ON s.id = e.src JOIN deg d ON d.id = e.dst),
lm AS (SELECT id, row_number() OVER (ORDER BY md5('{SEED}:' || id), id) AS rank
       FROM v QUALIFY rank <= {LANDMARKS}),
dist(id, landmark, distance) USING KEY (id, landmark) AS (
  SELECT id, id, 0 FROM lm
  UNION
  SELECT e.src, d.landmark, d.distance + 1
  FROM dist d JOIN e ON e.dst = d.id
  LEFT JOIN recurring.dist o ON o.id = e.src AND o.landmark = d.landmark
  WHERE o.id IS NULL),
reach(id, t, distance) USING KEY (id, t) AS (
  SELECT id, id, 0 FROM v
  UNION
  SELECT e.src, r.t, r.distance + 1
  FROM reach r JOIN e ON e.dst = r.id
  LEFT JOIN recurring.reach o ON o.id = e.src AND o.t = r.t
  WHERE o.id IS NULL),
pairs AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst AS a, src AS b FROM e),
wl(id, c) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT p.b, min(w.c)
  FROM wl w JOIN pairs p ON p.a = w.id JOIN recurring.wl r ON r.id = p.b
  GROUP BY p.b, r.c HAVING min(w.c) < r.c),
wcc AS (SELECT id, c AS component FROM wl),
scc AS (SELECT a.id, min(a.t) AS component
        FROM reach a JOIN reach b ON b.id = a.t AND b.t = a.id GROUP BY a.id)"""


def _label_ctes(rounds: int = ROUNDS) -> str:
    parts = ["l0 AS MATERIALIZED (SELECT id, id AS label FROM v)"]
    for i in range(rounds):
        parts.append(f"""l{i + 1} AS MATERIALIZED (
  SELECT l.id, coalesce(b.label, l.label) AS label
  FROM l{i} l LEFT JOIN (
    SELECT id, label FROM (
      SELECT id, label,
             row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, label) AS rn
      FROM (SELECT e.dst AS id, s.label FROM e JOIN l{i} s ON s.id = e.src
            UNION ALL
            SELECT e.src AS id, d.label FROM e JOIN l{i} d ON d.id = e.dst)
      GROUP BY id, label)
    WHERE rn = 1) b ON b.id = l.id)""")
    parts.append(f"labeled AS (SELECT v.id, v.name, v.party, l.label FROM v "
                 f"JOIN l{rounds} l ON l.id = v.id)")
    parts.append("""members AS (
  SELECT label, list(party ORDER BY party) AS members FROM labeled
  WHERE party IS NOT NULL GROUP BY label HAVING count(*) > 1)""")
    parts.append("""majority AS (
  SELECT label, arg_min(party, (-c, party)) AS party, max(c) AS occurrences, sum(c) AS size
  FROM (SELECT label, party, count(*) AS c FROM labeled WHERE party IS NOT NULL
        GROUP BY label, party)
  GROUP BY label HAVING sum(c) > 1)""")
    return ",\n".join(parts)


LABEL_CTES = _label_ctes()

SUMMARY_SELECT = """
SELECT (SELECT count(*) FROM v) AS n_vertices,
       (SELECT count(*) FROM e) AS n_edges,
       (SELECT CAST(count(*) AS DOUBLE) FROM nbr) / nullif((SELECT count(*) FROM v), 0) AS avg_degree,
       (SELECT avg(clustering_coefficient) FROM cc) AS avg_clustering,
       (SELECT avg(distance) FROM dist WHERE distance > 0) AS avg_path_length,
       (SELECT CASE WHEN count(*) > 0 AND min(x) < max(x) AND min(y) < max(y)
                    THEN corr(x, y) END FROM xy) AS assortativity,
       (SELECT 100.0::DOUBLE * max(n) / sum(n)
          FROM (SELECT count(*) AS n FROM scc GROUP BY component)) AS largest_scc_pct,
       (SELECT 100.0::DOUBLE * max(n) / sum(n)
          FROM (SELECT count(*) AS n FROM wcc GROUP BY component)) AS largest_wcc_pct"""


def _largest(table: str) -> str:
    return f"""
SELECT component, size, 100.0::DOUBLE * size / (SELECT count(*) FROM v) AS pct
FROM (SELECT component, count(*) AS size FROM {table} GROUP BY component)
ORDER BY size DESC, component LIMIT 1"""


def _query(select: str, seeds_where: str = f"city = {_literal(DEFAULT_CITY)}",
           labels: bool = False, amended: bool = False) -> str:
    ctes = [REGISTRY_CTES, RECEIPT_CTES]
    if amended:
        ctes.append(CORRECTION_CTES)
    ctes += [_seeds(seeds_where), AMENDED_MERGED_CTE if amended else MERGED_CTE, GRAPH_CTES]
    if labels:
        ctes.append(LABEL_CTES)
    return "WITH RECURSIVE " + ",".join(ctes) + "\n" + select


CANDIDATE_VERTICES_SQL = _query("SELECT id, name, party FROM seeds")
DONATION_EDGES_SQL = "WITH " + RECEIPT_CTES + "," + MERGED_CTE + "\nSELECT src, dst, amount FROM m"
OUTSIDER_VERTICES_SQL = _query("SELECT id, role FROM outs")
SEED_INTERNAL_EDGES_SQL = _query("""
SELECT src, dst, amount FROM m
WHERE src IN (SELECT id FROM seeds) AND dst IN (SELECT id FROM seeds)""")
CLEAN_NETWORK_VERTICES_SQL = _query("SELECT id, name, party FROM v")
CLEAN_NETWORK_EDGES_SQL = _query("SELECT src, dst, amount FROM e")
NETWORK_SIZE_SQL = _query(
    "SELECT (SELECT count(*) FROM v) AS n_vertices, (SELECT count(*) FROM e) AS n_edges")
VERTEX_ADJACENCY_SQL = _query("""
SELECT v.id,
       coalesce((SELECT list(src ORDER BY src) FROM e WHERE e.dst = v.id), []) AS in_neighbors,
       coalesce((SELECT list(dst ORDER BY dst) FROM e WHERE e.src = v.id), []) AS out_neighbors
FROM v""")
VERTEX_NEIGHBORS_SQL = _query("""
SELECT v.id, coalesce((SELECT list(nbr ORDER BY nbr) FROM nbr WHERE nbr.id = v.id), [])
         AS neighbors, nk.k AS n_neighbors
FROM v JOIN nk ON nk.id = v.id""")
VERTEX_DEGREES_SQL = _query("SELECT id, in_degree, out_degree FROM deg")
DEGREE_DISTRIBUTION_SQL = _query("""
SELECT in_degree, out_degree, count(*) AS n_vertices FROM deg GROUP BY in_degree, out_degree""")
AVERAGE_DEGREE_SQL = _query("""
SELECT (SELECT CAST(count(*) AS DOUBLE) FROM nbr) / nullif((SELECT count(*) FROM v), 0)
       AS avg_degree""")
EDGE_ENDPOINT_DEGREES_SQL = _query("""
SELECT e.src, e.dst, s.in_degree AS src_in_degree, s.out_degree AS src_out_degree,
       d.in_degree AS dst_in_degree, d.out_degree AS dst_out_degree
FROM e JOIN deg s ON s.id = e.src JOIN deg d ON d.id = e.dst""")
DEGREE_ASSORTATIVITY_SQL = _query("""
SELECT CASE WHEN count(*) > 0 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END
       AS assortativity FROM xy""")
NEIGHBORHOOD_LINKS_SQL = _query("SELECT id, n_links FROM links")
LOCAL_CLUSTERING_SQL = _query("SELECT id, clustering_coefficient FROM cc")
AVERAGE_CLUSTERING_SQL = _query("SELECT avg(clustering_coefficient) AS avg_clustering FROM cc")
PATH_LANDMARKS_SQL = _query("SELECT id, rank FROM lm")
LANDMARK_DISTANCES_SQL = _query("SELECT id, landmark, CAST(distance AS INTEGER) AS distance FROM dist")
AVERAGE_PATH_LENGTH_SQL = _query(
    "SELECT avg(distance) AS avg_path_length FROM dist WHERE distance > 0")
EXACT_AVERAGE_PATH_LENGTH_SQL = _query("""
SELECT count(*) AS n_pairs, avg(distance) AS avg_path_length,
       CAST(max(distance) AS INTEGER) AS diameter
FROM reach WHERE distance > 0""")
WEAK_COMPONENTS_SQL = _query("SELECT id, component FROM wcc")
STRONG_COMPONENTS_SQL = _query("SELECT id, component FROM scc")
LARGEST_WEAK_COMPONENT_SQL = _query(_largest("wcc"))
LARGEST_STRONG_COMPONENT_SQL = _query(_largest("scc"))
COMPONENT_SIZE_DISTRIBUTION_SQL = _query("""
SELECT kind, size, count(*) AS n_components FROM (
  SELECT 'weak' AS kind, component, count(*) AS size FROM wcc GROUP BY component
  UNION ALL
  SELECT 'strong' AS kind, component, count(*) AS size FROM scc GROUP BY component)
GROUP BY kind, size""")
COMMUNITY_LABELS_SQL = _query("SELECT id, name, party, label FROM labeled", labels=True)
COMMUNITY_MEMBERS_SQL = _query("SELECT label, members FROM members", labels=True)
COMMUNITY_MAJORITY_SQL = _query("SELECT label, party, occurrences, size FROM majority",
                                labels=True)
NETWORK_SUMMARY_SQL = _query(SUMMARY_SELECT)
CITY_NETWORK_REPORT_SQL = _query(
    f"SELECT {_literal(DEFAULT_CITY)} AS city, s.* FROM ({SUMMARY_SELECT}) s")
CITY_COMMUNITY_REPORT_SQL = _query("""
SELECT j.label, m.members, j.party, j.occurrences, j.size
FROM majority j JOIN members m ON m.label = j.label""", labels=True)
WHOLE_REGISTRY_NETWORK_SUMMARY_SQL = _query(SUMMARY_SELECT, seeds_where="true")
WHOLE_REGISTRY_COMMUNITIES_SQL = _query(
    "SELECT label, party, occurrences, size FROM majority", seeds_where="true", labels=True)
AMENDED_CITY_NETWORK_SUMMARY_SQL = _query(SUMMARY_SELECT, amended=True)
VERTEX_PROFILE_SQL = _query("""
SELECT v.id, v.name, v.party, d.in_degree, d.out_degree, nk.k AS n_neighbors,
       cc.clustering_coefficient, w.component AS weak_component,
       s.component AS strong_component, l.label
FROM v JOIN deg d ON d.id = v.id JOIN nk ON nk.id = v.id
LEFT JOIN cc ON cc.id = v.id JOIN wcc w ON w.id = v.id JOIN scc s ON s.id = v.id
JOIN labeled l ON l.id = v.id""", labels=True)

_DOT_SELECT = """
SELECT 0 AS section, 'digraph "' || replace(replace({name}, '\\', '\\\\'), '"', '\\"') || '" {{'
       AS line
UNION ALL
SELECT 1, '  "' || replace(replace(id, '\\', '\\\\'), '"', '\\"') || '"' ||
          CASE WHEN name IS NULL THEN ';'
               ELSE ' [label="' || replace(replace(name, '\\', '\\\\'), '"', '\\"') || '"];' END
FROM v WHERE id IN (SELECT src FROM e UNION SELECT dst FROM e)
UNION ALL
SELECT 2, '  "' || replace(replace(src, '\\', '\\\\'), '"', '\\"') || '" -> "' ||
          replace(replace(dst, '\\', '\\\\'), '"', '\\"') || '" [label="' ||
          CAST(amount AS VARCHAR) || '"];'
FROM e
UNION ALL
SELECT 3, '}}'"""

NETWORK_DOT_LINES_SQL = _query(_DOT_SELECT.format(name=_literal(DEFAULT_CITY)))
CITY_NETWORK_EXPORT_SQL = NETWORK_DOT_LINES_SQL
