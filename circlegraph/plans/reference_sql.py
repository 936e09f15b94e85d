"""Reference SQL (DuckDB dialect) for the analytics whose results SQL can state.

Each statement reads the raw tables as views under their own names
(``adjacency_lines``, ``profile_lines``, ``pair_requests``,
``friend_events``, ``profile_changes``, ``suggestion_outcomes``) and is
written independently of the Spark plans: the mutual sets are counted
relationally instead of intersected as arrays, and friendship state is
replayed event by event with window functions instead of aggregated.
The tests compare each Spark query with its statement.
"""

from __future__ import annotations

# Parsing rules of the adjacency text, as common table expressions.
ADJ_CTE = r"""
adj_p AS (
  SELECT line_id, file_name, line, s,
         trim(string_split(s, chr(9))[1]) AS uid_t,
         regexp_replace(coalesce(string_split(s, chr(9))[2], ''), '[ ,]+$', '') AS lt
  FROM (SELECT line_id, file_name, line, regexp_replace(line, '\s+$', '') AS s FROM adjacency_lines)
), adj_e AS (
  SELECT *, CASE WHEN lt = '' THEN []::VARCHAR[]
                 ELSE list_transform(string_split(lt, ','), lambda x: trim(x)) END AS el
  FROM adj_p
), adj_c AS (
  SELECT *,
    CASE WHEN s = '' THEN 'blank'
         WHEN NOT (regexp_full_match(uid_t, '[+-]?[0-9]+') AND TRY_CAST(uid_t AS BIGINT) IS NOT NULL) THEN 'malformed'
         WHEN lt = '' THEN 'no_friends'
         WHEN NOT list_bool_and(list_transform(el, lambda x: regexp_full_match(x, '[+-]?[0-9]+')
                                                   AND TRY_CAST(x AS BIGINT) IS NOT NULL)) THEN 'malformed'
         ELSE 'ok' END AS status
  FROM adj_e
), adj AS (
  SELECT line_id, TRY_CAST(uid_t AS BIGINT) AS user_id,
         list_transform(el, lambda x: TRY_CAST(x AS BIGINT)) AS friends
  FROM adj_c WHERE status = 'ok'
), g AS (
  SELECT DISTINCT least(user_id, f) AS user_a, greatest(user_id, f) AS user_b
  FROM (SELECT user_id, unnest(friends) AS f FROM adj) WHERE user_id <> f
), gd AS (
  SELECT user_a AS v, user_b AS u FROM g UNION ALL SELECT user_b AS v, user_a AS u FROM g
), deg AS (
  SELECT v AS user_id, count(*) AS degree FROM gd GROUP BY v
)"""

# Parsing rules of the user-data text.
PROFILE_CTE = r"""
pr_raw AS (
  SELECT line_id, file_name, line, string_split(line, ',') AS p, len(string_split(line, ',')) AS n
  FROM profile_lines
), pr_c AS (
  SELECT *, trim(p[1]) AS uid_t,
    CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
         WHEN NOT (regexp_full_match(trim(p[1]), '[+-]?[0-9]+') AND TRY_CAST(trim(p[1]) AS BIGINT) IS NOT NULL)
              OR n < 2 THEN 'malformed'
         ELSE 'ok' END AS status
  FROM pr_raw
), profiles AS (
  SELECT line_id, TRY_CAST(uid_t AS BIGINT) AS user_id, p[2] AS first_name,
         CASE WHEN n >= 3 THEN p[3] END AS last_name,
         CASE WHEN n >= 10 THEN array_to_string(p[4:n-6], ',') END AS address,
         CASE WHEN n >= 10 THEN p[n-5] END AS city,
         CASE WHEN n >= 10 THEN p[n-4] END AS state,
         CASE WHEN n >= 10 THEN p[n-3] END AS zipcode,
         CASE WHEN n >= 10 THEN p[n-2] END AS country,
         CASE WHEN n >= 10 THEN p[n-1] END AS username,
         CASE WHEN n >= 4 AND p[n] <> '' THEN p[n] END AS dob
  FROM pr_c WHERE status = 'ok'
), cur AS (
  SELECT * FROM profiles QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) = 1
), firstp AS (
  SELECT * FROM profiles QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id) = 1
)"""

AGE_OF = r"""(CASE WHEN regexp_full_match(trim(string_split({d}, '/')[-1]), '[+-]?[0-9]+')
      THEN 2020 - TRY_CAST(trim(string_split({d}, '/')[-1]) AS INTEGER) END)"""

LABEL_OF = "(coalesce({p}.first_name, '') || ' ' || coalesce({p}.last_name, '') || ':' || coalesce({p}.dob, ''))"

# The mutual set of a joined pair, counted relationally: an id is mutual when
# it sits on every line naming the pair.
MUTUAL_CTE = r"""
lines AS (SELECT line_id, user_id, list_distinct(friends) AS fs FROM adj),
naming AS (
  SELECT line_id, least(user_id, f) AS a, greatest(user_id, f) AS b, user_id AS owner
  FROM (SELECT line_id, user_id, unnest(fs) AS f FROM lines)
), n_lines AS (
  SELECT a, b, count(*) AS nl, min(owner) AS lo, max(owner) AS hi FROM naming GROUP BY a, b
), members AS (SELECT line_id, unnest(fs) AS w FROM lines),
hits AS (
  SELECT n.a, n.b, m.w, count(*) AS c FROM naming n JOIN members m USING (line_id) GROUP BY 1, 2, 3
), mutual AS (
  SELECT p.a AS user_a, p.b AS user_b, p.lo, p.hi, count(h.w) AS n_mutual,
         coalesce(list_sort(list(h.w) FILTER (WHERE h.w IS NOT NULL)), []::BIGINT[]) AS mutual
  FROM n_lines p LEFT JOIN hits h ON p.a = h.a AND p.b = h.b AND h.c = p.nl
  GROUP BY p.a, p.b, p.lo, p.hi
)"""

# Valid, de-duplicated events and the status after each one, replayed in order.
EVENTS_CTE = r"""
ev AS (
  SELECT DISTINCT ON (event_id) event_id, user_id, friend_id, lower(trim(action)) AS action,
         event_time, ingest_time, source
  FROM friend_events
  WHERE friend_id IS NOT NULL AND friend_id <> user_id AND lower(trim(action)) IN ('add', 'remove')
), pe AS (
  SELECT least(user_id, friend_id) AS a, greatest(user_id, friend_id) AS b, user_id AS actor, action,
         event_time, event_id,
         row_number() OVER (PARTITION BY least(user_id, friend_id), greatest(user_id, friend_id)
                            ORDER BY event_time, event_id) AS seq
  FROM ev
), flags AS (
  SELECT *,
    coalesce(max(CASE WHEN action = 'remove' THEN seq END) OVER w, 0) AS r,
    coalesce(max(CASE WHEN action = 'add' AND actor = a THEN seq END) OVER w, 0) AS la,
    coalesce(max(CASE WHEN action = 'add' AND actor = b THEN seq END) OVER w, 0) AS lb
  FROM pe WINDOW w AS (PARTITION BY a, b ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), st AS (
  SELECT *, CASE WHEN la > r AND lb > r THEN 'friends' WHEN la > r OR lb > r THEN 'pending' ELSE 'none' END AS status,
         la > r AS fa, lb > r AS fb
  FROM flags
), ch AS (
  SELECT *, coalesce(lag(status) OVER (PARTITION BY a, b ORDER BY seq), 'none') AS prev FROM st
), final AS (
  SELECT a, b, status, fa, fb,
         max(CASE WHEN status <> prev THEN seq END) OVER (PARTITION BY a, b) AS last_change,
         seq, max(seq) OVER (PARTITION BY a, b) AS last_seq
  FROM ch
), state AS (
  SELECT f.a AS user_a, f.b AS user_b, f.status,
         CASE WHEN f.status = 'pending' THEN CASE WHEN f.fa THEN f.a ELSE f.b END END AS requested_by,
         (SELECT c.event_time FROM ch c WHERE c.a = f.a AND c.b = f.b AND c.seq = f.last_change) AS since,
         f.fa, f.fb
  FROM final f WHERE f.seq = f.last_seq AND f.status <> 'none'
)"""


def _w(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


SQL: dict[str, str] = {}

SQL["read_adjacency"] = _w(ADJ_CTE) + "\nSELECT line_id, user_id, friends FROM adj"

SQL["read_profiles"] = _w(PROFILE_CTE) + """
SELECT line_id, user_id, first_name, last_name, address, city, state, zipcode, country, username, dob FROM profiles"""

SQL["current_profiles"] = _w(PROFILE_CTE) + """
SELECT user_id, line_id, first_name, last_name, address, city, state, zipcode, country, username, dob FROM cur"""

SQL["profile_ages"] = _w(PROFILE_CTE) + f"""
SELECT line_id, user_id, 2020 - {AGE_OF.format(d='dob')} AS birth_year, {AGE_OF.format(d='dob')} AS age
FROM profiles"""

SQL["parse_pair_requests"] = r"""
WITH pieces AS (
  SELECT request_id, kind, generate_subscripts(string_split(query, ';'), 1) AS pos,
         unnest(string_split(query, ';')) AS piece
  FROM pair_requests
), parsed AS (
  SELECT request_id, kind, pos,
         TRY_CAST(regexp_extract(piece, '^ *([+-]?[0-9]+) *, *([+-]?[0-9]+) *$', 1) AS BIGINT) AS x,
         TRY_CAST(regexp_extract(piece, '^ *([+-]?[0-9]+) *, *([+-]?[0-9]+) *$', 2) AS BIGINT) AS y
  FROM pieces
  WHERE trim(piece) <> '' AND regexp_full_match(piece, ' *[+-]?[0-9]+ *, *[+-]?[0-9]+ *')
)
SELECT request_id, kind, CAST(pos AS INTEGER) AS pos, least(x, y) AS user_a, greatest(x, y) AS user_b
FROM parsed WHERE x IS NOT NULL AND y IS NOT NULL"""

SQL["edge_list"] = _w(ADJ_CTE) + """
SELECT line_id, CAST(pos AS INTEGER) AS pos, user_id, friend_id,
       least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b
FROM (SELECT line_id, user_id, generate_subscripts(friends, 1) AS pos, unnest(friends) AS friend_id FROM adj)"""

SQL["symmetrized_adjacency"] = _w(ADJ_CTE) + """
SELECT v AS user_id, list_sort(list(u)) AS friends, count(*) AS degree FROM gd GROUP BY v"""

SQL["degree_histogram"] = _w(ADJ_CTE) + """
SELECT degree, count(*) AS n_users FROM deg GROUP BY degree"""

SQL["degree_stats"] = _w(ADJ_CTE) + """
, d AS (SELECT DISTINCT user_id, f AS friend_id FROM (SELECT user_id, unnest(friends) AS f FROM adj) WHERE user_id <> f)
, ids AS (SELECT user_id FROM adj UNION SELECT unnest(friends) FROM adj)
SELECT i.user_id,
       (SELECT count(*) FROM adj a WHERE a.user_id = i.user_id) AS n_lines,
       (SELECT count(*) FROM d WHERE d.user_id = i.user_id) AS out_degree,
       (SELECT count(*) FROM d WHERE d.friend_id = i.user_id) AS in_degree,
       coalesce((SELECT degree FROM deg WHERE deg.user_id = i.user_id), 0) AS degree
FROM ids i"""

SQL["one_sided_edges"] = _w(ADJ_CTE) + """
, d AS (SELECT DISTINCT user_id, f AS friend_id FROM (SELECT user_id, unnest(friends) AS f FROM adj) WHERE user_id <> f)
SELECT d.user_id, d.friend_id, EXISTS (SELECT 1 FROM adj a WHERE a.user_id = d.friend_id) AS friend_has_line
FROM d WHERE NOT EXISTS (SELECT 1 FROM d r WHERE r.user_id = d.friend_id AND r.friend_id = d.user_id)"""

SQL["mutual_friends"] = _w(ADJ_CTE, MUTUAL_CTE) + "\nSELECT user_a, user_b, n_mutual, mutual FROM mutual"

SQL["mutual_friend_counts"] = _w(ADJ_CTE, MUTUAL_CTE) + "\nSELECT user_a, user_b, n_mutual FROM mutual"

SQL["mutual_friends_reciprocal"] = _w(ADJ_CTE, MUTUAL_CTE) + """
SELECT user_a, user_b, n_mutual, mutual FROM mutual WHERE user_a < user_b AND lo <> hi"""

SQL["max_mutual_pair_ties"] = _w(ADJ_CTE, MUTUAL_CTE) + """
SELECT user_a, user_b, n_mutual FROM mutual
WHERE n_mutual = (SELECT max(n_mutual) FROM mutual) AND n_mutual > 0"""

SQL["top_k_mutual_pairs"] = _w(ADJ_CTE, MUTUAL_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY n_mutual DESC, CAST(user_a AS VARCHAR) || ',' || CAST(user_b AS VARCHAR)) AS INTEGER) AS rank,
       user_a, user_b, n_mutual
FROM mutual ORDER BY n_mutual DESC, CAST(user_a AS VARCHAR) || ',' || CAST(user_b AS VARCHAR) LIMIT 100"""

SQL["max_common_friends_job"] = _w(ADJ_CTE, MUTUAL_CTE) + """
SELECT user_a, user_b, n_mutual FROM mutual WHERE n_mutual > 0
ORDER BY n_mutual DESC, CAST(user_a AS VARCHAR) || ',' || CAST(user_b AS VARCHAR) LIMIT 1"""

SQL["best_friend_per_user"] = _w(ADJ_CTE, MUTUAL_CTE) + """
, both_sides AS (
  SELECT user_a AS user_id, user_b AS partner, n_mutual FROM mutual WHERE user_a <> user_b
  UNION ALL SELECT user_b, user_a, n_mutual FROM mutual WHERE user_a <> user_b
)
SELECT user_id, partner AS best_friend_id, n_mutual FROM both_sides
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n_mutual DESC, partner) = 1"""

SQL["common_friends_job"] = _w(ADJ_CTE, MUTUAL_CTE) + """
, req AS (SELECT DISTINCT request_id, user_a, user_b FROM ({parse}) WHERE kind = 'mutual')
SELECT r.request_id, r.user_a, r.user_b, m.n_mutual, m.mutual
FROM req r JOIN mutual m USING (user_a, user_b)""".replace("{parse}", SQL["parse_pair_requests"])

_OLDEST_IN = """
, fl AS (SELECT * FROM adj QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id) = 1)
, ages AS (SELECT user_id, {age} AS age FROM firstp)
""".replace("{age}", AGE_OF.format(d="dob"))

SQL["oldest_friend_age_job"] = _w(ADJ_CTE, PROFILE_CTE) + _OLDEST_IN + """
SELECT v AS user_id, CAST(greatest(max(age), 0) AS INTEGER) AS max_friend_age
FROM (SELECT unnest(fl.friends) AS v, ages.age FROM fl JOIN ages USING (user_id) WHERE ages.age IS NOT NULL)
GROUP BY v"""

SQL["max_friend_age_out"] = _w(ADJ_CTE, PROFILE_CTE) + _OLDEST_IN + """
SELECT e.user_id, CAST(greatest(max(ages.age), 0) AS INTEGER) AS max_friend_age
FROM (SELECT user_id, unnest(friends) AS f FROM fl) e JOIN ages ON ages.user_id = e.f
WHERE ages.age IS NOT NULL GROUP BY e.user_id"""

SQL["oldest_friend_details"] = _w(ADJ_CTE, PROFILE_CTE) + _OLDEST_IN + f"""
, lab AS (SELECT user_id, {LABEL_OF.format(p='firstp')} AS label FROM firstp)
SELECT v AS user_id, u AS oldest_friend_id, CAST(age AS INTEGER) AS oldest_age, label
FROM (SELECT unnest(fl.friends) AS v, fl.user_id AS u, ages.age, lab.label
      FROM fl JOIN ages USING (user_id) JOIN lab USING (user_id) WHERE ages.age IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY v ORDER BY age DESC, u) = 1"""

_TRI = """
, tri AS (
  SELECT e1.user_a AS x, e1.user_b AS y, e2.user_b AS z
  FROM g e1 JOIN g e2 ON e1.user_a = e2.user_a AND e1.user_b < e2.user_b
  JOIN g e3 ON e3.user_a = e1.user_b AND e3.user_b = e2.user_b
)"""

SQL["triangles_per_user"] = _w(ADJ_CTE) + _TRI + """
, tv AS (SELECT x AS v FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri)
SELECT deg.user_id, (SELECT count(*) FROM tv WHERE tv.v = deg.user_id) AS n_triangles FROM deg"""

SQL["global_triangle_count"] = _w(ADJ_CTE) + _TRI + """
SELECT (SELECT count(*) FROM deg) AS n_vertices, (SELECT count(*) FROM g) AS n_edges,
       (SELECT count(*) FROM tri) AS n_triangles"""

SQL["clustering_coefficient"] = _w(ADJ_CTE) + _TRI + """
, tv AS (SELECT x AS v FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri)
, t AS (SELECT v, count(*) AS n FROM tv GROUP BY v)
SELECT deg.user_id, deg.degree, coalesce(t.n, 0) AS n_triangles,
       2.0 * coalesce(t.n, 0) / (deg.degree * (deg.degree - 1)) AS coefficient
FROM deg LEFT JOIN t ON t.v = deg.user_id WHERE deg.degree >= 2"""

_COMMON = """
, common AS (
  SELECT g.user_a, g.user_b, count(x.u) AS n_common, coalesce(sum(1.0 / ln(dw.degree)), 0.0) AS score
  FROM g LEFT JOIN gd x ON x.v = g.user_a
         AND EXISTS (SELECT 1 FROM gd y WHERE y.v = g.user_b AND y.u = x.u)
         LEFT JOIN deg dw ON dw.user_id = x.u
  GROUP BY g.user_a, g.user_b
)"""

SQL["jaccard_friend_pairs"] = _w(ADJ_CTE) + _COMMON + """
SELECT c.user_a, c.user_b, c.n_common, (da.degree - 1) + (db.degree - 1) - c.n_common AS n_union,
       CASE WHEN (da.degree - 1) + (db.degree - 1) - c.n_common > 0
            THEN c.n_common / ((da.degree - 1) + (db.degree - 1) - c.n_common) END AS jaccard
FROM common c JOIN deg da ON da.user_id = c.user_a JOIN deg db ON db.user_id = c.user_b"""

SQL["adamic_adar_friend_pairs"] = _w(ADJ_CTE) + _COMMON + "\nSELECT user_a, user_b, n_common, score FROM common"

_TWO = """
, two AS (
  SELECT x.v AS user_id, y.u AS candidate_id, count(*) AS n_common
  FROM gd x JOIN gd y ON x.u = y.v
  WHERE y.u <> x.v AND NOT EXISTS (SELECT 1 FROM gd z WHERE z.v = x.v AND z.u = y.u)
  GROUP BY x.v, y.u
)"""

SQL["two_hop_reach"] = _w(ADJ_CTE) + _TWO + """
SELECT deg.user_id, deg.degree AS n_one_hop, coalesce(t.n, 0) AS n_two_hop
FROM deg LEFT JOIN (SELECT user_id, count(*) AS n FROM two GROUP BY user_id) t USING (user_id)"""

SQL["friend_suggestions"] = _w(ADJ_CTE) + _TWO + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, candidate_id, n_common FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_common DESC, candidate_id) AS rank FROM two
) WHERE rank <= 10"""

_CUR_AGES = """
, cage AS (SELECT user_id, {age} AS age FROM cur)
""".replace("{age}", AGE_OF.format(d="dob"))

SQL["friend_age_stats"] = _w(ADJ_CTE, PROFILE_CTE) + _CUR_AGES + """
SELECT gd.v AS user_id, count(*) AS n_friends, count(c.age) AS n_with_age, CAST(min(c.age) AS INTEGER) AS min_age,
       CAST(max(c.age) AS INTEGER) AS max_age, avg(c.age) AS avg_age
FROM gd LEFT JOIN cage c ON c.user_id = gd.u GROUP BY gd.v"""

SQL["age_gap_histogram"] = _w(ADJ_CTE, PROFILE_CTE) + _CUR_AGES + """
SELECT CAST(5 * floor(abs(a.age - b.age) / 5) AS INTEGER) AS gap_bucket, count(*) AS n_edges
FROM g JOIN cage a ON a.user_id = g.user_a JOIN cage b ON b.user_id = g.user_b
WHERE a.age IS NOT NULL AND b.age IS NOT NULL GROUP BY 1"""

SQL["cross_country_edges"] = _w(ADJ_CTE, PROFILE_CTE) + """
SELECT least(a.country, b.country) AS country_a, greatest(a.country, b.country) AS country_b, count(*) AS n_edges
FROM g JOIN cur a ON a.user_id = g.user_a JOIN cur b ON b.user_id = g.user_b
WHERE a.country IS NOT NULL AND b.country IS NOT NULL GROUP BY 1, 2"""

SQL["friends_by_state"] = _w(ADJ_CTE, PROFILE_CTE) + """
, users AS (SELECT c.state, count(*) AS n_users, avg(coalesce(d.degree, 0)) AS avg_degree
            FROM cur c LEFT JOIN deg d USING (user_id) GROUP BY c.state)
, inside AS (SELECT a.state, count(*) AS n FROM g JOIN cur a ON a.user_id = g.user_a JOIN cur b ON b.user_id = g.user_b
             WHERE a.state IS NOT DISTINCT FROM b.state GROUP BY a.state)
SELECT u.state, u.n_users, u.avg_degree, coalesce(i.n, 0) AS n_internal_edges
FROM users u LEFT JOIN inside i ON u.state IS NOT DISTINCT FROM i.state"""

SQL["namesake_labels"] = _w(PROFILE_CTE) + f"""
SELECT label, count(*) AS n_users, list_sort(list(user_id)) AS user_ids
FROM (SELECT user_id, {LABEL_OF.format(p='cur')} AS label FROM cur) GROUP BY label HAVING count(*) >= 2"""

SQL["duplicate_profile_ids"] = _w(PROFILE_CTE) + """
SELECT user_id, count(*) AS n_lines, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       count(DISTINCT (first_name, last_name, address, city, state, zipcode, country, username, dob)) > 1 AS differs
FROM profiles GROUP BY user_id HAVING count(*) >= 2"""

SQL["missing_profile_friends"] = _w(ADJ_CTE, PROFILE_CTE) + """
, ids AS (SELECT user_id FROM adj UNION SELECT unnest(friends) FROM adj)
, d AS (SELECT DISTINCT user_id, f FROM (SELECT user_id, unnest(friends) AS f FROM adj) WHERE user_id <> f)
SELECT i.user_id, EXISTS (SELECT 1 FROM adj a WHERE a.user_id = i.user_id) AS has_line,
       (SELECT count(*) FROM d WHERE d.f = i.user_id) AS n_listed_by
FROM ids i WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.user_id = i.user_id)"""

SQL["clean_friend_events"] = _w(EVENTS_CTE) + """
SELECT event_id, user_id, friend_id, action, event_time, ingest_time, source FROM ev"""

SQL["friendship_state_from_events"] = _w(EVENTS_CTE) + """
SELECT user_a, user_b, status, requested_by, since FROM state"""

SQL["pending_request_counts"] = _w(EVENTS_CTE) + """
, p AS (SELECT * FROM state WHERE status = 'pending')
, rows AS (
  SELECT requested_by AS user_id, 1 AS s, 0 AS r, NULL::TIMESTAMP AS t FROM p
  UNION ALL SELECT CASE WHEN requested_by = user_a THEN user_b ELSE user_a END, 0, 1, since FROM p
)
SELECT user_id, sum(s) AS n_sent, sum(r) AS n_received, min(t) AS oldest_received_at FROM rows GROUP BY user_id"""

SQL["follower_counts_stream"] = _w(EVENTS_CTE) + """
, rows AS (
  SELECT user_b AS user_id, status FROM state WHERE fa
  UNION ALL SELECT user_a, status FROM state WHERE fb
)
SELECT user_id, count(*) AS n_followers, count(*) FILTER (WHERE status = 'friends') AS n_friends
FROM rows GROUP BY user_id"""

SQL["daily_friendship_totals"] = _w(EVENTS_CTE) + """
, moves AS (
  SELECT CAST(event_time AS DATE) AS day,
         count(*) FILTER (WHERE status = 'friends' AND prev <> 'friends') AS n_gained,
         count(*) FILTER (WHERE prev = 'friends' AND status <> 'friends') AS n_lost
  FROM ch GROUP BY 1
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM moves
)
SELECT d.day, CAST(sum(coalesce(m.n_gained, 0) - coalesce(m.n_lost, 0)) OVER (ORDER BY d.day) AS BIGINT) AS n_friend_pairs,
       coalesce(m.n_gained, 0) AS n_gained, coalesce(m.n_lost, 0) AS n_lost
FROM days d LEFT JOIN moves m USING (day)"""

SQL["friendship_churn_monthly"] = _w(EVENTS_CTE) + """
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month_start,
       count(*) FILTER (WHERE action = 'add') AS n_adds, count(*) FILTER (WHERE action = 'remove') AS n_removes,
       count(DISTINCT user_id) AS n_active_users
FROM ev GROUP BY 1"""

SQL["friend_event_counts_hourly"] = _w(EVENTS_CTE) + """
SELECT date_trunc('hour', event_time) AS window_start, action, count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM ev GROUP BY 1, 2"""

SQL["reciprocation_latency"] = _w(EVENTS_CTE) + """
, adds AS (SELECT * FROM pe WHERE action = 'add')
, req AS (SELECT * FROM adds QUALIFY row_number() OVER (PARTITION BY a, b ORDER BY event_time, event_id) = 1)
, acc AS (
  SELECT r.a, r.b, r.actor AS requester_id, r.event_time AS requested_at, x.event_time AS accepted_at
  FROM req r JOIN adds x ON x.a = r.a AND x.b = r.b AND x.actor <> r.actor
       AND (x.event_time > r.event_time OR (x.event_time = r.event_time AND x.event_id > r.event_id))
  QUALIFY row_number() OVER (PARTITION BY r.a, r.b ORDER BY x.event_time, x.event_id) = 1
)
SELECT a AS user_a, b AS user_b, requester_id, requested_at, accepted_at,
       CAST(floor(epoch_us(accepted_at - requested_at) / 1000000) AS BIGINT) AS latency_seconds
FROM acc"""

SQL["profile_merge"] = _w(PROFILE_CTE) + """
, ch AS (SELECT DISTINCT ON (change_id) * FROM profile_changes)
, last AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT user_id, first_name, last_name, address, city, state, zipcode, country, username, dob, NULL::BIGINT AS last_change_id
FROM cur WHERE user_id NOT IN (SELECT user_id FROM last)
UNION ALL
SELECT user_id, first_name, last_name, address, city, state, zipcode, country, username, dob, change_id
FROM last WHERE op <> 'delete'"""


SQL["friendships_as_of"] = _w(EVENTS_CTE.replace(
    "WHERE friend_id IS NOT NULL", "WHERE event_time < TIMESTAMP '2025-01-01 00:00:00' AND friend_id IS NOT NULL"
)) + """
SELECT user_a, user_b, since FROM state WHERE status = 'friends'"""

SQL["suggestion_outcome_rates"] = _w(ADJ_CTE) + """
, s AS (SELECT DISTINCT ON (suggestion_id) * FROM suggestion_outcomes WHERE accepted IS NOT NULL)
, c AS (
  SELECT s.suggestion_id, s.accepted,
         (SELECT count(*) FROM gd x JOIN gd y ON x.u = y.u WHERE x.v = s.user_id AND y.v = s.candidate_id) AS n
  FROM s
)
SELECT CASE WHEN n = 0 THEN '0' WHEN n = 1 THEN '1' WHEN n = 2 THEN '2' WHEN n <= 5 THEN '3-5'
            WHEN n <= 10 THEN '6-10' ELSE '11+' END AS bucket,
       count(*) AS n_shown, count(*) FILTER (WHERE accepted = 1) AS n_accepted,
       count(*) FILTER (WHERE accepted = 1) / count(*) AS rate
FROM c GROUP BY 1"""

SQL["ego_subgraph"] = _w(ADJ_CTE) + """
, req AS ({parse})
, chosen AS (SELECT user_a AS u FROM req UNION SELECT user_b FROM req)
SELECT DISTINCT user_id, f AS friend_id FROM (SELECT user_id, unnest(friends) AS f FROM adj)
WHERE user_id IN (SELECT u FROM chosen) AND f IN (SELECT u FROM chosen)""".replace("{parse}", SQL["parse_pair_requests"])

SQL["friend_labels"] = _w(ADJ_CTE, PROFILE_CTE) + f"""
SELECT e.line_id, CAST(e.pos AS INTEGER) AS pos, e.user_id, e.friend_id,
       CASE WHEN cur.user_id IS NOT NULL THEN {LABEL_OF.format(p='cur')} END AS label
FROM (SELECT line_id, user_id, generate_subscripts(friends, 1) AS pos, unnest(friends) AS friend_id FROM adj) e
LEFT JOIN cur ON cur.user_id = e.friend_id"""

SQL["pair_request_outcomes"] = _w(ADJ_CTE) + r"""
, pieces AS (
  SELECT request_id, generate_subscripts(string_split(query, ';'), 1) AS pos, unnest(string_split(query, ';')) AS piece
  FROM pair_requests
), parsed AS (
  SELECT request_id, CAST(pos AS INTEGER) AS pos,
         CASE WHEN regexp_full_match(piece, ' *[+-]?[0-9]+ *, *[+-]?[0-9]+ *')
              THEN TRY_CAST(regexp_extract(piece, '^ *([+-]?[0-9]+) *, *([+-]?[0-9]+) *$', 1) AS BIGINT) END AS x,
         CASE WHEN regexp_full_match(piece, ' *[+-]?[0-9]+ *, *[+-]?[0-9]+ *')
              THEN TRY_CAST(regexp_extract(piece, '^ *([+-]?[0-9]+) *, *([+-]?[0-9]+) *$', 2) AS BIGINT) END AS y
  FROM pieces WHERE trim(piece) <> ''
), ids AS (SELECT user_id AS id FROM adj UNION SELECT unnest(friends) FROM adj)
, joined AS (SELECT DISTINCT least(user_id, f) AS a, greatest(user_id, f) AS b
             FROM (SELECT user_id, unnest(friends) AS f FROM adj))
SELECT request_id, pos,
       CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN least(x, y) END AS user_a,
       CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN greatest(x, y) END AS user_b,
       CASE WHEN x IS NULL OR y IS NULL THEN 'malformed'
            WHEN x NOT IN (SELECT id FROM ids) OR y NOT IN (SELECT id FROM ids) THEN 'unknown_user'
            WHEN EXISTS (SELECT 1 FROM joined j WHERE j.a = least(x, y) AND j.b = greatest(x, y)) THEN 'joined'
            ELSE 'not_joined' END AS outcome
FROM parsed"""

SQL["read_mixed"] = _w(ADJ_CTE, PROFILE_CTE) + r"""
, all_lines AS (
  SELECT 'adjacency_lines' AS source, line_id, line FROM adjacency_lines
  UNION ALL SELECT 'profile_lines', line_id, line FROM profile_lines
), kinds AS (
  SELECT source, line_id, line, contains(line, chr(9)) AS is_list FROM all_lines WHERE NOT regexp_full_match(line, '\s*')
), ok_lists AS (SELECT line AS l FROM adj_c WHERE status = 'ok')
SELECT k.source, k.line_id, CASE WHEN k.is_list THEN 'list' ELSE 'profile' END AS kind,
       CASE WHEN k.is_list THEN
              CASE WHEN regexp_full_match(trim(split_part(k.line, chr(9), 1)), '[+-]?[0-9]+')
                   THEN TRY_CAST(trim(split_part(k.line, chr(9), 1)) AS BIGINT) END
            ELSE
              CASE WHEN regexp_full_match(trim(split_part(k.line, ',', 1)), '[+-]?[0-9]+')
                   THEN TRY_CAST(trim(split_part(k.line, ',', 1)) AS BIGINT) END END AS user_id,
       CASE WHEN k.is_list THEN k.line IN (SELECT l FROM ok_lists)
            ELSE regexp_full_match(trim(split_part(k.line, ',', 1)), '[+-]?[0-9]+')
                 AND TRY_CAST(trim(split_part(k.line, ',', 1)) AS BIGINT) IS NOT NULL
                 AND len(string_split(k.line, ',')) >= 2 END AS accepted
FROM kinds k"""

SQL["mutual_friend_details_by_id"] = _w(ADJ_CTE, PROFILE_CTE, MUTUAL_CTE) + f"""
, req AS (SELECT request_id, min(user_a) AS user_a, min(user_b) AS user_b
          FROM ({{parse}}) WHERE kind = 'details' GROUP BY request_id HAVING count(*) = 1)
, found AS (SELECT r.request_id, r.user_a, r.user_b, m.n_mutual, m.mutual FROM req r JOIN mutual m USING (user_a, user_b))
, ids AS (SELECT request_id, unnest(mutual) AS uid FROM found)
, lab AS (SELECT ids.request_id, {LABEL_OF.format(p='cur')} AS label, cur.user_id IS NULL AS missing
          FROM ids LEFT JOIN cur ON cur.user_id = ids.uid)
SELECT f.request_id, f.user_a, f.user_b, f.n_mutual,
       (SELECT count(*) FROM lab WHERE lab.request_id = f.request_id AND missing) AS n_unlabelled,
       coalesce((SELECT list_sort(list(label)) FROM lab WHERE lab.request_id = f.request_id AND NOT missing),
                []::VARCHAR[]) AS details
FROM found f""".replace("{parse}", SQL["parse_pair_requests"])


SQL["graph_quality_report"] = _w(ADJ_CTE, PROFILE_CTE) + """
, d AS (SELECT DISTINCT user_id, f FROM (SELECT user_id, unnest(friends) AS f FROM adj) WHERE user_id <> f)
, ids AS (SELECT user_id FROM adj UNION SELECT unnest(friends) FROM adj)
SELECT
  (SELECT count(*) FROM adjacency_lines) AS n_adj_lines,
  (SELECT count(*) FROM adj_c WHERE status = 'blank') AS n_blank,
  (SELECT count(*) FROM adj_c WHERE status = 'no_friends') AS n_no_friends,
  (SELECT count(*) FROM adj_c WHERE status = 'malformed') AS n_malformed,
  (SELECT count(*) FROM adj) AS n_lists,
  (SELECT count(*) FROM (SELECT user_id FROM adj GROUP BY user_id HAVING count(*) >= 2)) AS n_users_multi_line,
  (SELECT coalesce(sum(len(list_filter(friends, lambda x: x = user_id))), 0) FROM adj) AS n_self_loops,
  (SELECT coalesce(sum(len(friends) - len(list_distinct(friends))), 0) FROM adj) AS n_repeated_elements,
  (SELECT count(*) FROM d WHERE NOT EXISTS (SELECT 1 FROM d r WHERE r.user_id = d.f AND r.f = d.user_id)) AS n_one_sided,
  (SELECT count(*) FROM profile_lines) AS n_profile_lines,
  (SELECT count(*) FROM pr_c WHERE status = 'malformed') AS n_profile_malformed,
  (SELECT count(*) FROM (SELECT user_id FROM profiles GROUP BY user_id HAVING count(*) >= 2)) AS n_duplicate_profile_ids,
  (SELECT count(*) FROM ids WHERE user_id NOT IN (SELECT user_id FROM profiles)) AS n_listed_without_profile"""


SQL["friendship_retention"] = _w(EVENTS_CTE) + """
, runs AS (
  SELECT date_trunc('month', event_time) AS began, status,
         lead(date_trunc('month', event_time)) OVER (PARTITION BY a, b ORDER BY seq) AS ended
  FROM ch WHERE (status = 'friends') <> (prev = 'friends')
), f AS (SELECT began, ended FROM runs WHERE status = 'friends'
), months AS (
  SELECT DISTINCT began, unnest(generate_series(began, (SELECT date_trunc('month', max(event_time)) FROM ev), INTERVAL 1 MONTH)) AS m FROM f
)
SELECT CAST(m.began AS DATE) AS cohort_month, CAST(date_diff('month', m.began, m.m) AS INTEGER) AS months_after,
       count(*) AS n_formed, count(*) FILTER (WHERE f.ended IS NULL OR f.ended > m.m) AS n_standing,
       count(*) FILTER (WHERE f.ended IS NULL OR f.ended > m.m) / count(*) AS retention
FROM months m JOIN f USING (began) GROUP BY m.began, m.m"""

SQL["hub_load_daily"] = _w(ADJ_CTE, EVENTS_CTE) + """
, e AS (SELECT CAST(event_time AS DATE) AS day, user_id, friend_id FROM ev)
, t AS (SELECT day, user_id AS h FROM e UNION ALL SELECT day, friend_id FROM e)
, top AS (
  SELECT day, h, n FROM (SELECT day, h, count(*) AS n FROM t GROUP BY day, h)
  QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, h) <= 5
), hubs AS (SELECT day, list(h ORDER BY n DESC, h) AS hub_ids FROM top GROUP BY day)
, l AS (SELECT user_id, unnest(friends) AS friend_id FROM adj)
, x AS (
  SELECT day, hub_ids,
    (SELECT count(*) FROM e WHERE e.day = hubs.day) AS n_events,
    (SELECT count(*) FROM e WHERE e.day = hubs.day AND (list_contains(hub_ids, user_id) OR list_contains(hub_ids, friend_id))) AS n_hub_events
  FROM hubs
), le AS (
  SELECT day, count(*) AS n FROM hubs JOIN l ON list_contains(hub_ids, user_id) OR list_contains(hub_ids, friend_id) GROUP BY day
)
SELECT day, hub_ids, n_events, n_hub_events, n_hub_events / n_events AS event_share, coalesce(n, 0) AS n_hub_edges,
       CASE WHEN (SELECT count(*) FROM l) > 0 THEN coalesce(n, 0) / (SELECT count(*) FROM l) END AS edge_share
FROM x LEFT JOIN le USING (day)"""

SQL["duplicate_accounts"] = _w(ADJ_CTE, PROFILE_CTE) + r"""
, n AS (
  SELECT user_id, trim(regexp_replace(lower(coalesce(first_name, '') || ' ' || coalesce(last_name, '')), ' +', ' ', 'g')) AS name,
         CASE WHEN regexp_full_match(trim(dob, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(trim(dob, ' '), '%m/%d/%Y') END AS born
  FROM cur
)
SELECT a.user_id AS user_a, b.user_id AS user_b, CAST(levenshtein(a.name, b.name) AS INTEGER) AS name_distance,
       EXISTS (SELECT 1 FROM g WHERE g.user_a = a.user_id AND g.user_b = b.user_id) AS are_friends,
       (SELECT count(*) FROM gd x JOIN gd y ON x.u = y.u WHERE x.v = a.user_id AND y.v = b.user_id) AS n_common
FROM n a JOIN n b ON a.born = b.born AND a.user_id < b.user_id
WHERE a.name <> '' AND b.name <> '' AND levenshtein(a.name, b.name) <= 1"""

SQL["erase_deleted_users"] = _w(ADJ_CTE) + """
, gone AS (
  SELECT user_id FROM (SELECT * FROM profile_changes QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1) WHERE op = 'delete'
), ids AS (SELECT coalesce(list(user_id), []::BIGINT[]) AS ids FROM gone)
SELECT line_id, user_id, list_filter(friends, lambda x: NOT list_contains(ids, x)) AS friends,
       len(list_filter(friends, lambda x: list_contains(ids, x))) AS n_removed
FROM adj, ids WHERE NOT list_contains(ids, user_id)"""

SQL["suggestion_score_comparison"] = _w(ADJ_CTE) + """
, s AS (
  SELECT DISTINCT ON (suggestion_id) suggestion_id, user_id AS a, candidate_id AS b, accepted
  FROM suggestion_outcomes WHERE accepted IN (0, 1) AND user_id <> candidate_id
), c AS (
  SELECT s.suggestion_id, count(*) AS n, sum(1 / ln(deg.degree)) AS aa
  FROM s JOIN gd x ON x.v = s.a JOIN gd y ON y.v = s.b AND y.u = x.u JOIN deg ON deg.user_id = x.u GROUP BY 1
), f AS (
  SELECT s.accepted, coalesce(c.n, 0) AS n, coalesce(c.aa, 0) AS aa, coalesce(da.degree, 0) AS da, coalesce(db.degree, 0) AS db,
         CASE WHEN EXISTS (SELECT 1 FROM gd WHERE gd.v = s.a AND gd.u = s.b) THEN 1 ELSE 0 END AS linked
  FROM s LEFT JOIN c USING (suggestion_id) LEFT JOIN deg da ON da.user_id = s.a LEFT JOIN deg db ON db.user_id = s.b
), v AS (
  SELECT 'shared_friends' AS measure, accepted, CAST(n AS DOUBLE) AS x FROM f
  UNION ALL SELECT 'jaccard', accepted, CASE WHEN da + db - 2 * linked - n > 0 THEN round(n / (da + db - 2 * linked - n), 9) ELSE 0 END FROM f
  UNION ALL SELECT 'adamic_adar', accepted, round(aa, 9) FROM f
  UNION ALL SELECT 'degree_product', accepted, CAST(da * db AS DOUBLE) FROM f
)
SELECT m.measure, (SELECT count(*) FROM s WHERE accepted = 1) AS n_accepted, (SELECT count(*) FROM s WHERE accepted = 0) AS n_rejected,
       (SELECT avg(CASE WHEN p.x > q.x THEN 1.0 WHEN p.x = q.x THEN 0.5 ELSE 0.0 END)
        FROM v p JOIN v q ON p.measure = q.measure WHERE p.accepted = 1 AND q.accepted = 0 AND p.measure = m.measure) AS auc
FROM (VALUES ('shared_friends'), ('jaccard'), ('adamic_adar'), ('degree_product')) m(measure)"""

SQL["request_answers_as_submitted"] = _w(EVENTS_CTE) + """
, asked AS (
  SELECT DISTINCT r.request_id, p.user_a, p.user_b, r.submitted_at
  FROM ({parse}) p JOIN pair_requests r USING (request_id)
), standing AS (
  SELECT q.request_id, q.user_a, q.user_b, q.submitted_at, s.a, s.b
  FROM asked q JOIN st s ON s.event_time < q.submitted_at
  QUALIFY row_number() OVER (PARTITION BY q.request_id, q.user_a, q.user_b, s.a, s.b ORDER BY s.seq DESC) = 1 AND s.status = 'friends'
), sides AS (
  SELECT request_id, user_a, user_b, a AS x, b AS w FROM standing UNION ALL SELECT request_id, user_a, user_b, b, a FROM standing
), common AS (
  SELECT l.request_id, l.user_a, l.user_b, list(l.w ORDER BY l.w) AS mutual
  FROM sides l JOIN sides r USING (request_id, user_a, user_b, w) WHERE l.x = l.user_a AND r.x = l.user_b GROUP BY ALL
)
SELECT t.request_id, t.user_a, t.user_b, t.submitted_at, coalesce(len(c.mutual), 0) AS n_mutual, coalesce(c.mutual, []::BIGINT[]) AS mutual
FROM standing t LEFT JOIN common c USING (request_id, user_a, user_b) WHERE t.a = t.user_a AND t.b = t.user_b""".replace(
    "{parse}", SQL["parse_pair_requests"])

SQL["friends_in_new_city"] = _w(ADJ_CTE, PROFILE_CTE) + """
, c AS (SELECT DISTINCT ON (change_id) * FROM profile_changes)
, steps AS (
  SELECT user_id, NULL::TIMESTAMP AS t, -1 AS change_id, 'insert' AS op, city, TRUE AS first FROM cur
  UNION ALL SELECT user_id, changed_at, change_id, op, city, FALSE FROM c
), o AS (SELECT *, lead(t) OVER (PARTITION BY user_id ORDER BY first DESC, t, change_id) AS until FROM steps)
, v AS (
  SELECT user_id, city, t, until,
         row_number() OVER w - CASE WHEN bool_or(first) OVER (PARTITION BY user_id) THEN 1 ELSE 0 END AS version,
         lag(city) OVER w AS old
  FROM o WHERE op <> 'delete' WINDOW w AS (PARTITION BY user_id ORDER BY first DESC, t, change_id)
)
SELECT m.user_id, CAST(m.version AS INTEGER) AS version, m.t AS moved_at, m.old AS from_city, m.city AS to_city,
       count(*) FILTER (WHERE f.city = m.city) AS n_friends_there, count(*) FILTER (WHERE f.city = m.old) AS n_friends_left
FROM v m LEFT JOIN gd ON gd.v = m.user_id
LEFT JOIN v f ON f.user_id = gd.u AND (f.t IS NULL OR f.t <= m.t) AND (f.until IS NULL OR f.until > m.t)
WHERE m.version >= 1 AND m.old <> m.city GROUP BY m.user_id, m.version, m.t, m.old, m.city"""

SQL["suggestion_candidates_from_stream"] = _w(EVENTS_CTE) + """
, g AS (SELECT user_a, user_b FROM state WHERE status = 'friends')
, gd AS (SELECT user_a AS v, user_b AS u FROM g UNION ALL SELECT user_b, user_a FROM g)
, two AS (
  SELECT x.v AS user_id, y.v AS candidate_id, count(*) AS n_common FROM gd x JOIN gd y ON x.u = y.u AND x.v <> y.v
  WHERE NOT EXISTS (SELECT 1 FROM gd z WHERE z.v = x.v AND z.u = y.v) GROUP BY 1, 2
), top AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_common DESC, candidate_id) AS rank FROM two QUALIFY rank <= 10
), o AS (SELECT DISTINCT ON (suggestion_id) * FROM suggestion_outcomes)
SELECT t.user_id, CAST(rank AS INTEGER) AS rank, t.candidate_id, n_common, count(suggestion_id) AS n_shown,
       count(*) FILTER (WHERE accepted = 1) AS n_accepted, count(*) FILTER (WHERE suggestion_id IS NOT NULL AND accepted IS NULL) AS n_pending
FROM top t LEFT JOIN o ON o.user_id = t.user_id AND o.candidate_id = t.candidate_id GROUP BY ALL"""

SQL["snapshot_event_diff"] = _w(ADJ_CTE, EVENTS_CTE) + """
, f AS (SELECT user_a, user_b FROM state WHERE status = 'friends')
SELECT user_a, user_b, 'snapshot_only' AS side FROM (SELECT * FROM g EXCEPT SELECT * FROM f)
UNION ALL SELECT user_a, user_b, 'events_only' FROM (SELECT * FROM f EXCEPT SELECT * FROM g)"""

SQL["event_feed_health"] = """
WITH e AS (
  SELECT DISTINCT ON (event_id) *, CAST(ingest_time AS DATE) AS day, epoch_us(ingest_time) - epoch_us(event_time) AS us,
         friend_id IS NULL OR friend_id = user_id OR action IS NULL OR lower(trim(action)) NOT IN ('add', 'remove') AS bad
  FROM friend_events
), days AS (
  SELECT CAST(unnest(generate_series(min(CAST(ingest_time AS DATE)), max(CAST(ingest_time AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM friend_events
), grid AS (SELECT day, source FROM days, (SELECT DISTINCT source FROM friend_events))
SELECT g.day, g.source,
  (SELECT count(*) FROM friend_events f WHERE CAST(f.ingest_time AS DATE) = g.day AND f.source IS NOT DISTINCT FROM g.source) AS n_rows,
  count(event_id) AS n_events, count(*) FILTER (WHERE bad) AS n_invalid, count(*) FILTER (WHERE us < 0) AS n_early,
  CASE WHEN count(event_id) > 0 THEN CAST(greatest(0, ceil(quantile_disc(us, 0.99) / 1000000)) AS BIGINT) END AS wait_99_seconds
FROM grid g LEFT JOIN e ON e.day = g.day AND e.source IS NOT DISTINCT FROM g.source GROUP BY ALL"""

SQL["weekly_friend_news"] = _w(EVENTS_CTE.replace("WHERE friend_id", "WHERE event_time < TIMESTAMP '2025-06-09' AND friend_id"), PROFILE_CTE) + """
, f AS (SELECT user_a, user_b, since FROM state WHERE status = 'friends')
, fd AS (SELECT user_a AS v, user_b AS u FROM f UNION ALL SELECT user_b, user_a FROM f)
, p AS (SELECT user_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS name FROM profiles
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) = 1)
, told AS (SELECT fd.v AS user_id, f.*, count(*) AS n_known FROM f JOIN fd ON fd.u IN (f.user_a, f.user_b) AND fd.v NOT IN (f.user_a, f.user_b)
           WHERE since >= TIMESTAMP '2025-06-02' GROUP BY ALL)
SELECT t.user_id, user_a, user_b, since, n_known, a.name AS name_a, b.name AS name_b
FROM told t LEFT JOIN p a ON a.user_id = user_a LEFT JOIN p b ON b.user_id = user_b"""

SQL["suggested_friendships"] = _w(EVENTS_CTE) + """
, made AS (
  SELECT event_id, a AS user_a, b AS user_b, event_time AS became_friends_at,
         (SELECT max_by(q.event_time, q.seq) FROM ch q WHERE q.a = m.a AND q.b = m.b AND q.seq < m.seq
          AND q.status = 'pending' AND q.prev <> 'pending') AS requested_at
  FROM ch m WHERE status = 'friends' AND prev <> 'friends')
SELECT m.*, s.suggestion_id, s.user_id AS shown_to, s.shown_at FROM made m LEFT JOIN suggestion_outcomes s
  ON least(s.user_id, s.candidate_id) = user_a AND greatest(s.user_id, s.candidate_id) = user_b AND s.shown_at < requested_at
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY s.shown_at DESC NULLS LAST, s.suggestion_id DESC) = 1"""

SQL["suggestion_training_table"] = _w(EVENTS_CTE) + """
, o AS (SELECT DISTINCT ON (suggestion_id) * FROM suggestion_outcomes)
, s AS (SELECT * FROM o WHERE accepted IS NOT NULL AND user_id <> candidate_id)
, span AS (SELECT a, b, event_time AS since, status,
                  lead(event_time) OVER (PARTITION BY a, b ORDER BY seq) AS until, fa FROM ch)
, fd AS (SELECT a AS v, b AS u, since, until FROM span WHERE status = 'friends'
         UNION ALL SELECT b, a, since, until FROM span WHERE status = 'friends')
, near AS (SELECT suggestion_id, v, u FROM s JOIN fd ON v IN (user_id, candidate_id) AND since < shown_at AND (until IS NULL OR until >= shown_at))
, pair AS (SELECT suggestion_id, CASE WHEN status <> 'pending' THEN status WHEN fa = (user_id < candidate_id) THEN 'sent' ELSE 'received' END AS status
           FROM s JOIN span ON a = least(user_id, candidate_id) AND b = greatest(user_id, candidate_id)
           AND since < shown_at AND (until IS NULL OR until >= shown_at))
SELECT s.suggestion_id, s.user_id, s.candidate_id, s.shown_at, s.accepted, coalesce(any_value(pair.status), 'none') AS status,
       count(near.u) - count(DISTINCT near.u) AS n_common,
       count(*) FILTER (WHERE near.v = s.user_id) AS n_user_friends, count(*) FILTER (WHERE near.v = s.candidate_id) AS n_candidate_friends,
       any_value((SELECT count(*) FROM o WHERE o.user_id = s.user_id AND o.shown_at < s.shown_at)) AS n_shown_before
FROM s LEFT JOIN pair USING (suggestion_id) LEFT JOIN near USING (suggestion_id)
GROUP BY s.suggestion_id, s.user_id, s.candidate_id, s.shown_at, s.accepted"""


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB statement."""
    return dict(SQL)
