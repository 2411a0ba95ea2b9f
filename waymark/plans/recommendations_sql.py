"""The recommenders in DuckDB SQL, over views named after the raw tables.

These reference queries score every pair by brute force, so they are only suitable for small data.
"""

from waymark.plans.features_sql import HOLDOUT_SPLIT, SPLIT_VISITS
from waymark.plans.preparation_sql import CLEAN_VISITS

_REQUESTING_USERS = (
    "SELECT DISTINCT user_id FROM recommendation_requests WHERE user_id IS NOT NULL"
)

_RANKING = "row_number() OVER (PARTITION BY job ORDER BY round(score, 9) DESC, attraction_id)::INT"


def _build_recommender_ctes(
    jobs_sql: str = f"SELECT user_id AS job, user_id, 10 AS n FROM ({_REQUESTING_USERS})",
    visits_sql: str = CLEAN_VISITS,
    cold_pool: str = "active",
) -> str:
    """Build the CTEs that compute recommendations from ``visits_sql``.

    Each row of ``jobs_sql`` is a request with a key (``job``), a ``user_id`` and a limit (``n``).
    """
    return f"""
    WITH seen AS MATERIALIZED ({visits_sql}), jobs AS ({jobs_sql}),
    active AS (
      SELECT transaction_id, user_id, attraction_id, rating FROM seen
      WHERE user_id IN (SELECT user_id FROM seen GROUP BY 1 HAVING count(*) >= 3)
        AND attraction_id IN (SELECT attraction_id FROM seen GROUP BY 1 HAVING count(*) >= 5)),
    matrix AS (SELECT user_id, attraction_id, avg(rating) AS avg_rating FROM active GROUP BY 1, 2),
    normed AS (
      SELECT *, sqrt(sum(avg_rating * avg_rating) OVER (PARTITION BY user_id)) AS norm FROM matrix),
    user_cosines AS (
      SELECT a.user_id, b.user_id AS neighbour_id,
             sum(a.avg_rating * b.avg_rating) / (max(a.norm) * max(b.norm)) AS similarity
      FROM normed a JOIN normed b ON a.attraction_id = b.attraction_id AND a.user_id <> b.user_id
      WHERE a.user_id IN (SELECT user_id FROM jobs) GROUP BY 1, 2),
    neighbours AS (
      SELECT user_id, row_number() OVER (
               PARTITION BY user_id
               ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS ranking,
             neighbour_id, similarity
      FROM user_cosines QUALIFY ranking <= 20),
    profiles AS (
      SELECT attraction_id, attraction_name, attraction_type,
             n AS attraction_visit_count, mean AS attraction_avg_rating,
             (dense_rank() OVER (ORDER BY attraction_type) - 1)::INT AS type_code,
             coalesce((n - min(n) OVER ()) / nullif(max(n) OVER () - min(n) OVER (), 0), 0)
               AS scaled_visits,
             coalesce((mean - min(mean) OVER ())
                      / nullif(max(mean) OVER () - min(mean) OVER (), 0), 0)
               AS scaled_rating
      FROM (SELECT attraction_id, attraction_name, attraction_type,
                   count(*) AS n, avg(rating) AS mean
            FROM seen WHERE attraction_id IS NOT NULL GROUP BY 1, 2, 3)),
    vectors AS (
      SELECT attraction_id, type_code AS x, scaled_visits AS y, scaled_rating AS z,
             sqrt(x * x + y * y + z * z) AS norm
      FROM profiles),
    item_cosines AS (
      SELECT a.attraction_id, b.attraction_id AS other_attraction_id,
             coalesce((a.x * b.x + a.y * b.y + a.z * b.z) / nullif(a.norm * b.norm, 0), 0)
               AS similarity
      FROM vectors a, vectors b),
    history AS (SELECT * FROM seen WHERE attraction_id IS NOT NULL),
    cold_collaborative AS (
      SELECT * FROM (SELECT * FROM jobs ANTI JOIN matrix USING (user_id)),
                    (SELECT attraction_id, avg(rating) AS score FROM {cold_pool} GROUP BY 1)),
    cold_content AS (
      SELECT * FROM (SELECT * FROM jobs ANTI JOIN history USING (user_id)),
                    (SELECT attraction_id, attraction_avg_rating AS score FROM profiles)),
    advice AS (
      SELECT n.user_id, m.attraction_id, sum(similarity * avg_rating) / max(total) AS score
      FROM (SELECT *, sum(similarity) OVER (PARTITION BY user_id) AS total FROM neighbours) n
      JOIN matrix m ON m.user_id = n.neighbour_id GROUP BY 1, 2),
    collaborative AS (
      SELECT *, {_RANKING} AS ranking FROM (
        SELECT job, user_id, n, attraction_id, coalesce(score, 0) AS score
        FROM (SELECT * FROM (SELECT * FROM jobs SEMI JOIN matrix USING (user_id)),
                            (SELECT DISTINCT attraction_id FROM matrix))
        ANTI JOIN matrix USING (user_id, attraction_id)
        LEFT JOIN advice USING (user_id, attraction_id)
        UNION ALL SELECT * FROM cold_collaborative)
      QUALIFY ranking <= 2 * n),
    likeness AS (
      SELECT job, user_id, n, other_attraction_id AS attraction_id,
             sum(similarity * rating / 5) AS score
      FROM jobs JOIN history USING (user_id) JOIN item_cosines USING (attraction_id)
      GROUP BY 1, 2, 3, 4),
    content AS (
      SELECT *, {_RANKING} AS ranking FROM (
        SELECT * FROM likeness ANTI JOIN history USING (user_id, attraction_id)
        UNION ALL SELECT * FROM cold_content)
      QUALIFY ranking <= 2 * n),
    scaled AS (
      SELECT *, coalesce(score / nullif(max(score) OVER (PARTITION BY job, side), 0), 0) AS share
      FROM (SELECT *, 1 AS side FROM collaborative UNION ALL SELECT *, 2 FROM content)),
    hybrid AS (
      SELECT *, {_RANKING} AS ranking FROM (
        SELECT job, user_id, n, attraction_id,
               coalesce(max(share) FILTER (side = 1), 0) AS collab_score,
               coalesce(max(share) FILTER (side = 2), 0) AS content_score,
               0.6 * collab_score + 0.4 * content_score AS score
        FROM scaled GROUP BY 1, 2, 3, 4)
      QUALIFY ranking <= n),
    lists AS (
      SELECT * FROM (
        SELECT 'collaborative' AS recommender, * FROM collaborative
        UNION ALL BY NAME SELECT 'content' AS recommender, * FROM content
        UNION ALL BY NAME SELECT 'hybrid' AS recommender, * FROM hybrid)
      WHERE ranking <= n)
    """


_RECOMMENDATION_COLUMNS = "user_id, ranking, attraction_id, score"
_ATTRACTION_DETAIL_COLUMNS = "attraction_name, attraction_type, attraction_avg_rating"

_ALL_USER_JOBS = """
SELECT user_id AS job, user_id, 10 AS n
FROM (SELECT user_id FROM users UNION SELECT user_id FROM seen) WHERE user_id IS NOT NULL
"""

ACTIVE_INTERACTIONS = f"{_build_recommender_ctes()} SELECT * FROM active"

USER_ITEM_RATINGS = f"{_build_recommender_ctes()} SELECT * FROM matrix"

NEAREST_USERS = f"{_build_recommender_ctes(_ALL_USER_JOBS)} SELECT * FROM neighbours"

ITEM_PROFILES = f"{_build_recommender_ctes()} SELECT * FROM profiles"

SIMILAR_ATTRACTIONS = f"""
{_build_recommender_ctes()}
SELECT attraction_id,
       row_number() OVER (PARTITION BY attraction_id
                          ORDER BY round(similarity, 9) DESC, other_attraction_id)::INT AS ranking,
       other_attraction_id, similarity
FROM item_cosines WHERE attraction_id <> other_attraction_id QUALIFY ranking <= 10
"""

COLD_START_RECOMMENDATIONS = f"""
{_build_recommender_ctes()}
SELECT user_id, 'collaborative' AS recommender, {_RANKING} AS ranking, attraction_id, score
FROM cold_collaborative QUALIFY ranking <= n
UNION ALL
SELECT user_id, 'content', {_RANKING} AS ranking, attraction_id, score
FROM cold_content QUALIFY ranking <= n
"""

COLLABORATIVE_RECOMMENDATIONS = f"{_build_recommender_ctes()} SELECT {_RECOMMENDATION_COLUMNS} FROM collaborative WHERE ranking <= n"

CONTENT_RECOMMENDATIONS = f"{_build_recommender_ctes()} SELECT {_RECOMMENDATION_COLUMNS} FROM content WHERE ranking <= n"

HYBRID_RECOMMENDATIONS = f"""
{_build_recommender_ctes()}
SELECT {_RECOMMENDATION_COLUMNS}, collab_score, content_score, {_ATTRACTION_DETAIL_COLUMNS}
FROM hybrid JOIN profiles USING (attraction_id)
"""

RECOMMENDATION_REASONS = f"""
{_build_recommender_ctes()},
supporters AS (
  SELECT h.user_id, h.ranking, count(*) AS n_supporters, avg(avg_rating) AS supporter_avg_rating
  FROM hybrid h JOIN neighbours n ON n.user_id = h.user_id
  JOIN matrix m ON m.user_id = n.neighbour_id AND m.attraction_id = h.attraction_id GROUP BY 1, 2),
contributions AS (
  SELECT h.user_id, h.ranking, v.attraction_id AS because_attraction_id,
         v.attraction_name AS because_attraction_name, sum(similarity * rating / 5) AS because_score
  FROM hybrid h JOIN history v ON v.user_id = h.user_id AND v.attraction_id <> h.attraction_id
  JOIN item_cosines c
    ON c.attraction_id = v.attraction_id AND c.other_attraction_id = h.attraction_id
  GROUP BY 1, 2, 3, 4),
strongest AS (
  SELECT * FROM contributions
  QUALIFY max(because_score) OVER (PARTITION BY user_id, ranking) > 0
     AND row_number() OVER (PARTITION BY user_id, ranking
                            ORDER BY round(because_score, 9) DESC, because_attraction_id) = 1)
SELECT user_id, ranking, attraction_id, coalesce(n_supporters, 0)::INT AS supporter_count,
       supporter_avg_rating, because_attraction_id, because_attraction_name, because_score
FROM hybrid LEFT JOIN supporters USING (user_id, ranking)
LEFT JOIN strongest USING (user_id, ranking)
"""

ALL_USER_HYBRID_RECOMMENDATIONS = f"{_build_recommender_ctes(_ALL_USER_JOBS)} SELECT {_RECOMMENDATION_COLUMNS} FROM hybrid"

ALL_VISITOR_CONTENT_RECOMMENDATIONS = f"""
{_build_recommender_ctes(_ALL_USER_JOBS)} SELECT {_RECOMMENDATION_COLUMNS} FROM content SEMI JOIN history USING (user_id) WHERE ranking <= n
"""

_MOST_ACTIVE_USER_JOB = """
SELECT user_id AS job, user_id, 5 AS n FROM seen WHERE user_id IS NOT NULL
GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
"""

RECOMMENDER_TRIAL = f"""
{_build_recommender_ctes(_MOST_ACTIVE_USER_JOB)}
SELECT recommender, ranking, user_id, attraction_id, {_ATTRACTION_DETAIL_COLUMNS}, score
FROM lists JOIN profiles USING (attraction_id)
"""

_REQUESTS = """
SELECT DISTINCT request_id AS job, user_id, least(greatest(coalesce(top_n, 10), 5), 20) AS n,
       if(recommender IN ('collaborative', 'content'), recommender, 'hybrid') AS recommender
FROM recommendation_requests
"""

_RESPONSES = f"""
{_build_recommender_ctes(f"SELECT job, user_id, n FROM ({_REQUESTS})", cold_pool="history")}
SELECT job AS request_id, ranking, user_id, recommender, attraction_id, {_ATTRACTION_DETAIL_COLUMNS}, score
FROM lists SEMI JOIN ({_REQUESTS}) r USING (job, recommender) JOIN profiles USING (attraction_id)
"""

REQUEST_RESPONSES = (
    f"SELECT * EXCLUDE ({_ATTRACTION_DETAIL_COLUMNS}) FROM ({_RESPONSES})"
)

FORMATTED_RESPONSES = f"""
SELECT request_id, ranking, user_id, recommender, attraction_id, attraction_name,
       if(length(attraction_name) > 25, left(attraction_name, 25) || '…', attraction_name)
         AS short_name,
       attraction_type, round_even(attraction_avg_rating * 100, 0) / 100 AS attraction_avg_rating,
       round_even(score * 10000, 0) / 10000 AS score
FROM ({_RESPONSES})
"""

_TARGETS = f"""
SELECT user_id, attraction_id FROM ({SPLIT_VISITS})
WHERE side = 'test' AND user_id IS NOT NULL AND attraction_id IS NOT NULL
EXCEPT SELECT user_id, attraction_id FROM ({SPLIT_VISITS}) WHERE side = 'train'
"""

_TRAINING_VISITS = f"""
SELECT * FROM ({CLEAN_VISITS}) JOIN ({HOLDOUT_SPLIT}) USING (transaction_id) WHERE side = 'train'
"""

RECOMMENDER_EVALUATION = f"""
{_build_recommender_ctes(f"SELECT DISTINCT user_id AS job, user_id, 10 AS n FROM ({_TARGETS})", _TRAINING_VISITS)},
targets AS ({_TARGETS}),
methods AS (SELECT unnest(['collaborative', 'content', 'hybrid']) AS recommender),
results AS (
  SELECT recommender, user_id, count(*) AS wanted, count(ranking) AS hits
  FROM (SELECT * FROM methods, targets)
  LEFT JOIN lists USING (recommender, user_id, attraction_id) GROUP BY 1, 2)
SELECT recommender, count(user_id) AS user_count, avg((hits > 0)::INT) AS hit_rate,
       avg(hits / 10) AS precision_at_10, avg(hits / wanted) AS recall_at_10,
       (SELECT count(DISTINCT attraction_id) FROM lists WHERE recommender = m.recommender)
         AS attractions_recommended
FROM methods m LEFT JOIN results USING (recommender) GROUP BY recommender
"""
