"""DuckDB SQL for the split, feature and baseline queries, over views named after the raw tables."""

from waymark.plans.preparation_sql import (
    IS_PEAK_SEASON,
    LABEL_VOCABULARIES,
    MASTER,
    SEASON,
    VALID_VISITS,
)

HOLDOUT_SPLIT = f"""
SELECT DISTINCT transaction_id,
       if(left(md5('42:' || transaction_id), 8) < '33333333', 'test', 'train') AS side
FROM ({VALID_VISITS})
"""

SPLIT_VISITS = (
    f"SELECT * FROM ({VALID_VISITS}) JOIN ({HOLDOUT_SPLIT}) USING (transaction_id)"
)

STRATIFIED_SPLIT = f"""
SELECT transaction_id, visit_mode_name,
       if(row_number() OVER (per_mode ORDER BY md5('42:' || transaction_id), transaction_id)
          <= round(count(*) OVER per_mode / 5), 'test', 'train') AS side
FROM (SELECT DISTINCT transaction_id, visit_mode_name FROM ({VALID_VISITS}))
WINDOW per_mode AS (PARTITION BY visit_mode_name)
"""

_ENTITY_STATS_COLUMNS = """
coalesce(attraction_avg_rating, 0), coalesce(attraction_visit_count, 0),
coalesce(user_avg_rating, 0), coalesce(user_visit_count, 0)
"""

FEATURE_MATRIX = f"""
SELECT transaction_id,
       [visit_year, visit_month, is_peak_season, visit_mode_name_encoded, user_continent_encoded,
        user_region_encoded, attraction_type_encoded, {_ENTITY_STATS_COLUMNS}, season_encoded
       ]::DOUBLE[] AS rating_features,
       rating,
       [rating, visit_year, visit_month, is_peak_season, season_encoded, user_continent_encoded,
        user_region_encoded, attraction_type_encoded, {_ENTITY_STATS_COLUMNS}]::DOUBLE[] AS mode_features,
       visit_mode_name_encoded
FROM ({MASTER})
"""

_LABEL_ENCODING_TEMPLATE = """
coalesce((SELECT code FROM codes WHERE column_name = '{0}' AND label = r.{0}), 0) AS {0}_encoded
"""

REQUEST_FEATURES = f"""
WITH codes AS MATERIALIZED ({LABEL_VOCABULARIES})
SELECT request_id, coalesce(rating, 3) AS rating, coalesce(visit_year, 0) AS visit_year,
       coalesce(visit_month, 0) AS visit_month, {IS_PEAK_SEASON} AS is_peak_season,
       {_LABEL_ENCODING_TEMPLATE.format("season")}, {_LABEL_ENCODING_TEMPLATE.format("user_continent")}, {_LABEL_ENCODING_TEMPLATE.format("user_region")},
       {_LABEL_ENCODING_TEMPLATE.format("attraction_type")},
       if(isfinite(attraction_avg_rating), attraction_avg_rating, 0) AS attraction_avg_rating,
       coalesce(attraction_visit_count, 0) AS attraction_visit_count,
       if(isfinite(user_avg_rating), user_avg_rating, 0) AS user_avg_rating,
       coalesce(user_visit_count, 0) AS user_visit_count, {_LABEL_ENCODING_TEMPLATE.format("visit_mode_name")}
FROM (SELECT DISTINCT *, {SEASON} AS season FROM trip_requests) r
"""

TRAIN_ONLY_ENTITY_STATS = f"""
WITH split AS MATERIALIZED ({SPLIT_VISITS}), train AS (SELECT * FROM split WHERE side = 'train')
SELECT transaction_id, side, rating,
       a.mean AS attraction_avg_rating, coalesce(a.n, 0) AS attraction_visit_count,
       u.mean AS user_avg_rating, coalesce(u.n, 0) AS user_visit_count
FROM split
LEFT JOIN (SELECT attraction_id, avg(rating) AS mean, count(*) AS n FROM train GROUP BY 1) a
  USING (attraction_id)
LEFT JOIN (SELECT user_id, avg(rating) AS mean, count(*) AS n FROM train GROUP BY 1) u
  USING (user_id)
"""

_BASELINE_INPUTS = f"""
SELECT transaction_id, rating, overall, coalesce(attraction_avg_rating, overall) AS by_attraction,
       coalesce(user_avg_rating, overall) AS by_user
FROM (SELECT *, avg(rating) FILTER (side = 'train') OVER () AS overall
      FROM ({TRAIN_ONLY_ENTITY_STATS}))
WHERE side = 'test' AND overall IS NOT NULL
"""

PREDICTION_RESIDUALS = f"""
SELECT transaction_id, rating, by_attraction AS predicted_rating,
       rating - by_attraction AS residual, round_even(by_attraction, 0)::INT AS stars,
       CASE WHEN by_attraction >= 4.5 THEN 'Excellent' WHEN by_attraction >= 3.5 THEN 'Good'
            WHEN by_attraction >= 2.5 THEN 'Average' ELSE 'Poor' END AS verdict
FROM ({_BASELINE_INPUTS})
"""

RESIDUAL_HISTOGRAM = f"""
WITH spans AS MATERIALIZED (
  SELECT residual, lowest - if(lowest = highest, 0.5, 0) AS lo,
         highest + if(lowest = highest, 0.5, 0) AS hi
  FROM (SELECT residual, min(residual) OVER () AS lowest, max(residual) OVER () AS highest
        FROM ({PREDICTION_RESIDUALS}))),
bins AS (SELECT unnest(range(1, 41))::INT AS bin, lo, hi FROM (SELECT DISTINCT lo, hi FROM spans)),
counts AS (
  SELECT least(floor(round(40 * (residual - lo) / (hi - lo), 9)) + 1, 40)::INT AS bin, count(*) AS n
  FROM spans GROUP BY 1)
SELECT bin, lo + (bin - 1) * (hi - lo) / 40 AS bin_low, lo + bin * (hi - lo) / 40 AS bin_high,
       coalesce(n, 0) AS visit_count
FROM bins LEFT JOIN counts USING (bin)
"""

RATING_BASELINE_COMPARISON = f"""
WITH guesses AS (
  SELECT rating, unnest(['attraction_mean', 'user_mean', 'additive']) AS model_name,
         unnest([1, 2, 3]) AS place,
         unnest([by_attraction, by_user, by_attraction + by_user - overall]) AS guess
  FROM ({_BASELINE_INPUTS})),
scores AS (
  SELECT model_name, place, count(*) AS test_rows,
         1 - sum(miss * miss) / nullif(var_pop(rating) * count(*), 0) AS r2,
         avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
  FROM (SELECT *, rating - least(greatest(guess, 1), 5) AS miss FROM guesses) GROUP BY 1, 2)
SELECT * EXCLUDE (place),
       row_number() OVER (ORDER BY round(r2, 9) DESC NULLS LAST, place) = 1 AS is_best
FROM scores
"""

CONFUSION_MATRIX = f"""
WITH split AS MATERIALIZED (
  SELECT * FROM ({VALID_VISITS}) JOIN ({STRATIFIED_SPLIT}) USING (transaction_id, visit_mode_name)),
train AS (SELECT * FROM split WHERE side = 'train'),
habits AS (
  SELECT user_id, visit_mode_name AS usual FROM train GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, visit_mode_name) = 1),
commonest AS (SELECT visit_mode_name FROM train GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
outcomes AS (
  SELECT transaction_id, visit_mode_name AS actual_mode,
         coalesce(usual, (SELECT * FROM commonest)) AS predicted_mode
  FROM split LEFT JOIN habits USING (user_id) WHERE side = 'test'),
classes AS (SELECT actual_mode FROM outcomes UNION SELECT predicted_mode FROM outcomes)
SELECT actual_mode, predicted_mode, count(transaction_id) AS visit_count
FROM (SELECT * FROM classes a(actual_mode), classes p(predicted_mode))
LEFT JOIN outcomes USING (actual_mode, predicted_mode) GROUP BY 1, 2
"""

CLASSIFICATION_REPORT = f"""
WITH cells AS MATERIALIZED ({CONFUSION_MATRIX}),
margins AS (
  SELECT actual_mode AS label, visit_count AS hits,
         sum(visit_count) OVER (PARTITION BY actual_mode) AS n,
         sum(visit_count) OVER (PARTITION BY predicted_mode) AS called
  FROM cells QUALIFY actual_mode = predicted_mode),
classes AS (
  SELECT label, hits, n, coalesce(hits / nullif(called, 0), 0) AS p,
         coalesce(hits / nullif(n, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
  FROM margins)
SELECT 'class' AS row_kind, label, p AS mode_precision, r AS mode_recall, f AS mode_f1,
       n::BIGINT AS support
FROM classes
UNION ALL
SELECT unnest(['macro', 'weighted', 'accuracy']), 'all',
       unnest([avg(p), sum(p * n) / sum(n), sum(hits) / sum(n)]),
       unnest([avg(r), sum(r * n) / sum(n), sum(hits) / sum(n)]),
       unnest([avg(f), sum(f * n) / sum(n), sum(hits) / sum(n)]), sum(n)::BIGINT
FROM classes HAVING count(*) > 0
"""

REQUEST_VALIDATION_RESULTS = f"""
WITH master AS MATERIALIZED ({MASTER})
SELECT DISTINCT request_kind, request_id, failed_fields = '' AS is_valid, failed_fields FROM (
  SELECT 'trip' AS request_kind, request_id, concat_ws(',',
    if(attraction_avg_rating BETWEEN 1 AND 5, NULL, 'attraction_avg_rating'),
    if(attraction_type IN (SELECT attraction_type FROM master), NULL, 'attraction_type'),
    if(attraction_visit_count >= 1, NULL, 'attraction_visit_count'),
    if(user_avg_rating BETWEEN 1 AND 5, NULL, 'user_avg_rating'),
    if(user_continent IN (SELECT user_continent FROM master), NULL, 'user_continent'),
    if(is_home, NULL, 'user_region'),
    if(user_visit_count >= 1, NULL, 'user_visit_count'),
    if(visit_mode_name IN (SELECT visit_mode_name FROM master), NULL, 'visit_mode_name'),
    if(visit_month BETWEEN 1 AND 12, NULL, 'visit_month'),
    if(visit_year BETWEEN 2015 AND 2025, NULL, 'visit_year')) AS failed_fields
  FROM trip_requests
  LEFT JOIN (SELECT DISTINCT user_continent, user_region, true AS is_home FROM master)
    USING (user_continent, user_region)
  UNION ALL
  SELECT 'recommendation', request_id, concat_ws(',',
    if(recommender IN ('hybrid', 'collaborative', 'content'), NULL, 'recommender'),
    if(top_n BETWEEN 5 AND 20, NULL, 'top_n'),
    if(user_id BETWEEN lowest AND highest, NULL, 'user_id'))
  FROM recommendation_requests, (SELECT min(user_id) lowest, max(user_id) highest FROM master))
"""
