"""The descriptive reports in DuckDB SQL, over views named after the raw tables."""

from itertools import combinations

from waymark.plans.preparation_sql import (
    CLEAN_VISITS,
    LABEL_VOCABULARIES,
    MASTER,
    VALID_VISITS,
)

RATING_DISTRIBUTION = f"""
SELECT rating, count(*) AS visit_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM ({VALID_VISITS}) GROUP BY rating
"""

VISIT_MODE_DISTRIBUTION = f"""
SELECT visit_mode_name, count(*) AS visit_count,
       100 * count(*) / sum(count(*)) OVER () AS share_pct,
       row_number() OVER (ORDER BY count(*) DESC, visit_mode_name)::INT AS ranking
FROM ({VALID_VISITS}) GROUP BY visit_mode_name
"""

RATING_BOX_STATS = f"""
WITH valid AS ({VALID_VISITS}),
boxes AS (
  SELECT visit_mode_name, count(*) AS visit_count, quantile_cont(rating, 0.25) AS q1,
         quantile_cont(rating, 0.5) AS q2, quantile_cont(rating, 0.75) AS q3
  FROM valid GROUP BY visit_mode_name),
whiskers AS (
  SELECT visit_mode_name, visit_count, q1, q2, q3,
         least(q1, min(rating) FILTER (rating >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
         greatest(q3, max(rating) FILTER (rating <= q3 + 1.5 * (q3 - q1))) AS whisker_high
  FROM boxes JOIN valid USING (visit_mode_name) GROUP BY 1, 2, 3, 4, 5)
SELECT w.*, count(*) FILTER (rating < whisker_low OR rating > whisker_high) AS outlier_count
FROM whiskers w JOIN valid USING (visit_mode_name) GROUP BY ALL
"""

VISITS_BY_CONTINENT = f"""
SELECT user_continent, count(*) AS visit_count,
       row_number() OVER (ORDER BY count(*) DESC, user_continent)::INT AS ranking
FROM ({CLEAN_VISITS}) GROUP BY user_continent
"""

MONTHLY_VISITS = f"""
SELECT month::INT AS visit_month, strftime(make_date(2000, month, 1), '%b') AS month_name,
       count(rating) AS visit_count
FROM range(1, 13) months(month) LEFT JOIN ({VALID_VISITS}) v ON v.visit_month = month
GROUP BY month
"""

SEASON_RATINGS = f"""
SELECT season, season_order, avg(rating) AS avg_rating
FROM (VALUES ('Spring', 1), ('Summer', 2), ('Autumn', 3), ('Winter', 4)) s(season, season_order)
LEFT JOIN ({CLEAN_VISITS}) USING (season) GROUP BY season, season_order
"""

_CORRELATION_COLUMNS = (
    "rating visit_year visit_month is_peak_season attraction_avg_rating attraction_visit_count"
    " user_avg_rating user_visit_count"
)

CORRELATION_MATRIX = f"WITH master AS MATERIALIZED ({MASTER}) " + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, nullif(corr({a}, {b}), 'NaN') AS correlation
    FROM master
    """ for b, a in combinations(_CORRELATION_COLUMNS.split(), 2)
)

MODAL_CATEGORIES = f"""
SELECT column_name, label, count(*) AS visit_count
FROM (SELECT unnest(['visit_mode_name', 'attraction_type', 'user_continent']) AS column_name,
             unnest([visit_mode_name, attraction_type, user_continent]) AS label
      FROM ({CLEAN_VISITS}))
GROUP BY column_name, label
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label) = 1
"""

KPI_SUMMARY = f"""
WITH modal AS ({MODAL_CATEGORIES})
SELECT count(*) AS visit_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT attraction_id) AS attraction_count, avg(rating) AS avg_rating,
       (SELECT label FROM modal WHERE column_name = 'visit_mode_name') AS top_visit_mode,
       (SELECT label FROM modal WHERE column_name = 'attraction_type') AS top_attraction_type,
       (SELECT label FROM modal WHERE column_name = 'user_continent') AS top_continent
FROM ({VALID_VISITS})
"""

TOP_COUNTRIES = f"""
SELECT user_country, count(*) AS visit_count,
       row_number() OVER (ORDER BY count(*) DESC, user_country)::INT AS ranking
FROM ({CLEAN_VISITS}) GROUP BY user_country QUALIFY ranking <= 15
"""

TOP_TYPES_BY_VISITS = f"""
SELECT attraction_type, count(*) AS visit_count,
       row_number() OVER (ORDER BY count(*) DESC, attraction_type)::INT AS ranking
FROM ({CLEAN_VISITS}) GROUP BY attraction_type QUALIFY ranking <= 12
"""

TOP_TYPES_BY_RATING = f"""
SELECT attraction_type, avg(rating) AS avg_rating,
       row_number() OVER (ORDER BY round(avg(rating), 9) DESC, attraction_type)::INT AS ranking
FROM ({CLEAN_VISITS}) GROUP BY attraction_type QUALIFY ranking <= 12
"""

TOP_ATTRACTIONS = f"""
SELECT attraction_name, avg(rating) AS avg_rating, count(*) AS visit_count,
       row_number() OVER (ORDER BY round(avg(rating), 9) DESC, attraction_name)::INT AS ranking
FROM ({CLEAN_VISITS}) GROUP BY attraction_name HAVING count(*) >= 50 QUALIFY ranking <= 15
"""

CATEGORY_DOMAINS = f"""
SELECT column_name, label, code + 1 AS slot FROM ({LABEL_VOCABULARIES})
WHERE column_name IN ('user_continent', 'attraction_type', 'visit_mode_name')
"""

REGIONS_BY_CONTINENT = f"""
SELECT user_continent, user_region,
       row_number() OVER (PARTITION BY user_continent ORDER BY user_region)::INT AS slot
FROM ({CLEAN_VISITS}) GROUP BY user_continent, user_region
"""

USER_ACTIVITY_SUMMARY = f"""
SELECT min(user_id) AS min_user_id, max(user_id) AS max_user_id,
       first(user_id ORDER BY n DESC, user_id) AS top_user_id, max(n) AS top_user_visits
FROM (SELECT user_id, count(*) AS n FROM ({VALID_VISITS}) WHERE user_id IS NOT NULL GROUP BY 1)
"""

USER_HISTORY = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY min(transaction_id))::INT AS slot,
       attraction_name, attraction_type, rating,
       count(*) OVER (PARTITION BY user_id) AS history_size
FROM ({CLEAN_VISITS}) WHERE user_id IN (SELECT user_id FROM recommendation_requests)
GROUP BY user_id, attraction_name, attraction_type, rating QUALIFY slot <= 10
"""

_BOX_STATS_COLUMNS = "visit_count q1 q2 q3 whisker_low whisker_high outlier_count"

_UNPIVOTED_REPORTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, ({label})::VARCHAR AS label, unnest({metrics.split()}) AS metric,
           unnest([{", ".join(f"{metric}::DOUBLE" for metric in metrics.split())}]) AS amount
    FROM ({report_sql})
    """
    for name, report_sql, label, metrics in [
        ("rating_distribution", RATING_DISTRIBUTION, "rating", "visit_count share_pct"),
        (
            "visit_mode_distribution",
            VISIT_MODE_DISTRIBUTION,
            "visit_mode_name",
            "visit_count share_pct ranking",
        ),
        ("rating_box_stats", RATING_BOX_STATS, "visit_mode_name", _BOX_STATS_COLUMNS),
        (
            "visits_by_continent",
            VISITS_BY_CONTINENT,
            "user_continent",
            "visit_count ranking",
        ),
        ("top_countries", TOP_COUNTRIES, "user_country", "visit_count ranking"),
        (
            "top_types_by_visits",
            TOP_TYPES_BY_VISITS,
            "attraction_type",
            "visit_count ranking",
        ),
        (
            "top_types_by_rating",
            TOP_TYPES_BY_RATING,
            "attraction_type",
            "avg_rating ranking",
        ),
        ("monthly_visits", MONTHLY_VISITS, "visit_month", "visit_count"),
        ("season_ratings", SEASON_RATINGS, "season", "season_order avg_rating"),
        (
            "correlation_matrix",
            CORRELATION_MATRIX,
            "feature_a || '|' || feature_b",
            "correlation",
        ),
        (
            "top_attractions",
            TOP_ATTRACTIONS,
            "attraction_name",
            "avg_rating visit_count ranking",
        ),
        (
            "kpi_summary",
            KPI_SUMMARY,
            "'all'",
            "visit_count user_count attraction_count avg_rating",
        ),
    ]
)

EXPLORATION_REPORT = f"""
{_UNPIVOTED_REPORTS}
UNION ALL
SELECT 'kpi_summary', label,
       CASE column_name WHEN 'visit_mode_name' THEN 'top_visit_mode'
                        WHEN 'attraction_type' THEN 'top_attraction_type' ELSE 'top_continent' END,
       visit_count
FROM ({MODAL_CATEGORIES})
"""

DASHBOARD_SNAPSHOT = f"""
WITH panels AS (
  SELECT 'kpi' AS panel, unnest([1, 2, 3]) AS slot,
         unnest(['visits', 'users', 'attractions']) AS label,
         unnest([visit_count, user_count, attraction_count]) AS total,
         unnest([avg_rating, NULL, NULL]) AS mean
  FROM ({KPI_SUMMARY})
  UNION ALL
  SELECT 'rating', row_number() OVER (ORDER BY rating), rating::VARCHAR, visit_count, NULL
  FROM ({RATING_DISTRIBUTION})
  UNION ALL SELECT 'month', visit_month, month_name, visit_count, NULL FROM ({MONTHLY_VISITS})
  UNION ALL
  SELECT 'visit_mode', ranking, visit_mode_name, visit_count, NULL FROM ({VISIT_MODE_DISTRIBUTION})
  UNION ALL
  SELECT 'continent', ranking, user_continent, visit_count, NULL FROM ({VISITS_BY_CONTINENT})
  UNION ALL
  SELECT 'attraction_type', ranking, attraction_type, visit_count, NULL
  FROM ({TOP_TYPES_BY_VISITS}) WHERE ranking <= 10
  UNION ALL
  SELECT 'top_attraction', row_number() OVER (ORDER BY avg(rating) DESC, attraction_name) AS place,
         attraction_name, count(*), avg(rating)
  FROM ({CLEAN_VISITS}) GROUP BY attraction_name HAVING count(*) >= 50 QUALIFY place <= 10)
SELECT panel, slot::INT AS slot, label, total, round_even(mean * 100, 0) / 100 AS avg_rating
FROM panels
"""
