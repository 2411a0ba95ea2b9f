"""Expected final aggregates of the streaming queries, in DuckDB SQL over raw table views."""

from waymark.plans.preparation_sql import ATTRACTION_STATS, CLEAN_VISITS, USER_STATS

ENTITY_STATS = f"""
SELECT 'user' AS entity, user_id AS entity_id, user_visit_count AS visit_count,
       user_avg_rating AS avg_rating
FROM ({USER_STATS})
UNION ALL
SELECT 'attraction', attraction_id, attraction_visit_count, attraction_avg_rating
FROM ({ATTRACTION_STATS})
"""

MONTHLY_TOTALS = f"""
SELECT visit_year, visit_month, user_continent, visit_mode_name, count(*) AS visit_count,
       avg(rating) AS avg_rating
FROM ({CLEAN_VISITS}) GROUP BY 1, 2, 3, 4
"""
