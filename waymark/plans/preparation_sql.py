"""Data preparation queries in DuckDB SQL, over views named after the raw tables."""

VALID_VISITS = """
SELECT v.*, m.visit_mode_name
FROM visits v JOIN visit_modes m ON m.visit_mode_id = v.visit_mode_id
WHERE v.visit_mode_id <> 0 AND m.visit_mode_name IS NOT NULL AND rating BETWEEN 1 AND 5
  AND visit_year BETWEEN 2000 AND 2025 AND visit_month BETWEEN 1 AND 12
"""

_GEOGRAPHY_JOINS = """
LEFT JOIN cities ci ON ci.city_id = u.city_id AND ci.city_id <> 0
LEFT JOIN countries co ON co.country_id = ci.country_id AND co.country_id <> 0
LEFT JOIN regions r ON r.region_id = co.region_id AND r.region_id <> 0
LEFT JOIN continents c ON c.continent_id = r.continent_id AND c.continent_id <> 0
"""

SEASON = """
CASE WHEN visit_month IN (12, 1, 2) THEN 'Winter' WHEN visit_month IN (3, 4, 5) THEN 'Spring'
     WHEN visit_month IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END
"""

IS_PEAK_SEASON = "CASE WHEN visit_month IN (6, 7, 8, 12) THEN 1 ELSE 0 END"

JOINED_VISITS = f"""
SELECT v.*, u.continent_id, u.region_id, u.country_id, u.city_id, m.visit_mode_name,
       a.attraction_type_id, a.attraction_name, a.attraction_address, t.attraction_type,
       ci.city_name AS user_city, ci.country_id AS user_country_id,
       co.country_name AS user_country, co.region_id AS user_region_id,
       r.region_name AS user_region, r.continent_id AS user_continent_id,
       c.continent_name AS user_continent
FROM visits v
LEFT JOIN users u ON u.user_id = v.user_id
LEFT JOIN visit_modes m ON m.visit_mode_id = v.visit_mode_id AND m.visit_mode_id <> 0
LEFT JOIN attractions a ON a.attraction_id = v.attraction_id
LEFT JOIN attraction_types t ON t.attraction_type_id = a.attraction_type_id
{_GEOGRAPHY_JOINS}
"""

CLEAN_VISITS = f"""
SELECT * REPLACE (
         coalesce(continent_id, 0) AS continent_id, coalesce(region_id, 0) AS region_id,
         coalesce(country_id, 0) AS country_id, coalesce(city_id, 0) AS city_id,
         coalesce(attraction_type_id, 0) AS attraction_type_id,
         coalesce(user_country_id, 0) AS user_country_id,
         coalesce(user_region_id, 0) AS user_region_id,
         coalesce(user_continent_id, 0) AS user_continent_id,
         coalesce(attraction_name, 'Unknown') AS attraction_name,
         coalesce(attraction_address, 'Unknown') AS attraction_address,
         coalesce(attraction_type, 'Unknown') AS attraction_type,
         coalesce(user_city, 'Unknown') AS user_city,
         coalesce(user_country, 'Unknown') AS user_country,
         coalesce(user_region, 'Unknown') AS user_region,
         coalesce(user_continent, 'Unknown') AS user_continent),
       {SEASON} AS season, {IS_PEAK_SEASON} AS is_peak_season
FROM ({JOINED_VISITS})
WHERE visit_mode_name IS NOT NULL AND rating BETWEEN 1 AND 5
  AND visit_year BETWEEN 2000 AND 2025 AND visit_month BETWEEN 1 AND 12
"""

REJECTED_VISITS = """
SELECT * FROM (
  SELECT v.*,
         CASE WHEN rating IS NULL THEN 'missing_rating'
              WHEN m.visit_mode_name IS NULL THEN 'missing_mode'
              WHEN rating < 1 OR rating > 5 THEN 'bad_rating'
              WHEN visit_year IS NULL OR visit_year < 2000 OR visit_year > 2025 THEN 'bad_year'
              WHEN visit_month IS NULL OR visit_month < 1 OR visit_month > 12 THEN 'bad_month'
         END AS reason
  FROM visits v
  LEFT JOIN visit_modes m ON m.visit_mode_id = v.visit_mode_id AND m.visit_mode_id <> 0)
WHERE reason IS NOT NULL
"""

ATTRACTION_STATS = f"""
SELECT attraction_id, avg(rating) AS attraction_avg_rating, count(*) AS attraction_visit_count
FROM ({VALID_VISITS}) WHERE attraction_id IS NOT NULL GROUP BY attraction_id
"""

USER_STATS = f"""
SELECT user_id, avg(rating) AS user_avg_rating, count(*) AS user_visit_count
FROM ({VALID_VISITS}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

MASTER = f"""
SELECT c.*, attraction_avg_rating, attraction_visit_count, user_avg_rating, user_visit_count,
       (dense_rank() OVER (ORDER BY visit_mode_name) - 1)::INT AS visit_mode_name_encoded,
       (dense_rank() OVER (ORDER BY user_continent) - 1)::INT AS user_continent_encoded,
       (dense_rank() OVER (ORDER BY user_region) - 1)::INT AS user_region_encoded,
       (dense_rank() OVER (ORDER BY season) - 1)::INT AS season_encoded,
       (dense_rank() OVER (ORDER BY attraction_type) - 1)::INT AS attraction_type_encoded
FROM ({CLEAN_VISITS}) c
LEFT JOIN ({ATTRACTION_STATS}) a ON a.attraction_id = c.attraction_id
LEFT JOIN ({USER_STATS}) u ON u.user_id = c.user_id
"""

MASTER_PREVIEW = f"""
SELECT transaction_id, user_id, attraction_id, rating, visit_mode_name, user_continent,
       attraction_type, season, attraction_avg_rating, user_avg_rating
FROM ({MASTER}) ORDER BY transaction_id LIMIT 3
"""

LABEL_VOCABULARIES = f"""
SELECT column_name, label,
       (row_number() OVER (PARTITION BY column_name ORDER BY label) - 1)::INT AS code
FROM (
  SELECT DISTINCT
    unnest(['visit_mode_name', 'user_continent', 'user_region', 'season', 'attraction_type'])
      AS column_name,
    unnest([visit_mode_name, user_continent, user_region, season, attraction_type]) AS label
  FROM ({CLEAN_VISITS}))
"""

USER_GEOGRAPHY = f"""
SELECT u.user_id, coalesce(ci.city_name, 'Unknown') AS user_city,
       coalesce(ci.country_id, 0) AS user_country_id,
       coalesce(co.country_name, 'Unknown') AS user_country,
       coalesce(co.region_id, 0) AS user_region_id,
       coalesce(r.region_name, 'Unknown') AS user_region,
       coalesce(r.continent_id, 0) AS user_continent_id,
       coalesce(c.continent_name, 'Unknown') AS user_continent,
       coalesce(nullif(u.country_id, 0) <> nullif(ci.country_id, 0)
                OR nullif(u.region_id, 0) <> nullif(co.region_id, 0)
                OR nullif(u.continent_id, 0) <> nullif(r.continent_id, 0), false) AS has_conflict
FROM users u {_GEOGRAPHY_JOINS}
"""

UNMATCHED_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{source}.{key}' AS link, count(*) FILTER (id IS NULL) AS null_rows,
           count(*) FILTER (placeholder) AS placeholder_rows,
           count(id) FILTER (NOT placeholder AND listed) AS matched_rows,
           count(id) FILTER (NOT placeholder AND NOT listed) AS unmatched_rows,
           count(DISTINCT id) FILTER (NOT placeholder AND NOT listed) AS unmatched_ids
    FROM (SELECT {key} AS id, {has_placeholder} AND {key} = 0 AS placeholder,
                 {key} IN (SELECT {key} FROM {target}) AS listed
          FROM {source})
    """
    for source, key, target, has_placeholder in [
        ("visits", "user_id", "users", False),
        ("visits", "visit_mode_id", "visit_modes", True),
        ("visits", "attraction_id", "attractions", False),
        ("attractions", "attraction_type_id", "attraction_types", False),
        ("users", "city_id", "cities", True),
        ("cities", "country_id", "countries", True),
        ("countries", "region_id", "regions", True),
        ("regions", "continent_id", "continents", True),
    ]
)

TABLE_SHAPES = f"""
SELECT 'visits' AS table_name, count(*) AS row_count, 7 AS column_count FROM visits
UNION ALL SELECT 'users', count(*), 5 FROM users
UNION ALL SELECT 'attractions', count(*), 4 FROM attractions
UNION ALL SELECT 'attraction_types', count(*), 2 FROM attraction_types
UNION ALL SELECT 'visit_modes', count(*), 2 FROM visit_modes
UNION ALL SELECT 'cities', count(*), 3 FROM cities
UNION ALL SELECT 'countries', count(*), 3 FROM countries
UNION ALL SELECT 'regions', count(*), 3 FROM regions
UNION ALL SELECT 'continents', count(*), 2 FROM continents
UNION ALL SELECT 'joined', count(*), 23 FROM ({JOINED_VISITS})
UNION ALL SELECT 'cleaned', count(*), 23 FROM ({CLEAN_VISITS})
UNION ALL SELECT 'master', count(*), 34 FROM ({MASTER})
"""

NULL_PROFILE = f"""
WITH counts AS (
  SELECT 'before' AS stage, count(*) - count(COLUMNS(*)) FROM ({JOINED_VISITS})
  UNION ALL
  SELECT 'after', count(*) - count(COLUMNS(* EXCLUDE (season, is_peak_season)))
  FROM ({CLEAN_VISITS}))
SELECT *
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (stage)) INTO NAME column_name VALUE null_count)
WHERE null_count > 0
"""
