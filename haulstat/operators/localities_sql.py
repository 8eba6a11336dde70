"""Reference SQL (DuckDB) for the places of companies, over tables registered under their names."""

from haulstat.operators.ranking_sql import COMPANY_RANKING_SQL

LATEST_PROFILES_SQL = """
SELECT * FROM company_profiles QUALIFY row_number() OVER (PARTITION BY google_id ORDER BY scraped_at DESC) = 1
"""

SCORES_SQL = f"SELECT google_id, max(bayesian_average) AS score FROM ({COMPANY_RANKING_SQL}) GROUP BY google_id"

STANDARDIZED_LOCALITIES_SQL = rf"""
WITH tidy AS (
  SELECT google_id, nullif(trim(regexp_replace(state, '[\s\pZ]+', ' ', 'g')), '') AS state,
         nullif(trim(regexp_replace(us_state, '[\s\pZ]+', ' ', 'g')), '') AS us_state,
         nullif(trim(regexp_replace(city, '[\s\pZ]+', ' ', 'g')), '') AS city
  FROM ({LATEST_PROFILES_SQL})
),
states AS (
  SELECT lower(state) AS typed, us_state AS usual FROM tidy WHERE state IS NOT NULL AND us_state IS NOT NULL GROUP BY lower(state), us_state
  QUALIFY row_number() OVER (PARTITION BY lower(state) ORDER BY count(*) DESC, us_state) = 1
),
placed AS (
  SELECT google_id, coalesce(us_state, usual) AS clean_state, city FROM tidy LEFT JOIN states ON lower(state) = typed
),
cities AS (
  SELECT clean_state, lower(city) AS any_case, city AS clean_city FROM placed WHERE city IS NOT NULL GROUP BY clean_state, lower(city), city
  QUALIFY row_number() OVER (PARTITION BY clean_state, lower(city) ORDER BY count(*) DESC, city) = 1
)
SELECT google_id, p.clean_state, clean_city
FROM placed p LEFT JOIN cities c ON p.clean_state IS NOT DISTINCT FROM c.clean_state AND lower(p.city) = c.any_case
"""

LOCALITY_REPORT_SQL = f"""
WITH counted AS (
  SELECT google_id, count(*) AS reviews, count(*) FILTER (WHERE review_rating IN (1, 2)) AS low
  FROM (SELECT * FROM customer_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY scraped_at DESC) = 1)
  WHERE review_rating IS NOT NULL GROUP BY google_id
),
companies AS (
  SELECT * FROM ({STANDARDIZED_LOCALITIES_SQL}) LEFT JOIN ({SCORES_SQL}) USING (google_id) LEFT JOIN counted USING (google_id)
),
levels AS (
  SELECT 'country' AS level, NULL AS clean_state, NULL AS clean_city, google_id, score, reviews, low FROM companies
  UNION ALL SELECT 'state', clean_state, NULL, google_id, score, reviews, low FROM companies WHERE clean_state IS NOT NULL
  UNION ALL SELECT 'city', clean_state, clean_city, google_id, score, reviews, low FROM companies
            WHERE clean_state IS NOT NULL AND clean_city IS NOT NULL
)
SELECT level, clean_state, clean_city, count(*) AS companies, count(score) AS rated_companies, avg(score) AS mean_score,
       coalesce(sum(reviews), 0)::BIGINT AS reviews, sum(low) / sum(reviews) AS low_share
FROM levels GROUP BY level, clean_state, clean_city
"""

NEARBY_ALTERNATIVES_SQL = f"""
WITH placed AS (
  SELECT google_id, latitude, longitude, score FROM ({LATEST_PROFILES_SQL}) LEFT JOIN ({SCORES_SQL}) USING (google_id)
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS (
  SELECT a.google_id, b.google_id AS alternative_id, b.score AS bayesian_average,
         2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
  FROM placed a JOIN placed b ON a.google_id <> b.google_id AND b.score IS NOT NULL
)
SELECT google_id, alternative_id, CAST(rank() OVER (PARTITION BY google_id ORDER BY round(bayesian_average, 6) DESC) AS INTEGER) AS rank,
       distance_km, bayesian_average
FROM pairs WHERE distance_km <= 80 QUALIFY rank <= 5
"""
