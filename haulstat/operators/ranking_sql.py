"""Reference SQL for the ranking queries, over tables registered under their names.

Plain ANSI-style SQL that a second engine (DuckDB in the tests) runs to check the
DataFrame operators.  NaN ratings are read as NULL before averaging.
"""

REVIEW_ROLLUP_SQL = """
SELECT google_id,
       max(reviews) AS number_of_reviews,
       avg(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS rating
FROM customer_reviews
GROUP BY google_id
"""

JOIN_REVIEW_ROLLUP_SQL = f"""
SELECT p.google_id, p.name, p.type, p.category, p.us_state, p.city, r.rating, r.number_of_reviews
FROM company_profiles p JOIN ({REVIEW_ROLLUP_SQL}) r ON p.google_id = r.google_id
"""

GLOBAL_PRIORS_SQL = f"""
SELECT avg(rating) AS prior_rating, avg(number_of_reviews) AS prior_count
FROM ({JOIN_REVIEW_ROLLUP_SQL}) j
"""

COMPANY_RANKING_SQL = f"""
WITH j AS ({JOIN_REVIEW_ROLLUP_SQL}),
     pr AS (SELECT avg(rating) AS m, avg(number_of_reviews) AS c FROM j)
SELECT j.google_id, j.name, j.type, j.category, j.us_state, j.city, j.rating, j.number_of_reviews,
       CASE WHEN pr.c + j.number_of_reviews <> 0
            THEN (pr.c * pr.m + j.number_of_reviews * j.rating) / (pr.c + j.number_of_reviews) END
         AS bayesian_average
FROM j CROSS JOIN pr
"""

BAYESIAN_AVERAGE_SQL = f"""
WITH r AS (SELECT * FROM ({REVIEW_ROLLUP_SQL}) x WHERE google_id IS NOT NULL),
     pr AS (SELECT avg(rating) AS m, avg(number_of_reviews) AS c FROM r)
SELECT r.google_id, r.rating, r.number_of_reviews,
       CASE WHEN pr.c + r.number_of_reviews <> 0
            THEN (pr.c * pr.m + r.number_of_reviews * r.rating) / (pr.c + r.number_of_reviews) END
         AS bayesian_average
FROM r CROSS JOIN pr
"""

RANK_BY_LOCALITY_SQL = f"""
SELECT *, CASE WHEN bayesian_average IS NOT NULL THEN
            CAST(rank() OVER (PARTITION BY us_state, city ORDER BY bayesian_average DESC NULLS LAST) AS INTEGER)
          END AS rank
FROM ({COMPANY_RANKING_SQL}) c
"""

SORT_BY_SCORE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY bayesian_average DESC NULLS LAST, google_id ASC NULLS LAST,
        name ASC NULLS LAST, type ASC NULLS LAST, category ASC NULLS LAST, us_state ASC NULLS LAST,
        city ASC NULLS LAST) AS position
FROM ({COMPANY_RANKING_SQL}) c
"""

PROJECT_RENAME_SQL = """
SELECT google_id, review_id, reviews AS number_of_reviews, rating, rating AS company_rating
FROM customer_reviews
"""

# The analyst's default locality: that of the most-reviewed company's first scraped profile row.
_BUSIEST_LOCALITY_SQL = """
SELECT us_state, city FROM company_profiles
WHERE google_id = (SELECT google_id FROM customer_reviews WHERE google_id IS NOT NULL
                   GROUP BY google_id ORDER BY count(*) DESC, google_id LIMIT 1)
ORDER BY scraped_at, us_state NULLS LAST, city NULLS LAST LIMIT 1
"""

FILTER_LOCALITY_SQL = f"""
SELECT c.* FROM ({COMPANY_RANKING_SQL}) c, ({_BUSIEST_LOCALITY_SQL}) s
WHERE c.us_state = s.us_state AND (s.city IS NULL OR c.city = s.city)
"""

LOCALITY_TOP_COMPANIES_SQL = f"""
SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY bayesian_average DESC) AS INTEGER) AS rank,
         google_id, name, city, rating, number_of_reviews, bayesian_average
  FROM ({FILTER_LOCALITY_SQL}) f WHERE bayesian_average IS NOT NULL) t
WHERE rank <= 10
"""

COMPANY_RATING_DRIFT_SQL = """
SELECT google_id, CAST(date_trunc('month', CAST(scraped_at AS DATE)) AS DATE) AS month,
       avg(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS rating,
       max(reviews) AS number_of_reviews, count(*) AS review_rows
FROM customer_reviews WHERE google_id IS NOT NULL GROUP BY 1, 2
"""

RANKING_HISTORY_SQL = """
WITH reviews AS (
       SELECT google_id, reviews, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
              CAST(date_trunc('month', CAST(scraped_at AS DATE)) AS DATE) AS month
       FROM customer_reviews),
     months AS (
       SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM reviews),
     standings AS (
       SELECT m.month, r.google_id, avg(r.rating) AS rating, max(r.reviews) AS number_of_reviews
       FROM months m JOIN reviews r ON r.month <= m.month
       WHERE r.google_id IN (SELECT google_id FROM company_profiles) GROUP BY 1, 2),
     priors AS (SELECT month, avg(rating) AS m, avg(number_of_reviews) AS c FROM standings GROUP BY month),
     scored AS (
       SELECT s.*, CASE WHEN p.c + s.number_of_reviews <> 0
                        THEN (p.c * p.m + s.number_of_reviews * s.rating) / (p.c + s.number_of_reviews) END AS bayesian_average
       FROM standings s JOIN priors p USING (month)),
     ranked AS (
       SELECT *, CASE WHEN bayesian_average IS NOT NULL THEN
                   CAST(rank() OVER (PARTITION BY month ORDER BY round(bayesian_average, 6) DESC NULLS LAST) AS INTEGER) END AS rank
       FROM scored)
SELECT *, lag(rank) OVER (PARTITION BY google_id ORDER BY month) - rank AS rank_change FROM ranked
"""
