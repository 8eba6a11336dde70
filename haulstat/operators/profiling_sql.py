"""Reference SQL for the profiling, cleaning and history queries, over tables registered under their names."""

FILTER_NONEMPTY_TEXT_SQL = "SELECT * FROM customer_reviews WHERE review_text IS NOT NULL AND review_text <> ''"

FILTER_MISSING_SQL = "SELECT google_id, name, phone, scraped_at FROM company_profiles WHERE phone IS NOT NULL"

_BUSIEST = """(SELECT google_id FROM customer_reviews WHERE google_id IS NOT NULL
               GROUP BY google_id ORDER BY count(*) DESC, google_id LIMIT 1)"""

FILTER_BY_KEY_SQL = f"""
SELECT google_id, review_id, rating, reviews, review_text, scraped_at
FROM customer_reviews WHERE google_id = {_BUSIEST}
"""

FILL_MISSING_SQL = """
SELECT usdot_num, snapshot_date, coalesce(company_name, '') AS company_name,
       coalesce(registered_address, '') AS registered_address, coalesce(phone_number, '') AS phone_number,
       coalesce(entity_type, '') AS entity_type, coalesce(operating_status, '') AS operating_status,
       power_units, drivers, mcs150_mileage
FROM carrier_snapshots
"""

NORMALIZE_PHONES_SQL = r"""
SELECT google_id, phone,
       regexp_replace(regexp_replace(coalesce(phone, ''), '^\+1\s*', ''), '[^\p{Nd}]', '', 'g') AS treated_phone
FROM company_profiles
"""

PROFILE_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY google_id ORDER BY scraped_at DESC) AS rn FROM company_profiles) t
WHERE rn = 1
"""

REVIEW_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY scraped_at DESC) AS rn FROM customer_reviews) t
WHERE rn = 1
"""

GROUP_SIZES_SQL = """
SELECT 'country_state' AS grouping, country AS key1, state AS key2, count(*) AS rows
FROM company_profiles WHERE country IS NOT NULL AND state IS NOT NULL GROUP BY country, state
UNION ALL
SELECT 'country_us_state', country, us_state, count(*)
FROM company_profiles WHERE country IS NOT NULL AND us_state IS NOT NULL GROUP BY country, us_state
UNION ALL
SELECT 'us_state_city', us_state, city, count(*)
FROM company_profiles WHERE us_state IS NOT NULL AND city IS NOT NULL GROUP BY us_state, city
"""

VALUE_COUNTS_SQL = """
SELECT value, count, CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS position
FROM (SELECT type AS value, count(*) AS count FROM company_profiles WHERE type IS NOT NULL GROUP BY type) t
"""

DISTINCT_COUNT_SQL = """
SELECT 'google_id' AS column_name, count(DISTINCT google_id) AS distinct_values FROM customer_reviews
UNION ALL SELECT 'review_id', count(DISTINCT review_id) FROM customer_reviews
UNION ALL SELECT 'author_id', count(DISTINCT author_id) FROM customer_reviews
"""

JOIN_COVERAGE_SQL = """
WITH r AS (SELECT DISTINCT google_id FROM customer_reviews WHERE google_id IS NOT NULL),
     p AS (SELECT DISTINCT google_id FROM company_profiles WHERE google_id IS NOT NULL)
SELECT (SELECT count(*) FROM r) AS reviewed_keys,
       (SELECT count(*) FROM p) AS profiled_keys,
       (SELECT count(*) FROM r JOIN p USING (google_id)) AS matched_keys,
       (SELECT count(*) FROM r WHERE google_id NOT IN (SELECT google_id FROM p)) AS orphan_review_keys,
       (SELECT count(*) FROM p WHERE google_id NOT IN (SELECT google_id FROM r)) AS unreviewed_profile_keys,
       (SELECT count(*) FROM customer_reviews WHERE google_id IS NOT NULL
          AND google_id NOT IN (SELECT google_id FROM p)) AS orphan_review_rows,
       (SELECT count(*) FROM customer_reviews WHERE google_id IS NULL) AS null_key_rows
"""

CARRIER_SNAPSHOT_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT usdot_num, snapshot_date, company_name, registered_address, phone_number
           FROM carrier_snapshots),
     f AS (SELECT *, lag(snapshot_date) OVER w AS prev_date,
                  lag(company_name) OVER w AS pn, lag(registered_address) OVER w AS pa, lag(phone_number) OVER w AS pp
           FROM s WINDOW w AS (PARTITION BY usdot_num ORDER BY snapshot_date)),
     v AS (SELECT * FROM f WHERE prev_date IS NULL OR company_name IS DISTINCT FROM pn
              OR registered_address IS DISTINCT FROM pa OR phone_number IS DISTINCT FROM pp)
SELECT usdot_num, company_name, registered_address, phone_number, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY usdot_num ORDER BY snapshot_date) AS valid_to,
       lead(snapshot_date) OVER (PARTITION BY usdot_num ORDER BY snapshot_date) IS NULL AS is_current
FROM v
"""

CARRIER_OVERVIEW_SQL = """
WITH s AS (SELECT usdot_num, arg_max({'d': snapshot_date, 'st': operating_status}, snapshot_date) AS v
           FROM carrier_snapshots GROUP BY usdot_num),
     f AS (SELECT usdot_num, arg_max({'r': safety_rating, 'vi': vehicle_inspections, 'vo': vehicle_oos}, updated_at) AS v
           FROM carrier_safety GROUP BY usdot_num),
     c AS (SELECT usdot_num, count(*) AS n FROM carrier_complaints WHERE usdot_num IS NOT NULL GROUP BY usdot_num)
SELECT g.usdot_num, g.legal_name, g.phy_state, s.v.d AS latest_snapshot_date, s.v.st AS operating_status,
       f.v.r AS safety_rating, f.v.vi AS vehicle_inspections, f.v.vo AS vehicle_oos, coalesce(c.n, 0) AS complaints
FROM carrier_registry g LEFT JOIN s USING (usdot_num) LEFT JOIN f USING (usdot_num) LEFT JOIN c USING (usdot_num)
"""

REVIEW_DUPLICATE_AUDIT_SQL = """
WITH w AS (SELECT review_id, count(*) AS n FROM customer_reviews
           GROUP BY ALL_COLUMNS_PLACEHOLDER),
     k AS (SELECT review_id, count(*) AS variants, sum(n) AS rows FROM w GROUP BY review_id)
SELECT sum(rows) AS total_rows, sum(variants) AS distinct_rows, count(review_id) AS distinct_review_ids,
       sum(rows) - sum(variants) AS exact_duplicate_rows, count(*) FILTER (WHERE variants > 1) AS conflicting_review_ids
FROM k
""".replace(
    "ALL_COLUMNS_PLACEHOLDER",
    "google_id, review_id, rating, reviews, review_rating, review_text, review_datetime_utc, author_id, review_likes, scraped_at",
)

SQL_STATEMENT_SQL = """
SELECT usdot_num, count(*) AS snapshots, max(snapshot_date) AS last_snapshot FROM carrier_snapshots GROUP BY usdot_num
"""

OVERWRITE_TABLE_SQL = "SELECT usdot_num, legal_name, phy_state FROM carrier_registry"

HEAD_ROWS_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY review_id, scraped_at, google_id NULLS FIRST, rating NULLS FIRST,
        reviews NULLS FIRST, review_rating NULLS FIRST, review_text NULLS FIRST, review_datetime_utc NULLS FIRST,
        author_id NULLS FIRST, review_likes NULLS FIRST) AS INTEGER) AS position
FROM customer_reviews
ORDER BY review_id, scraped_at, google_id NULLS FIRST, rating NULLS FIRST, reviews NULLS FIRST,
         review_rating NULLS FIRST, review_text NULLS FIRST, review_datetime_utc NULLS FIRST,
         author_id NULLS FIRST, review_likes NULLS FIRST
LIMIT 5
"""

COMPLAINT_TERM_COUNTS_SQL = r"""
WITH t AS (SELECT complaint_id, unnest(regexp_extract_all(lower(description), '[\p{L}'']+')) AS term
           FROM carrier_complaints WHERE description IS NOT NULL)
SELECT term, count(*) AS occurrences, count(DISTINCT complaint_id) AS complaints
FROM t WHERE length(term) > 1 AND term NOT IN (SELECT word FROM stop_words WHERE lang = 'en')
GROUP BY term
"""

CARRIER_SAFETY_TREND_SQL = """
WITH u AS (SELECT DISTINCT ON (usdot_num, updated_at) usdot_num, updated_at,
                  CASE WHEN vehicle_inspections <> 0 THEN vehicle_oos / vehicle_inspections END AS v,
                  CASE WHEN driver_inspections <> 0 THEN driver_oos / driver_inspections END AS d
           FROM carrier_safety),
     p AS (SELECT *, lag(updated_at) OVER w AS pu, lag(v) OVER w AS pv, lag(d) OVER w AS pd
           FROM u WINDOW w AS (PARTITION BY usdot_num ORDER BY updated_at))
SELECT usdot_num, pu AS previous_updated_at, updated_at, pv AS previous_vehicle_oos_rate, v AS vehicle_oos_rate,
       v - pv AS vehicle_oos_change, pd AS previous_driver_oos_rate, d AS driver_oos_rate, d - pd AS driver_oos_change,
       coalesce((v - pv) > 0 OR (d - pd) > 0, false) AS worsening
FROM p WHERE pu IS NOT NULL
"""

CARRIER_COMPLAINT_RATE_SQL = """
WITH s AS (SELECT usdot_num, arg_max({'u': power_units, 'd': drivers}, snapshot_date) AS v
           FROM carrier_snapshots GROUP BY usdot_num),
     c AS (SELECT usdot_num, count(*) AS n FROM carrier_complaints WHERE usdot_num IS NOT NULL GROUP BY usdot_num),
     j AS (SELECT g.usdot_num, g.legal_name, coalesce(s.v.u, g.power_units) AS power_units,
                  coalesce(s.v.d, g.drivers) AS drivers, coalesce(c.n, 0) AS complaints
           FROM carrier_registry g LEFT JOIN s USING (usdot_num) LEFT JOIN c USING (usdot_num))
SELECT usdot_num, legal_name, power_units, drivers, complaints,
       CASE WHEN power_units > 0 THEN complaints / power_units END AS complaints_per_power_unit,
       CASE WHEN drivers > 0 THEN complaints / drivers END AS complaints_per_driver
FROM j
"""

RATING_THEMES_SQL = r"""
WITH latest AS (
       SELECT arg_max(struct_pack(rating := review_rating, body := review_text), scraped_at) AS r FROM customer_reviews GROUP BY review_id),
     used AS (SELECT row_number() OVER () AS id, r.rating AS review_rating, r.body AS body FROM latest WHERE r.rating IS NOT NULL AND r.body <> ''),
     phrases AS (SELECT id, review_rating, unnest(string_split_regex(body, '[^\p{L}''\s\p{Z}]+')) AS phrase FROM used),
     listed AS (
       SELECT id, review_rating, list_transform(list_filter(string_split_regex(phrase, '[\s\p{Z}]+'), lambda w: w <> ''), lambda w: lower(w)) AS words FROM phrases),
     placed AS (SELECT id, review_rating, words, unnest(range(1, len(words) + 1)) AS i FROM listed),
     pairs AS (SELECT id, review_rating, words[i] AS word, words[i + 1] AS following FROM placed),
     kept AS (SELECT word FROM (SELECT DISTINCT word FROM pairs) w WHERE length(word) > 1 AND word NOT IN (SELECT lower(word) FROM stop_words)),
     terms AS (
       SELECT DISTINCT id, review_rating, word AS term FROM pairs WHERE word IN (FROM kept)
       UNION ALL
       SELECT DISTINCT id, review_rating, word || ' ' || following FROM pairs WHERE word IN (FROM kept) AND following IN (FROM kept)),
     counted AS (SELECT review_rating, term, count(*) AS reviews FROM terms GROUP BY 1, 2),
     sizes AS (SELECT review_rating, count(*) AS size FROM used GROUP BY 1)
SELECT c.review_rating, c.term, c.reviews, c.reviews / s.size AS share,
       c.reviews / s.size / (sum(c.reviews) OVER (PARTITION BY c.term) / (SELECT count(*) FROM used)) AS lift
FROM counted c JOIN sizes s USING (review_rating)
"""

CONSOLIDATED_THEME_TREND_SQL = r"""
WITH latest AS (
       SELECT * FROM customer_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY scraped_at DESC) = 1),
     used AS (
       SELECT review_id AS id, CAST(date_trunc('quarter', review_datetime_utc AT TIME ZONE 'UTC') AS DATE) AS quarter, review_text AS body
       FROM latest WHERE review_rating IN (1, 2) AND review_text <> ''),
     phrases AS (SELECT id, quarter, unnest(string_split_regex(body, '[^\p{L}''\s\p{Z}]+')) AS phrase FROM used),
     listed AS (
       SELECT id, quarter, list_transform(list_filter(string_split_regex(phrase, '[\s\p{Z}]+'), lambda w: w <> ''), lambda w: lower(w)) AS words FROM phrases),
     placed AS (SELECT id, quarter, words, unnest(range(1, len(words) + 1)) AS i FROM listed),
     pairs AS (SELECT id, quarter, words[i] AS word, words[i + 1] AS following FROM placed),
     kept AS (SELECT word FROM (SELECT DISTINCT word FROM pairs) w WHERE length(word) > 1 AND word NOT IN (SELECT lower(word) FROM stop_words)),
     terms AS (
       SELECT DISTINCT id, quarter, word AS term FROM pairs WHERE word IN (FROM kept)
       UNION ALL
       SELECT DISTINCT id, quarter, word || ' ' || following FROM pairs WHERE word IN (FROM kept) AND following IN (FROM kept)),
     counted AS (SELECT quarter, term, count(*) AS reviews FROM terms GROUP BY 1, 2),
     sizes AS (SELECT quarter, count(*) AS size FROM used GROUP BY 1)
SELECT c.quarter, c.term, c.reviews, c.reviews / s.size AS share, coalesce(b.reviews, 0) / sb.size AS share_before
FROM counted c JOIN sizes s ON s.quarter = c.quarter
LEFT JOIN sizes sb ON sb.quarter = c.quarter - INTERVAL 3 MONTH
LEFT JOIN counted b ON b.quarter = c.quarter - INTERVAL 3 MONTH AND b.term = c.term
"""


def _outcomes(table: str, key: str, parent: str) -> str:
    """Outcomes of one table's rows; copies of a whole row beyond the first are repeats."""
    return f"""
SELECT '{table}' AS table_name, count(*) AS rows_read, count(*) FILTER (outcome = 'accepted') AS accepted,
       count(*) FILTER (outcome = 'null_key') AS null_key, count(*) FILTER (outcome = 'orphan_key') AS orphan_key,
       count(*) FILTER (outcome = 'repeat') AS repeat
FROM (SELECT CASE WHEN {key} IS NULL THEN 'null_key' WHEN {key} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL) THEN 'orphan_key'
                  WHEN row_number() OVER (PARTITION BY t) > 1 THEN 'repeat' ELSE 'accepted' END AS outcome FROM {table} t) judged
"""


VALIDATED_LOAD_SQL = "UNION ALL".join(
    _outcomes(table, key, parent)
    for table, key, parent in (
        ("company_profiles", "google_id", "company_profiles"),
        ("customer_reviews", "google_id", "company_profiles"),
        ("carrier_registry", "usdot_num", "carrier_registry"),
        ("carrier_snapshots", "usdot_num", "carrier_registry"),
        ("carrier_safety", "usdot_num", "carrier_registry"),
        ("carrier_complaints", "usdot_num", "carrier_registry"),
    )
)
