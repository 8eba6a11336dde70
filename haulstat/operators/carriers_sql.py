"""Reference SQL (DuckDB) for complaints and carriers registered again, over tables registered under their names."""

COMPLAINT_CONTEXT_SQL = """
SELECT c.complaint_id, c.usdot_num, c.filed_at, c.category, s.snapshot_date, s.company_name, s.operating_status,
       f.safety_rating, f.vehicle_inspections, f.vehicle_oos,
       CASE WHEN c.usdot_num IS NOT NULL THEN
         (SELECT count(*) FROM carrier_complaints e WHERE e.usdot_num = c.usdot_num AND e.filed_at < c.filed_at) END AS prior_complaints
FROM carrier_complaints c
ASOF LEFT JOIN (SELECT DISTINCT * FROM carrier_snapshots) s
  ON c.usdot_num = s.usdot_num AND CAST(c.filed_at AT TIME ZONE 'UTC' AS DATE) >= s.snapshot_date
ASOF LEFT JOIN (SELECT DISTINCT * FROM carrier_safety) f ON c.usdot_num = f.usdot_num AND c.filed_at >= f.updated_at
"""

REINCARNATED_CARRIERS_SQL = r"""
WITH carriers AS (
  SELECT usdot_num, add_date, regexp_replace(regexp_replace(coalesce(telephone, ''), '^\+1[\s\pZ]*', ''), '\P{Nd}', '', 'g') AS phone,
         trim(regexp_replace(upper(coalesce(phy_street, '')), '[\s\pZ]+', ' ', 'g')) AS street, coalesce(phy_zip, '')[:5] AS area
  FROM carrier_registry
),
tainted AS (
  SELECT c.*,
    (SELECT arg_max_null(operating_status, snapshot_date) FROM carrier_snapshots s WHERE s.usdot_num = c.usdot_num) AS earlier_status,
    (SELECT count(*) FROM carrier_complaints k WHERE k.usdot_num = c.usdot_num) AS earlier_complaints
  FROM carriers c
),
pairs AS (
  SELECT a.usdot_num, b.usdot_num AS earlier_usdot_num, a.phone = b.phone AND a.phone <> '' AS shares_phone,
         a.street = b.street AND a.area = b.area AND a.street <> '' AND a.area <> '' AS shares_address, earlier_status, earlier_complaints
  FROM carriers a JOIN tainted b ON a.add_date > b.add_date AND (a.phone = b.phone OR a.street = b.street)
)
SELECT * FROM pairs WHERE (shares_phone OR shares_address) AND (coalesce(earlier_status, 'AUTHORIZED') <> 'AUTHORIZED' OR earlier_complaints > 0)
"""

COMPLAINT_SURGE_ALERTS_SQL = """
WITH loads AS (
  SELECT c.usdot_num, c.complaint_id, c.filed_at, count(*) AS load, min(e.filed_at) AS first_filed_at
  FROM carrier_complaints c JOIN carrier_complaints e
    ON c.usdot_num = e.usdot_num AND (e.filed_at, e.complaint_id) <= (c.filed_at, c.complaint_id)
   AND epoch_us(c.filed_at) - epoch_us(e.filed_at) < 30 * 86400000000
  GROUP BY ALL
),
steps AS (
  SELECT *, lag(load, 1, 0) OVER (PARTITION BY usdot_num ORDER BY filed_at, complaint_id) AS before FROM loads
)
SELECT usdot_num, complaint_id, filed_at, first_filed_at FROM steps WHERE load >= 3 AND before < 3
"""
