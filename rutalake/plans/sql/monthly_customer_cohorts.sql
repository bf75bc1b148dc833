WITH a AS (
  SELECT DISTINCT id_cliente, CAST(date_trunc('month', fecha) AS DATE) AS month
  FROM fact WHERE id_cliente IS NOT NULL AND fecha IS NOT NULL
), c AS (SELECT *, min(month) OVER (PARTITION BY id_cliente) AS cohort_month FROM a),
g AS (
  SELECT cohort_month,
    CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INTEGER) AS months_since,
    CAST(count(*) AS BIGINT) AS customers
  FROM c GROUP BY 1, 2
)
SELECT g.*, s.customers AS cohort_size FROM g JOIN g s ON g.cohort_month = s.cohort_month AND s.months_since = 0
