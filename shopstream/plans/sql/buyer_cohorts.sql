-- Buyers by month of first order, and how many order again in each later month.
WITH active AS (
  SELECT DISTINCT user_id, date_trunc('month', event_time AT TIME ZONE 'UTC')::DATE AS month
  FROM bronze_orders WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), firsts AS (
  SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_later, count(*)::BIGINT AS buyers,
       any_value(cohort_size)::BIGINT AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM active JOIN firsts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_later
