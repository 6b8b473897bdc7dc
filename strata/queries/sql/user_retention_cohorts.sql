WITH active AS (
    SELECT DISTINCT userId, CAST(date_trunc('month', make_timestamp(timestamp * 1000000)) AS DATE) AS month
    FROM (SELECT userId, timestamp FROM ratings UNION ALL SELECT userId, timestamp FROM tags)
    WHERE userId IS NOT NULL
),
dated AS (
    SELECT userId, month, min(month) OVER (PARTITION BY userId) AS cohort_month FROM active
),
sizes AS (
    SELECT cohort_month, count(DISTINCT userId) AS cohort_users FROM dated GROUP BY 1
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after,
       any_value(cohort_users) AS cohort_users, count(*) AS active_users,
       count(*) / any_value(cohort_users) AS retention
FROM dated JOIN sizes USING (cohort_month)
GROUP BY 1, 2
