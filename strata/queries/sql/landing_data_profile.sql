WITH cells AS (
    SELECT 'bank_customers' AS table_name, column_name, value
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM bank_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'risk_drivers' AS table_name, column_name, value
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM risk_drivers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'loan_txns' AS table_name, column_name, value
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM loan_txns)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'movies' AS table_name, column_name, value
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM movies)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'ratings' AS table_name, column_name, value
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ratings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'tags' AS table_name, column_name, value
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM tags)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'ad_events' AS table_name, column_name, value
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ad_events)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'user_profiles' AS table_name, column_name, value
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM user_profiles)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'stores' AS table_name, column_name, value
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM stores)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
),
counts AS (SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL)
SELECT table_name, column_name, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS nulls,
       CAST(coalesce(sum(n) FILTER (trim(value) = ''), 0) AS BIGINT) AS blanks,
       count(value) AS distinct_values,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS most_common_rows
FROM counts
GROUP BY 1, 2
