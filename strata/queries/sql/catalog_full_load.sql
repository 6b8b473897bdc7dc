-- Upserted tables hold one row per id, and every row without one.
WITH customers AS (
    SELECT count(DISTINCT customerId) + count(*) FILTER (customerId IS NULL) AS n FROM bank_customers
),
drivers AS (
    SELECT count(DISTINCT customerId) + count(*) FILTER (customerId IS NULL) AS n FROM risk_drivers
)
SELECT 'tbl_watermark' AS table_name, 3 AS row_count
UNION ALL SELECT 'tbl_customer', n FROM customers
UNION ALL SELECT 'tbl_customer_silver', n FROM customers
UNION ALL SELECT 'tbl_customer_driver', count(*) FROM risk_drivers
UNION ALL SELECT 'tbl_customer_driver_silver', n FROM drivers
UNION ALL SELECT unnest(['tbl_loan_transaction', 'tbl_loan_transaction_silver', 'tbl_feature_loan_trx']),
                 count(*) FROM loan_txns
UNION ALL SELECT unnest(['movies_bz', 'movies_sv']), count(*) FROM movies
UNION ALL SELECT unnest(['ratings_bz', 'ratings_sv']), count(*) FROM ratings
UNION ALL SELECT unnest(['tags_bz', 'tags_sv']), count(*) FROM tags
UNION ALL SELECT unnest(['ad_campaign_bz', 'ad_campaign_sv']), count(*) FROM ad_events
UNION ALL SELECT 'user_profile_bz', count(*) FROM user_profiles
UNION ALL SELECT 'user_profile_sv', coalesce(sum(len(category)), 0)::BIGINT FROM user_profiles
UNION ALL SELECT 'store_bz', count(*) FROM stores
UNION ALL SELECT 'store_sv', coalesce(sum(len(place_ids)), 0)::BIGINT FROM stores
