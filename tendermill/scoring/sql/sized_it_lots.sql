SELECT
    *,
    CASE
        WHEN value_eur > 5000000 THEN 'mega'
        WHEN value_eur > 1000000 THEN 'large'
        WHEN value_eur > 200000 THEN 'medium'
        WHEN value_eur > 50000 THEN 'small'
        WHEN value_eur > 0 THEN 'micro'
    END AS value_bucket
FROM it_lots
