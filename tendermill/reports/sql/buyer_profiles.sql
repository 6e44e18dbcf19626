SELECT DISTINCT ON (buyer_name) * EXCLUDE (rank) REPLACE (
    coalesce(nullif(country, ''), 'Not specified') AS country,
    coalesce(nullif(buyer_type, ''), 'Not specified') AS buyer_type
)
FROM buyer_ranking
ORDER BY rank
