SELECT * REPLACE (row_number() OVER (ORDER BY rank)::INTEGER AS rank)
FROM (SELECT DISTINCT ON (title, buyer_name) * FROM it_tender_ranking ORDER BY rank)
ORDER BY 1
LIMIT 10
