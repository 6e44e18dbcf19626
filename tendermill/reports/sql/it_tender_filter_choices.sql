SELECT 'country' AS "filter", country AS choice, count(*) AS tenders
FROM it_tender_ranking WHERE country IS NOT NULL GROUP BY country
UNION ALL
SELECT 'procurement_type', procurement_type, count(*)
FROM it_tender_ranking WHERE procurement_type IS NOT NULL GROUP BY procurement_type
