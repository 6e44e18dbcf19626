WITH counted AS (
    SELECT notice_type, buyer_country_code, count(DISTINCT notice_publication_id) AS exact, 0 AS summed
    FROM lots_enriched WHERE issue_date IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT notice_type, buyer_country_code, 0, notices FROM market_kpis
)
SELECT
    notice_type, buyer_country_code,
    sum(exact)::BIGINT AS notices, sum(summed)::BIGINT AS summed_notices, sum(summed - exact)::BIGINT AS overcount
FROM counted
GROUP BY ALL
