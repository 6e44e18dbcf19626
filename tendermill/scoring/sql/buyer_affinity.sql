WITH weighted AS (
    SELECT
        *, exp(-coalesce(max(issue_date) OVER () - issue_date, 365) / 180) AS weight,
        count(*) OVER (PARTITION BY buyer_org_ref, product_line) AS line_lots
    FROM it_lots
    WHERE buyer_org_ref IS NOT NULL
),
buyers AS (
    SELECT
        buyer_org_ref, min(buyer_name) AS buyer_name, min(buyer_country_code) AS buyer_country_code,
        count(DISTINCT notice_publication_id) AS total_contracts, coalesce(fsum(value_eur), 0) AS total_it_spend,
        coalesce(fsum(weight * cpv_relevance) / nullif(fsum(weight), 0), 0) AS relevance,
        count(*) FILTER (lower(procurement_procedure) = 'open') / count(*) AS openness,
        first(product_line ORDER BY line_lots DESC, product_line) AS line
    FROM weighted
    GROUP BY ALL
)
SELECT
    * EXCLUDE (relevance, openness, line), 0.7 * relevance + 0.3 * openness AS affinity_score,
    relevance AS cpv_relevance_score, openness AS open_procedure_pct, line AS top_product_line
FROM buyers
