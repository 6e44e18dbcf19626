WITH matching AS (
    SELECT
        *, coalesce(opportunity_score, value_proxy_score) AS score, row_number() OVER (ORDER BY score) AS place,
        count(opportunity_score) OVER () / count(*) OVER () AS scored_share
    FROM it_tender_ranking
    WHERE lot_value_eur >= 100000 AND procurement_type = 'services'
)
SELECT
    notice_publication_id, title, country, format('€{:,}', round_even(lot_value_eur, 0)::BIGINT) AS value_text,
    procurement_type, cpv_name, deadline,
    if(scored_share = 0, score, round_even(100 * avg(place) OVER (PARTITION BY score) / count(score) OVER (), 0) / 10)
        AS display_score,
    CASE
        WHEN predicted_competition >= 0.7 THEN 'High'
        WHEN predicted_competition >= 0.4 THEN 'Medium'
        WHEN predicted_competition IS NOT NULL THEN 'Low'
        ELSE '—'
    END AS competition,
    scored_share
FROM matching
