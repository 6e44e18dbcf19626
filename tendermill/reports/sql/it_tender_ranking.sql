WITH per_notice AS (
    SELECT DISTINCT ON (notice_publication_id) *, if(opportunity_score IS NULL, value_proxy_score, NULL) AS fallback
    FROM open_it_lots
    ORDER BY
        notice_publication_id, opportunity_score DESC, fallback DESC,
        lot_id, lot_name, cpv_code, procurement_type, lot_value_eur, submission_deadline_date
),
per_tender AS (
    SELECT DISTINCT ON (buyer_country_code, lot_name, lot_value_eur) *
    FROM per_notice
    ORDER BY issue_date DESC, notice_publication_id DESC
)
SELECT
    row_number() OVER (ORDER BY opportunity_score DESC, fallback DESC, notice_publication_id)::INTEGER AS rank,
    notice_publication_id, lot_id, lot_name AS title, cpv_code, cpv_name, cpv_division, procurement_type, lot_value_eur,
    submission_deadline_date AS deadline, buyer_name, buyer_country_code AS country,
    value_proxy_score, opportunity_score, predicted_competition
FROM per_tender
