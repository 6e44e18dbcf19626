WITH per_notice AS (
    SELECT DISTINCT ON (notice_publication_id) *
    FROM lots_enriched
    WHERE notice_type = 'ContractAwardNotice' AND lot_value_eur IS NOT NULL
    ORDER BY notice_publication_id, lot_value_eur DESC, lot_id, lot_name, tenderer_name, cpv_name
),
per_tender AS (
    SELECT DISTINCT ON (buyer_country_code, lot_name, lot_value_eur) *
    FROM per_notice
    ORDER BY issue_date DESC, notice_publication_id DESC
)
SELECT
    row_number() OVER (ORDER BY lot_value_eur DESC, notice_publication_id)::INTEGER AS rank,
    notice_publication_id, lot_id, lot_name AS title, buyer_country_code AS country, lot_value_eur,
    format('€{:,}', round_even(lot_value_eur, 0)::BIGINT) AS awarded, tenderer_name AS winner, cpv_name
FROM per_tender
QUALIFY rank <= 10
