WITH per_notice AS (
    SELECT DISTINCT ON (notice_publication_id)
        notice_publication_id, notice_type, buyer_country_code AS country, lot_name AS title, lot_value_eur, issue_date
    FROM lots_enriched
    WHERE notice_type IS NOT NULL AND lot_value_eur IS NOT NULL
    ORDER BY notice_publication_id, lot_value_eur DESC, lot_id, lot_name
)
SELECT
    *, count(*) OVER tender AS versions, first(notice_publication_id) OVER tender AS current_notice_id,
    current_notice_id = notice_publication_id AS is_current
FROM per_notice
WINDOW tender AS (
    PARTITION BY notice_type, country, title, lot_value_eur
    ORDER BY issue_date DESC, notice_publication_id DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY versions > 1
