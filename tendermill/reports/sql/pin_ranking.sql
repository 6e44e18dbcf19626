WITH per_notice AS (
    SELECT DISTINCT ON (notice_publication_id) *, (pin_ev / 1e6)::DECIMAL(28, 9) AS millions
    FROM pin_monitor
    ORDER BY notice_publication_id, priority DESC, millions DESC, lot_id
),
per_tender AS (
    SELECT DISTINCT ON (buyer_country_code, lot_name, lot_value_eur) *
    FROM per_notice
    ORDER BY issue_date DESC, notice_publication_id DESC
)
SELECT
    row_number() OVER (ORDER BY priority DESC, millions DESC, notice_publication_id)::INTEGER AS rank,
    notice_publication_id, lot_id, lot_name AS title, buyer_name, buyer_country_code AS country, issue_date,
    cpv_code, product_line, cpv_relevance,
    round_even((affinity_score::DECIMAL(28, 9) * 1000)::DOUBLE, 0) / 1000 AS affinity_score,
    round_even(((value_eur / 1e6)::DECIMAL(28, 9) * 100)::DOUBLE, 0) / 100 AS value_m,
    round_even((millions * 100)::DOUBLE, 0) / 100 AS pin_ev_m,
    days_since_pin, priority
FROM per_tender
