SELECT
    notice_publication_id, lot_id,
    year(issue_date)::INTEGER AS year, month(issue_date)::INTEGER AS month, quarter(issue_date)::INTEGER AS quarter,
    strftime(issue_date, '%Y-%m') AS year_month,
    value_eur, ln(1 + if(value_eur < 0, 0, value_eur)) AS log_value, value_bucket,
    CASE cpv_division WHEN '30' THEN 'Computing Equipment' WHEN '48' THEN 'Software' ELSE 'IT Services' END AS cpv_division_label,
    cpv_group
FROM sized_it_lots
