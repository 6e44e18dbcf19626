SELECT
    date_trunc('week', submission_deadline_date)::DATE AS week_start, cpv_division,
    count(*) AS lots, count(DISTINCT notice_publication_id) AS notices,
    fsum(lot_value_eur) AS value_eur, fsum(opportunity_score) AS expected_value
FROM open_it_lots
WHERE submission_deadline_date >= (SELECT max(issue_date) FROM open_it_lots)
GROUP BY ALL
