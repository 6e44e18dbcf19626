SELECT
    buyer_country_code, cpv_division, count(*) AS lots, count(status) AS reported,
    count(*) FILTER (status = 'selec-w') AS awarded, avg((status = 'selec-w')::INTEGER) AS success_rate,
    avg(nb_tenders_received) FILTER (nb_tenders_received > 0) AS avg_bids,
    avg((nb_tenders_received <= 2)::INTEGER) FILTER (nb_tenders_received > 0) AS low_competition_share
FROM lots_enriched
WHERE notice_type = 'ContractAwardNotice'
GROUP BY ALL
