SELECT issue_date, sum(notices)::BIGINT AS notices FROM market_kpis GROUP BY ALL
