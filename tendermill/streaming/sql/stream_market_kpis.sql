SELECT * FROM market_kpis
