WITH months AS (
    SELECT
        cpv_division, date_trunc('month', issue_date)::DATE AS month_start,
        sum(lots)::BIGINT AS lots, fsum(total_value_eur) AS value_eur
    FROM market_kpis
    WHERE notice_type = 'ContractNotice' AND cpv_division IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, coalesce(earlier.lots, 0) AS previous_lots, (this.lots - earlier.lots) / earlier.lots AS lot_growth
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.cpv_division = this.cpv_division AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
