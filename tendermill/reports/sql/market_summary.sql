WITH sides AS (
    SELECT
        notice_type = 'ContractNotice' AS is_open,
        sum(notices)::BIGINT AS notice_count,
        count(DISTINCT buyer_country_code) AS countries,
        round((fsum(total_value_eur) / 1e6)::DECIMAL(38, 9), 1)::DOUBLE AS millions,
        round((sum(lots) / sum(notices))::DECIMAL(38, 9), 1)::DOUBLE AS lots_each,
        round((fsum(total_value_eur) / sum(lots) / 1e3)::DECIMAL(38, 9))::DOUBLE AS thousands_each
    FROM market_kpis
    WHERE notice_type IN ('ContractNotice', 'ContractAwardNotice')
    GROUP BY notice_type
)
SELECT
    coalesce(max(notice_count) FILTER (is_open), 0) AS open_tenders,
    coalesce(max(countries) FILTER (is_open), 0) AS open_countries,
    coalesce(max(millions) FILTER (is_open), 0) AS total_value_m,
    coalesce(max(lots_each) FILTER (is_open), 0) AS avg_lots_per_tender,
    coalesce(max(notice_count) FILTER (NOT is_open), 0) AS awards,
    coalesce(max(countries) FILTER (NOT is_open), 0) AS award_countries,
    coalesce(max(millions) FILTER (NOT is_open), 0) AS total_awarded_m,
    coalesce(max(thousands_each) FILTER (NOT is_open), 0) AS avg_award_k
FROM sides
