SELECT
    row_number() OVER (ORDER BY total_won_eur DESC, tenderer_name, tenderer_country_code)::INTEGER AS rank,
    tenderer_name AS organization, tenderer_country_code AS country, awards,
    round((total_won_eur / 1e6)::DECIMAL(38, 9), 2)::DOUBLE AS total_won_m,
    round((avg_contract_eur / 1e3)::DECIMAL(38, 9))::DOUBLE AS avg_contract_k
FROM award_summary
QUALIFY rank <= 15
