WITH wins AS (
    SELECT
        coalesce(buyer.identity_name, buyer_name) AS buyer_identity, buyer_country_code,
        coalesce(supplier.identity_name, tenderer_name) AS supplier_identity, tenderer_country_code, lot_value_eur,
        count(DISTINCT notice_publication_id) OVER (PARTITION BY buyer_identity, buyer_country_code) AS awards
    FROM lots_enriched
    LEFT JOIN organization_identities AS buyer ON buyer.country_code = buyer_country_code AND buyer.name = buyer_name
    LEFT JOIN organization_identities AS supplier
        ON supplier.country_code = tenderer_country_code AND supplier.name = tenderer_name
    WHERE notice_type = 'ContractAwardNotice' AND buyer_name IS NOT NULL AND tenderer_name IS NOT NULL
        AND lot_value_eur > 0
),
shares AS (
    SELECT
        buyer_identity, buyer_country_code, supplier_identity, tenderer_country_code, awards,
        sum(fsum(lot_value_eur)) OVER (PARTITION BY buyer_identity, buyer_country_code) AS awarded_eur,
        fsum(lot_value_eur) / awarded_eur AS part
    FROM wins
    GROUP BY buyer_identity, buyer_country_code, supplier_identity, tenderer_country_code, awards
)
SELECT DISTINCT ON (buyer_identity, buyer_country_code)
    buyer_identity, buyer_country_code, awards, count(*) OVER buyer AS suppliers, awarded_eur,
    sum(part * part) OVER buyer AS concentration,
    supplier_identity AS top_supplier, tenderer_country_code AS top_supplier_country, part AS top_share
FROM shares
WINDOW buyer AS (PARTITION BY buyer_identity, buyer_country_code)
ORDER BY buyer_identity, buyer_country_code, part::DECIMAL(18, 9) DESC, supplier_identity, tenderer_country_code
