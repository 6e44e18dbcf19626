WITH categories AS (
    SELECT
        notice_publication_id, lot_id, buyer_country_code, buyer_legal_type, procurement_procedure, procurement_type,
        cpv_division, cpv_group, value_bucket, notice_type
    FROM sized_it_lots
)
SELECT
    *,
    if(buyer_country_code IS NULL, 0, dense_rank() OVER (ORDER BY buyer_country_code))::INTEGER - 1 AS buyer_country_code_enc,
    if(buyer_legal_type IS NULL, 0, dense_rank() OVER (ORDER BY buyer_legal_type))::INTEGER - 1 AS buyer_legal_type_enc,
    if(procurement_procedure IS NULL, 0, dense_rank() OVER (ORDER BY procurement_procedure))::INTEGER - 1
        AS procurement_procedure_enc,
    if(procurement_type IS NULL, 0, dense_rank() OVER (ORDER BY procurement_type))::INTEGER - 1 AS procurement_type_enc,
    dense_rank() OVER (ORDER BY cpv_division)::INTEGER - 1 AS cpv_division_enc,
    dense_rank() OVER (ORDER BY cpv_group)::INTEGER - 1 AS cpv_group_enc,
    if(value_bucket IS NULL, 0, dense_rank() OVER (ORDER BY value_bucket))::INTEGER - 1 AS value_bucket_enc,
    if(notice_type IS NULL, 0, dense_rank() OVER (ORDER BY notice_type))::INTEGER - 1 AS notice_type_enc
FROM categories
