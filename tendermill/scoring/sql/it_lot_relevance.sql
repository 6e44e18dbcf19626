SELECT notice_publication_id, lot_id, cpv_code, cpv_group, product_line, cpv_relevance FROM it_lots
