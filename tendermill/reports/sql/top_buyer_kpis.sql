SELECT count(*) AS buyers_shown, coalesce(fsum(total_spend_m), 0) AS combined_spend_m, coalesce(avg(tenders), 0) AS avg_tenders
FROM top_buyers
