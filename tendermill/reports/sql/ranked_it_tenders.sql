SELECT * FROM it_tender_ranking WHERE rank <= 500
