SELECT * FROM buyer_ranking WHERE rank <= 20
