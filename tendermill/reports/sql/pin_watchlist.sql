SELECT * FROM pin_ranking WHERE rank <= 1000
