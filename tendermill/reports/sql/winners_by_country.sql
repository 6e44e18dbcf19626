SELECT row_number() OVER (ORDER BY awards DESC, country)::INTEGER AS rank, *, (SELECT count(*) FROM top_winners) AS winners_shown
FROM (SELECT country, count(*) AS winners, sum(awards)::BIGINT AS awards FROM top_winners GROUP BY ALL)
QUALIFY rank <= 12
