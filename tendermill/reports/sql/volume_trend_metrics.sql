SELECT
    period, sum(notices)::BIGINT AS total, max(notices) AS peak, (max(issue_date) - min(issue_date) + 1)::INTEGER AS days,
    round_even(10 * total / days, 0) / 10 AS daily_average
FROM cumulative_notice_volume
GROUP BY period
