SELECT
    count(*) AS pins, count(*) FILTER (priority) AS priority_pins,
    coalesce(fsum(pin_ev_m), 0) AS total_ev_m, median(days_since_pin)::DOUBLE AS median_days
FROM pin_ranking
