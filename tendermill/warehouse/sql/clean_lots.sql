SELECT * REPLACE (
    TRY_CAST(regexp_extract(submission_deadline_date, '^(\d{4}-\d\d-\d\d)(Z|[+-]\d\d?:\d\d)?$', 1) AS DATE)
        AS submission_deadline_date,
    CASE
        WHEN regexp_matches(submission_deadline_date, '^\d{4}-\d\d-\d\d')
            AND regexp_full_match(submission_deadline_time, '\d\d:[0-5]\d:[0-5]\d(Z|[+-]\d\d:[0-5]\d)')
            AND submission_deadline_time[1:2] <= '23'
            AND submission_deadline_time[10:] <= '18:00'
        THEN TRY_CAST(submission_deadline_date[1:10] || ' ' || submission_deadline_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS submission_deadline_time
)
FROM lots
