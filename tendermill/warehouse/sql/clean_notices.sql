SELECT * REPLACE (
    TRY_CAST(regexp_extract(issue_date, '^(\d{4}-\d\d-\d\d)(Z|[+-]\d\d?:\d\d)?$', 1) AS DATE) AS issue_date,
    TRY_CAST(regexp_extract(publication_date, '^(\d{4}-\d\d-\d\d)(Z|[+-]\d\d?:\d\d)?$', 1) AS DATE) AS publication_date
)
FROM notices
