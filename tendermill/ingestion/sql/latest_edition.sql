WITH folders AS (SELECT unnest(array_pop_back(string_split(path, '/'))) AS name FROM notice_files),
editions AS (
    SELECT name[5:8]::INTEGER AS year, TRY_CAST(name[9:] AS BIGINT) AS number
    FROM folders
    WHERE regexp_full_match(name, 'ojs=[0-9]{6,}')
)
SELECT max(year) AS edition_year, first(number ORDER BY year DESC, number DESC) AS edition_sequence
FROM editions
WHERE number IS NOT NULL
