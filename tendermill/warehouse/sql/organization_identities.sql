WITH RECURSIVE named AS (
    SELECT
        country_code, name, notice_publication_id,
        upper(replace(replace(name, ' ', ''), 'ß', 'SS')) AS name_key,
        upper(regexp_replace(company_id, '[^A-Za-z0-9]', '', 'g')) AS number_key
    FROM organizations
    WHERE name IS NOT NULL AND country_code IS NOT NULL
),
clues AS (
    SELECT country_code, name, 'name ' || name_key AS clue FROM named
    UNION SELECT country_code, name, 'number ' || number_key FROM named WHERE length(number_key) >= 5
),
reachable AS (
    SELECT country_code, name, name AS other FROM clues
    UNION
    SELECT r.country_code, r.name, there.name
    FROM reachable AS r
    JOIN clues AS here ON here.country_code = r.country_code AND here.name = r.other
    JOIN clues AS there ON there.country_code = here.country_code AND there.clue = here.clue
),
identities AS (SELECT country_code, name, min(other) AS identity_name FROM reachable GROUP BY ALL),
sizes AS (
    SELECT country_code, identity_name, count(DISTINCT name) AS spellings, count(DISTINCT notice_publication_id) AS notices
    FROM named JOIN identities USING (country_code, name)
    GROUP BY ALL
)
SELECT * FROM identities JOIN sizes USING (country_code, identity_name)
