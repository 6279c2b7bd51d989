WITH listed AS (
    SELECT entry_no, unnest(domains) AS domain, generate_subscripts(domains, 1) AS place
    FROM institutions
)
SELECT entry_no, 'missing_field' AS violation, 'display_name' AS item
FROM institutions
WHERE display_name IS NULL
UNION
SELECT entry_no, 'missing_field', 'domains' FROM institutions WHERE domains IS NULL
UNION
SELECT entry_no, 'duplicate_name', display_name
FROM institutions
WHERE display_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY display_name ORDER BY entry_no) > 1
UNION
SELECT entry_no, 'duplicate_domain', domain
FROM listed
WHERE domain IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY entry_no, place) > 1
UNION
SELECT entry_no, 'bad_domain', coalesce(domain, '')
FROM listed
WHERE domain IS NULL OR NOT contains(domain, '.') OR list_bool_or([
    NOT regexp_full_match(part, '[A-Za-z0-9-]{1,63}') OR part LIKE '-%' OR part LIKE '%-'
    FOR part IN string_split(domain, '.')
])
UNION
SELECT entry_no, 'bad_month', partner_since
FROM institutions
WHERE partner_since NOT IN (SELECT text FROM $month_spellings)
UNION
SELECT entry_no, 'unknown_key', unnest([key FOR key IN extra_keys IF key IS NOT NULL])
FROM institutions
