-- The institution of each row of `addresses`.
SELECT
    address,
    coalesce(arg_max(display_name, length(domain)), '') AS home,
    arg_max(domain, length(domain)) AS domain
FROM (SELECT DISTINCT address, '.' || string_split(address, '@')[-1] AS host FROM addresses)
LEFT JOIN $domain_owners ON ends_with(host, '.' || domain)
GROUP BY address
