WITH addresses AS (SELECT account AS address FROM usage_lines)
SELECT address AS account, home AS institution, domain, count(*) AS line_count
FROM addresses
JOIN $address_institutions USING (address)
GROUP BY ALL
