SELECT domain, arg_max(display_name, entry_no) AS display_name
FROM (SELECT *, unnest(domains) AS domain FROM institutions WHERE display_name <> '')
GROUP BY domain
