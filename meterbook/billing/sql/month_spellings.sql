-- Every valid way to write a month, with its padded form and its number.
SELECT DISTINCT
    unnest([printf('%04d-%d', n // 12, n % 12 + 1), printf('%04d-%02d', n // 12, n % 12 + 1)]) AS text,
    printf('%04d-%02d', n // 12, n % 12 + 1) AS padded,
    n::INTEGER AS number
FROM range(120000) AS months(n)
