SELECT regexp_extract(timezone, '[^/]+') AS w_part, count(*) AS cnt
FROM airports
WHERE w_part <> ''
GROUP BY ALL
ORDER BY cnt DESC, w_part
