WITH parsed AS (
    SELECT ticket_no,
           CASE WHEN regexp_full_match(trim(issued_on, ' '), '\d\d?\.\d\d?\.\d{4}')
                THEN try_strptime(trim(issued_on, ' '), '%d.%m.%Y')::DATE END AS day
    FROM tickets
)
SELECT ticket_no,
       CASE WHEN year(day) >= 1900 THEN day END AS issue_date,
       strftime(issue_date, '%d.%m.%Y') AS issue_text,
       date_trunc('week', issue_date)::DATE AS week_start
FROM parsed
