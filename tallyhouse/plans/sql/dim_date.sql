-- uses: date_texts
SELECT row_number() OVER (ORDER BY t.day, year, quarter, month, week, c.day, day_of_week)
           AS date_key,
       t.day AS full_date, year, quarter, month, week, c.day, day_of_week
FROM stg_calendar c JOIN date_texts t ON t.text = c.full_date
WHERE t.day IS NOT NULL
