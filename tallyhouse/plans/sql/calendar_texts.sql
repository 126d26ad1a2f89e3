-- The calendar rows that each date text of the feeds matches.
-- uses: date_texts, dim_date
SELECT t.text, d.* FROM date_texts t JOIN dim_date d ON d.full_date = t.day
