-- The data lines of a delivery with their fields, and the reason why a line does not load.
-- uses: feed_layouts
SELECT feed, file_name, line_no, line_text,
       [nullif(field, '') FOR field IN string_split(line_text, ',')] AS f,
       CASE WHEN len(f) <> width THEN format('expected {} fields, found {}', width, len(f)) ELSE [
           replace(numbers[i], ' ', ' is not a valid ') FOR i IN map_keys(numbers)
           IF f[i] IS NOT NULL AND (
               regexp_full_match(f[i], '-?[0-9]+(\.[0-9]+)?') AND
               CASE split_part(numbers[i], ' ', 2)
                   WHEN 'int' THEN f[i] NOT LIKE '%.%' AND try_cast(f[i] AS INT) IS NOT NULL
                   WHEN 'decimal(5,2)' THEN abs(try_cast(f[i] AS DECIMAL(38, 2))) < 1e3
                   WHEN 'decimal(10,2)' THEN abs(try_cast(f[i] AS DECIMAL(38, 2))) < 1e8
                   ELSE isfinite(try_cast(f[i] AS DOUBLE))
               END
           ) IS NOT TRUE
       ][1] END AS reason,
       reason IS NULL AS loads
FROM feed_lines JOIN feed_layouts USING (feed)
WHERE line_no <> 1 AND line_text <> ''
