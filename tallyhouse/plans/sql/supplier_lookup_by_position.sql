-- uses: headed_lines
SELECT position AS supplier_key,
       f[list_position(names, 'supplier_id')] AS supplier_id,
       f[list_position(names, 'supplier_name')] AS supplier_name,
       f[list_position(names, 'location')] AS location,
       try_cast(
           regexp_extract(f[list_position(names, 'rating')], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE
       ) AS rating
FROM headed_lines WHERE feed = 'suppliers'
