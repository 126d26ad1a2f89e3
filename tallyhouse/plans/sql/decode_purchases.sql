-- uses: purchases
SELECT COLUMNS(lambda name: name NOT LIKE '%_key') FROM purchases
