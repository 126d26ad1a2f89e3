SELECT row_number() OVER (ORDER BY transport_mode) AS transport_mode_key, transport_mode
FROM (SELECT DISTINCT transport_mode FROM stg_logistics WHERE transport_mode IS NOT NULL)
