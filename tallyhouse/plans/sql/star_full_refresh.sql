-- uses: duplicate_row_counts, dimension_counts
SELECT table_name, split_part(table_name, '_', 1) AS layer, row_count
FROM (
    SELECT table_name, row_count FROM duplicate_row_counts
    UNION ALL
    SELECT unnest(['dim_product', 'dim_supplier', 'dim_date',
                   'dim_warehouse', 'dim_transport_mode']),
           unnest([products, suppliers, dates, warehouses, transport_modes])
    FROM dimension_counts
)
