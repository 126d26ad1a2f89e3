-- uses: stock
SELECT DISTINCT sku, warehouse_id, supplier_id, current_stock, reorder_level,
       reorder_level::BIGINT - current_stock AS units_short
FROM stock WHERE stockout_flag = 1
