-- uses: stock
SELECT warehouse_id, count(*) AS stock_rows, sum(stockout_flag)::BIGINT AS stockout_rows,
       sum(greatest(reorder_level::BIGINT - current_stock, 0))::BIGINT AS units_short,
       sum(greatest(current_stock::BIGINT - reorder_level, 0))::BIGINT AS units_above,
       100 * avg(stockout_flag) AS stockout_pct
FROM stock GROUP BY ALL
