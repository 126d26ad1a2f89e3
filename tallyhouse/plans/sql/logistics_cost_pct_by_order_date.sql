-- uses: fact_logistics_by_order_date
SELECT coalesce(sum(links), 0)::BIGINT AS links,
       100 * sum(total_cost)::DOUBLE / nullif(sum(total_quantity), 0) AS logistics_cost_pct
FROM fact_logistics_by_order_date
