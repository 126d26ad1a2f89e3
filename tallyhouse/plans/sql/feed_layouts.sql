-- The number of fields in each feed's lines, and the name and type of the numeric ones by position.
FROM (VALUES
    ('inventory', 5, MAP {4: 'current_stock int', 5: 'reorder_level int'}),
    ('calendar', 7,
     MAP {2: 'year int', 3: 'quarter int', 4: 'month int', 5: 'week int', 6: 'day int'}),
    ('suppliers', 4, MAP {4: 'rating double'}),
    ('production', 6, MAP {4: 'output_quantity int', 5: 'downtime_hours decimal(5,2)'}),
    ('purchase_orders', 7, MAP {5: 'quantity int'}),
    ('sales_forecast', 4, MAP {3: 'historical_demand int', 4: 'forecasted_demand int'}),
    ('logistics', 5, MAP {4: 'shipment_cost decimal(10,2)', 5: 'transit_delay_days int'})
) layouts (feed, width, numbers)
