"""Analytics over DataFrames of records or tables. The jobs are responsible for writing results.

A ``product`` argument is the name of the product identifier column: ``sku`` for records from the
staged feeds, or ``product_key`` for records decoded from the star schema.
"""
