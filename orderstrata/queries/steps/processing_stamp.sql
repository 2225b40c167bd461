SELECT *, TIMESTAMPTZ '2025-07-01 02:00:00+00' AS processing_timestamp FROM orders_raw
