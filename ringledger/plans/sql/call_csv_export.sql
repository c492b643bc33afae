-- The trip through CSV files changes nothing.
SELECT * FROM call_detail
