SELECT *
FROM (VALUES ('Budget', -1e12, 500), ('Mid-Range', 500, 5000), ('Premium', 5000, 25000)) AS limits(label, low, high)
