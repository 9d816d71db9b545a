SELECT *
FROM (VALUES ('18-24', -99999, 24), ('25-34', 25, 34), ('35-44', 35, 44), ('45-54', 45, 54))
    AS limits(label, youngest, oldest)
