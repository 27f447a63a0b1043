WITH typed AS (
    SELECT id, shipping_cost, [regexp_extract(x, '^\s*([+-]?[0-9]+([.,][0-9]+)?)\s*$', 1)
                               FOR x IN [origin_lat, origin_lng, destination_lat, destination_lng]] AS text
    FROM shipments),
numbers AS (SELECT id, shipping_cost, [TRY_CAST(replace(x, ',', '.') AS DOUBLE) FOR x IN text] AS v FROM typed),
usable AS (
    SELECT *, abs(v[1]) <= 90 AND abs(v[3]) <= 90 AND abs(v[2]) <= 180 AND abs(v[4]) <= 180 AS ok,
           pow(sin(radians(v[3] - v[1]) / 2), 2)
           + cos(radians(v[1])) * cos(radians(v[3])) * pow(sin(radians(v[4] - v[2]) / 2), 2) AS h
    FROM numbers),
distances AS (SELECT id, shipping_cost, CASE WHEN ok THEN 2 * 6371 * asin(sqrt(least(h, 1))) END AS distance_km FROM usable)
SELECT id, distance_km, CASE WHEN distance_km > 0 THEN shipping_cost::DOUBLE / distance_km END AS cost_per_km FROM distances
