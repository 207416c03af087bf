-- Every owner of every parcel whose mean point lies within 100 feet (great circle on a
-- sphere of radius 20,902,231 ft) of each parcel's mean point, itself included.
WITH pts AS (
    SELECT parcel_id, avg(lat) AS lat, avg(lon) AS lon FROM parcel_points
    WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY parcel_id
), owners AS (
    SELECT DISTINCT parcel_id, trim(owner) AS owner FROM parcel_points
), pairs AS (
    SELECT a.parcel_id, b.parcel_id AS other_id
    FROM pts a, pts b
    WHERE 2 * 20902231.0 * asin(least(1.0, sqrt(
            pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) <= 100.0
)
SELECT DISTINCT p.parcel_id, o.owner FROM pairs p JOIN owners o ON o.parcel_id = p.other_id
