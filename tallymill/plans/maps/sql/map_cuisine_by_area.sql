WITH parsed AS (
    SELECT element_no, kind, tags, nd_refs,
           TRY_CAST(regexp_extract(id, '^-?[0-9]{1,18}$') AS BIGINT) AS id,
           TRY_CAST(regexp_extract(version, '^-?[0-9]{1,18}$') AS BIGINT) AS version,
           TRY_CAST(regexp_extract(lat, '^-?[0-9]{1,18}([.][0-9]+)?$') AS DOUBLE) AS lat,
           TRY_CAST(regexp_extract(lon, '^-?[0-9]{1,18}([.][0-9]+)?$') AS DOUBLE) AS lon
    FROM map_elements
),
latest AS (
    SELECT * FROM parsed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY kind, id ORDER BY version DESC NULLS LAST, element_no DESC
    ) = 1
),
restaurant AS (
    SELECT floor(lat * 10)::INTEGER AS cell_lat, floor(lon * 10)::INTEGER AS cell_lon,
           list_distinct([t.v FOR t IN tags IF t.k = 'cuisine']) AS cuisines,
           count(*) OVER (PARTITION BY cell_lat, cell_lon) AS area_restaurants
    FROM latest
    WHERE kind = 'node' AND abs(lat) <= 90 AND abs(lon) <= 180
      AND list_contains([t.v FOR t IN tags], 'restaurant')
)
SELECT cell_lat, cell_lon, cuisine, count(*) AS restaurants, area_restaurants,
       count(*) / area_restaurants AS share
FROM (SELECT *, unnest(if(cuisines = [], ['unknown'], cuisines)) AS cuisine FROM restaurant)
GROUP BY cell_lat, cell_lon, cuisine, area_restaurants
