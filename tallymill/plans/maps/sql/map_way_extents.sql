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
way AS (
    SELECT id AS way_id,
           [TRY_CAST(regexp_extract(r, '^-?[0-9]{1,18}$') AS BIGINT) FOR r IN nd_refs] AS refs
    FROM latest WHERE kind = 'way'
),
resolved AS (
    SELECT way_id, count(*) AS found,
           min(lat) FILTER (lon IS NOT NULL) AS min_lat,
           max(lat) FILTER (lon IS NOT NULL) AS max_lat,
           min(lon) FILTER (lat IS NOT NULL) AS min_lon,
           max(lon) FILTER (lat IS NOT NULL) AS max_lon
    FROM (SELECT way_id, unnest(refs) AS id FROM way) JOIN latest USING (id)
    WHERE kind = 'node' GROUP BY way_id
)
SELECT way_id, coalesce(len(refs), 0)::INTEGER AS members,
       (members - coalesce(found, 0))::INTEGER AS unresolved,
       (len(refs) >= 2 AND refs[1] = refs[-1]) IS TRUE AS is_closed,
       min_lat, max_lat, min_lon, max_lon
FROM way LEFT JOIN resolved USING (way_id)
