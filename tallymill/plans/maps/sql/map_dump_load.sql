WITH element AS (
    SELECT kind, nullif(regexp_extract(id, '^-?[0-9]{1,18}$'), '')::BIGINT AS id,
           [
               if(t.k = 'addr:postcode' AND t.v = '10089', 6, coalesce(length(t.v), 0))
               FOR t IN coalesce(tags, [])
               IF (t.k = 'addr:postcode' AND t.v LIKE '2%') IS NOT TRUE
           ] AS value_lengths,
           if(kind = 'way', coalesce(len(nd_refs), 0), 0) AS members
    FROM map_elements
    WHERE kind IN ('node', 'way')
)
SELECT kind, id, count(*) AS element_rows, sum(len(value_lengths))::BIGINT AS tag_rows,
       sum(members)::BIGINT AS member_rows,
       coalesce(sum(list_sum(value_lengths)), 0)::BIGINT AS value_characters
FROM element
GROUP BY kind, id
