SELECT response_id, fetched_at, position,
       CASE WHEN json_type(entry, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(entry ->> '$.id' AS BIGINT) END AS place_id,
       CASE WHEN json_type(entry, '$.name') = 'VARCHAR' THEN entry ->> '$.name' END AS name,
       CASE WHEN json_type(entry, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(entry ->> '$.latitude' AS DOUBLE) END AS lat,
       CASE WHEN json_type(entry, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(entry ->> '$.longitude' AS DOUBLE) END AS lon,
       CASE WHEN json_type(entry, '$.wikiDataId') = 'VARCHAR' THEN entry ->> '$.wikiDataId' END
         AS wiki_id
FROM (
  SELECT response_id, fetched_at,
         unnest(json_extract(page, '$.data[*]')) AS entry,
         generate_subscripts(json_extract(page, '$.data[*]'), 1) AS position
  FROM usable_responses
)
