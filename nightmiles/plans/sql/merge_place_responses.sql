WITH latest AS (
  SELECT * FROM listed_places
  WHERE place_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
  QUALIFY row_number() OVER (
    PARTITION BY place_id ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
)
SELECT coalesce(n.place_id, p.place_id) AS place_id, coalesce(n.name, p.name) AS name,
       coalesce(n.lat, p.lat) AS lat, coalesce(n.lon, p.lon) AS lon,
       coalesce(n.wiki_id, p.wiki_id) AS wiki_id,
       CASE WHEN p.place_id IS NULL THEN 'inserted'
            WHEN n.place_id IS NOT NULL AND (
              n.lat IS DISTINCT FROM p.lat OR n.lon IS DISTINCT FROM p.lon
              OR coalesce(n.name, p.name) IS DISTINCT FROM p.name
              OR coalesce(n.wiki_id, p.wiki_id) IS DISTINCT FROM p.wiki_id) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM places p FULL JOIN latest n ON n.place_id = p.place_id
