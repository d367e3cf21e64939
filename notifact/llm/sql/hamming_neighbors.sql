WITH codes AS (
    SELECT vec_id, [place FOR value, place IN embedding IF value > 0 AND NOT isnan(value)] AS ones
    FROM embeddings
    WHERE embedding IS NOT NULL
),
distances AS (
    SELECT query.vec_id AS query_id, item.vec_id AS neighbor_id,
        len(query.ones) + len(item.ones) - 2 * len(list_intersect(query.ones, item.ones)) AS distance
    FROM codes AS query, codes AS item
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id)::INT AS rank,
    neighbor_id, distance::INT AS distance
FROM distances
QUALIFY rank <= 10
