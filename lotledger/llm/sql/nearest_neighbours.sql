-- The true five nearest of every query, of which the graph index is to find nine tenths or more.
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
      AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_cosine_similarity(query.vector, other.vector) AS score
    FROM usable query JOIN usable other ON len(query.vector) = len(other.vector) AND query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
