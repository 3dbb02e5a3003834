WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, q.steps, c.vec_id,
           list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) q
    JOIN vectors c ON c.vec_id <> q.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id, steps ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
