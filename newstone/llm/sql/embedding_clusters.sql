WITH RECURSIVE points AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, vec_id,
           list_transform(embedding, lambda x: try_cast(floor(64 * x::DOUBLE) AS BIGINT)) AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
centroids(step, cluster, centre) AS (
    (
        SELECT 0, row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS cluster, point
        FROM points
        QUALIFY cluster < 16
    )
    UNION ALL
    SELECT step + 1, cluster, list(component ORDER BY axis)
    FROM (
        SELECT step, cluster, axis,
               sum(point[axis]) FILTER (is_nearest) AS total,
               count(*) FILTER (is_nearest) AS n,
               coalesce((total - (total % n + n) % n) // n, min(centre[axis]))::BIGINT AS component
        FROM (
            SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY distance, cluster) = 1
                          AS is_nearest
            FROM (
                SELECT *, list_sum(list_transform(
                              list_zip(point, centre), lambda pair: (pair[1] - pair[2]) ** 2
                          )) AS distance
                FROM points, centroids
                WHERE step < 3
            )
        ), range(1, 65) AS axes(axis)
        GROUP BY step, cluster, axis
    )
    GROUP BY step, cluster
),
assigned AS (
    SELECT vec_id, cluster, centre,
           list_sum(list_transform(
               list_zip(point, centre), lambda pair: (pair[1] - pair[2]) ** 2
           ))::BIGINT AS distance
    FROM points, centroids
    WHERE step = 3
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster::INT AS cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       sha256(array_to_string(centre, ',')) AS centroid_sha256
FROM assigned
