"""DuckDB SQL for the encodings that do not require fitting a model."""

from pixlex.plans.collection_sql import ASSIGNED, POINTS

PROJECTED_DENSITY_GRID = f"""
WITH {POINTS}
SELECT floor(list_dot_product(vec, x.loadings) / 16)::INT AS cell_x,
       floor(list_dot_product(vec, y.loadings) / 16)::INT AS cell_y,
       count(*) AS n_descriptors, count(DISTINCT file_name) AS n_images
FROM points, pca_model AS x, pca_model AS y WHERE x.component = 1 AND y.component = 2 GROUP BY ALL
"""

ENCODE_IMAGE_RESIDUALS = f"""
WITH {ASSIGNED},
sums AS (
    SELECT file_name, cluster_id, place, count(*) AS n, sum(difference) AS total FROM (
        SELECT file_name, cluster_id, generate_subscripts(vec, 1) AS place,
               unnest(vec) - unnest(centroid) AS difference
        FROM assigned JOIN codebook USING (cluster_id)
    ) GROUP BY ALL
),
scaled AS (SELECT *, sqrt(sum(total * total) OVER (PARTITION BY file_name)) AS length FROM sums)
SELECT file_name, cluster_id, n, list(if(length > 0, total / length, 0) ORDER BY place) AS residual
FROM scaled GROUP BY ALL
"""
