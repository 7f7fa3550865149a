"""DuckDB SQL for the exact analyses of the stored vocabulary."""

from pixlex.plans.collection_sql import (
    ASSIGNED,
    HISTOGRAM,
    POINTS,
    base_name,
    dist2,
    labels,
    nearest_centre_sql,
)

VISUAL_WORD_USAGE = f"""
WITH {HISTOGRAM}
SELECT cluster_id, count(dist2) AS n_descriptors, count(DISTINCT file_name) AS n_images,
       coalesce(max(n), 0) AS max_in_image, coalesce(sum(dist2), 0) AS sse, sqrt(max(dist2)) AS radius
FROM codebook LEFT JOIN (assigned JOIN histogram USING (file_name, cluster_id)) USING (cluster_id) GROUP BY ALL
"""

CODEBOOK_SEPARATION = f"""
WITH {POINTS},
two AS (
    SELECT min({{'distance': sqrt({dist2("vec", "centroid")}), 'id': cluster_id}}, 2) AS best
    FROM points, codebook GROUP BY record_id, pos
),
scored AS (
    SELECT best[1].id AS cluster_id, best[2].id AS rival_id,
           if(best[2].distance = 0, 0, 1 - best[1].distance / best[2].distance) AS silhouette,
           count(*) OVER (PARTITION BY best[1].id, best[2].id) AS votes
    FROM two
)
SELECT cluster_id, count(*) AS n_descriptors, avg(silhouette) AS silhouette,
       first(rival_id ORDER BY votes DESC, rival_id) AS rival_id, max(votes) / count(*) AS rival_share
FROM scored GROUP BY ALL
"""

CLUSTER_EXEMPLARS = f"""
WITH {ASSIGNED}
SELECT cluster_id, row_number() OVER (PARTITION BY cluster_id ORDER BY dist2, file_name) AS rank, file_name, dist2
FROM (SELECT cluster_id, file_name, min(dist2) AS dist2 FROM assigned GROUP BY ALL) QUALIFY rank <= 5
"""

POORLY_DESCRIBED_IMAGES = f"""
WITH {ASSIGNED}
SELECT row_number() OVER (ORDER BY mean_error DESC, file_name) AS rank, *
FROM (SELECT file_name, count(*) AS n_descriptors, sum(dist2) / count(*) AS mean_error FROM assigned GROUP BY ALL)
QUALIFY rank <= ceil(count(*) OVER () / 100)
"""

CODEBOOK_LABEL_AGREEMENT = f"""
WITH {ASSIGNED}, {labels("super_category")},
tallies AS (
    SELECT cluster_id, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS share
    FROM assigned JOIN labels ON {base_name("file_name")} = image_path GROUP BY cluster_id, label
)
SELECT cluster_id, cluster_size, count(label) AS n_labels, avg(n / cluster_size) AS cluster_purity,
       first(label ORDER BY n DESC, label) AS top_label, max(share) AS top_share,
       sum(share * log2(1 / share)) AS entropy
FROM (SELECT cluster_id, count(*) AS cluster_size FROM assigned GROUP BY ALL) LEFT JOIN tallies USING (cluster_id)
GROUP BY ALL
"""

VISUAL_WORD_COOCCURRENCE = f"""
WITH {HISTOGRAM}, counted AS (SELECT *, count(*) OVER (PARTITION BY cluster_id) AS users FROM histogram)
SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, count(*) AS n_images,
       count(*) * any_value(all_images) / any_value(a.users * b.users) AS lift
FROM archive, counted AS a JOIN counted AS b USING (file_name) WHERE a.cluster_id < b.cluster_id GROUP BY ALL
"""

PRUNE_CODEBOOK = f"""
WITH {HISTOGRAM},
words AS (
    SELECT cluster_id, count(n) AS n_images, coalesce(sum(n), 0)::BIGINT AS size_before,
        CASE WHEN 2 * count(n) > any_value(all_images) THEN 'stop'
             WHEN 100 * count(n) < any_value(all_images) THEN 'rare' ELSE 'kept' END AS status
    FROM archive, codebook LEFT JOIN histogram USING (cluster_id) GROUP BY cluster_id
),
kept AS (SELECT cluster_id, centroid FROM codebook JOIN words USING (cluster_id) WHERE status = 'kept')
SELECT cluster_id, n_images, status, size_before, count(pos) AS size_after
FROM words LEFT JOIN ({nearest_centre_sql("points", "kept", "record_id, pos")}) USING (cluster_id) GROUP BY ALL
"""
