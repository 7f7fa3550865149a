"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from pixlex.plans.collection_sql import (
    ASSIGNED,
    DOCUMENTS,
    POINTS,
    QUERY_HISTOGRAM,
    VALID_FEATURES,
    base_name,
    means,
    nearest_centre_sql,
)
from pixlex.plans.labels_sql import CATEGORY_IDS

STREAM_DESCRIPTOR_INTAKE = f"""
SELECT file_name, extracted_at::DATE AS day, len(kept) AS n_descriptors, list_sum(flatten(kept)) AS value_sum
FROM (SELECT DISTINCT file_name, extracted_at, {VALID_FEATURES} AS kept FROM image_descriptors)
WHERE file_name IS NOT NULL AND len(kept) > 0
"""

_RECORD_HISTOGRAMS = f"{ASSIGNED}, records AS (SELECT record_id, cluster_id, file_name, count(*) AS n FROM assigned GROUP BY ALL)"

STREAM_RANKED_CLUSTERS = f"""
WITH {_RECORD_HISTOGRAMS}
SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY n DESC, cluster_id) AS rank FROM records
"""

STREAM_STANDING_SEARCHES = f"""
WITH {_RECORD_HISTOGRAMS}, {QUERY_HISTOGRAM}
SELECT query_id, record_id, file_name,
       sum(least(asked.n, held.n)) / (max(asked.size + held.size) - sum(least(asked.n, held.n))) AS overlap
FROM (SELECT *, sum(n) OVER (PARTITION BY query_id) AS size FROM query_histogram) AS asked
JOIN (SELECT *, sum(n) OVER (PARTITION BY record_id) AS size FROM records) AS held USING (cluster_id)
GROUP BY ALL HAVING overlap >= 0.25
"""

STREAM_DAILY_CODEBOOK_FIT = f"""
WITH {ASSIGNED}
SELECT day, cluster_id, count(*) AS n_descriptors, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share,
       avg(dist2) AS mean_error
FROM (SELECT *, extracted_at::DATE AS day FROM assigned) WHERE day IS NOT NULL GROUP BY day, cluster_id
"""

STREAM_LABEL_IMAGE_FILES = f"""
WITH {DOCUMENTS}
SELECT path, doc_id, {CATEGORY_IDS}
FROM image_files JOIN listings ON {base_name("path")} = image_path LEFT JOIN objects USING (doc_id, image_id)
GROUP BY ALL
"""


def _weekly_update_sql(number: int) -> str:
    return f"""
    batch_{number} AS (SELECT * FROM weeks WHERE week = {number}),
    centres_{number} AS ({means(f"given_{number}")}),
    given_{number + 1} AS MATERIALIZED (
        SELECT * FROM given_{number}
        UNION ALL
        SELECT cluster_id, vec FROM ({nearest_centre_sql(f"batch_{number}", f"centres_{number}", "record_id, pos")})
    )"""


STREAM_ONLINE_CODEBOOK = f"""
WITH {POINTS},
weeks AS (
    SELECT *, CASE WHEN extracted_at >= '2024-03-22' THEN 3 WHEN extracted_at >= '2024-03-15' THEN 2
                   WHEN extracted_at >= '2024-03-08' THEN 1 ELSE 0 END AS week
    FROM points
),
given_0 AS (SELECT cluster_id, centroid AS vec FROM codebook),
{",".join(map(_weekly_update_sql, range(4)))}
SELECT cluster_id, centroid, cluster_size - 1 AS n_descriptors FROM ({means("given_4")})
"""
