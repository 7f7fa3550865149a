"""DuckDB SQL for the exact image grouping queries."""

from pixlex.plans.collection_sql import HISTOGRAM

_SIMILARITY_EDGES = f"""{HISTOGRAM},
sized AS (SELECT *, count(*) OVER (PARTITION BY file_name) AS size FROM histogram QUALIFY size >= 10),
links AS (
    SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized AS a JOIN sized AS b USING (cluster_id)
    GROUP BY file_a, file_b, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
)"""

SIMILAR_IMAGE_PAIRS = (
    f"WITH {_SIMILARITY_EDGES} SELECT * FROM links WHERE file_a < file_b"
)

SCENE_GROUPS = f"""
WITH RECURSIVE {_SIMILARITY_EDGES},
reach(file_name, reached) AS (
    SELECT DISTINCT file_name, file_name FROM histogram
    UNION
    SELECT file_name, file_b FROM reach JOIN links ON reached = file_a
)
SELECT file_name, min(reached) AS scene, count(*) AS scene_size FROM reach GROUP BY ALL
"""
