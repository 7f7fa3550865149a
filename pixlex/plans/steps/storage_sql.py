"""DuckDB SQL for the expected output of each reader and writer."""

from pixlex.plans.collection_sql import (
    ASSIGNED,
    DOCUMENTS,
    HISTOGRAM,
    HISTORY,
    UPDATED_CENTROIDS,
    VALID_FEATURES,
    VECTOR_LINES,
)
from pixlex.plans.images_sql import PACK_IMAGE_FILES
from pixlex.plans.labels_sql import IMAGE_LABEL_FACTS
from pixlex.plans.steps.reporting_sql import PROJECT_CENTROIDS, VISUAL_REPORT

READ_IMAGES = PACK_IMAGE_FILES

READ_IMAGE_PACK = """
SELECT path, octet_length(bytes) AS n_bytes, sha256(bytes) AS sha256
FROM (SELECT path, coalesce(content, ''::BLOB) AS bytes FROM image_files)
"""

WRITE_IMAGE_PACK = f"""
SELECT regexp_replace(path, '/?[^/]*$', '') AS folder, count(*) AS n_files, sum(n_bytes)::BIGINT AS n_bytes
FROM ({READ_IMAGE_PACK}) GROUP BY ALL
"""

WRITE_DESCRIPTORS = (
    f"SELECT file_name, len({VALID_FEATURES}) AS n_descriptors FROM image_descriptors"
)

READ_DESCRIPTORS = (
    "SELECT record_id, file_name, len(features) AS n_entries FROM image_descriptors"
)

READ_TEXT_VECTORS = f"WITH {VECTOR_LINES} SELECT * FROM parsed"

WRITE_SNAPSHOT = (
    f"WITH {HISTOGRAM} SELECT 0 AS iteration, cluster_id, file_name, n FROM histogram"
)

READ_CODEBOOK = f"WITH {UPDATED_CENTROIDS} SELECT cluster_id, centroid FROM moved"

READ_HISTORY = f"WITH {HISTORY} SELECT * EXCLUDE (images) FROM history"

READ_ANNOTATIONS = f"""
WITH {DOCUMENTS}
SELECT doc_id, list_transform(images, lambda e: e.id) AS image_ids,
       list_transform(categories, lambda e: e.id) AS category_ids,
       list_transform(annotations, lambda e: e.image_id) AS annotated_image_ids
FROM documents WHERE loaded
"""

WRITE_LABEL_TABLES = IMAGE_LABEL_FACTS

PCA_MODEL_IO = PROJECT_CENTROIDS

REPORT_IO = VISUAL_REPORT

WRITE_SEARCH_RESULTS = f"""
WITH {ASSIGNED}
SELECT day, row_number() OVER (PARTITION BY day ORDER BY n DESC, cluster_id) AS rank,
       '(' || cluster_id || ', ' || n || ')' AS line
FROM (SELECT extracted_at::DATE AS day, cluster_id, count(*) AS n FROM assigned GROUP BY ALL)
"""

OVERWRITE_OUTPUT = (
    f"WITH {HISTORY} SELECT run_id, iteration, cluster_id, cluster_size FROM final"
)

REGISTER_VIEWS = """
SELECT 'images' AS view_name, count(*) AS n_rows, sum(len(features))::BIGINT AS n_entries FROM image_descriptors
UNION ALL
SELECT 'IterationSummary', count(*), sum(len(images))::BIGINT FROM cluster_snapshots
"""
