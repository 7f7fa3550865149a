"""DuckDB SQL for the analyses of annotation documents and label lists."""

from pixlex.plans.collection_sql import DOCUMENTS, base_name, labels, pieces

IMAGE_LABEL_FACTS = f"WITH {DOCUMENTS} SELECT * FROM facts"

BUILD_LABEL_TABLES = f"""
WITH {DOCUMENTS}
SELECT image_path,
       string_agg(super_category, ',' ORDER BY category_id, category_name, super_category) AS super_category,
       string_agg(category_name, ',' ORDER BY category_id, category_name, super_category) AS category_name
FROM facts GROUP BY image_path
"""

LOAD_ANNOTATION_DOCUMENTS = f"""
WITH {DOCUMENTS}
SELECT doc_id, if(loaded, 'loaded', 'rejected') AS status,
       len(images) AS n_images, len(categories) AS n_categories, len(annotations) AS n_annotations,
       coalesce(len(listed.images), 0) + coalesce(len(listed.categories), 0)
           + coalesce(len(listed.annotations), 0) - n_images - n_categories - n_annotations AS n_dropped
FROM documents
"""

AUDIT_ANNOTATIONS = f"""
WITH {DOCUMENTS}
SELECT 'unknown_image' AS problem, image_id::VARCHAR AS subject, count(*) AS n
FROM pairs ANTI JOIN image_catalog USING (image_id) GROUP BY image_id
UNION ALL
SELECT 'unknown_category', category_id::VARCHAR, count(*)
FROM pairs ANTI JOIN category_catalog USING (category_id) GROUP BY category_id
UNION ALL
SELECT 'image_conflict', image_id::VARCHAR, count(*) FROM image_catalog GROUP BY image_id HAVING count(*) > 1
UNION ALL
SELECT 'category_conflict', category_id::VARCHAR, count(*)
FROM category_catalog GROUP BY category_id HAVING count(*) > 1
UNION ALL
SELECT 'shared_name', image_path, count(*) FROM image_catalog GROUP BY image_path HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'unannotated_image', image_id::VARCHAR, 1 FROM image_catalog ANTI JOIN pairs USING (image_id)
UNION ALL
SELECT 'unlisted_file', path, 1 FROM image_files ANTI JOIN image_catalog ON {base_name("path")} = image_path
"""

CATEGORY_FREQUENCIES = f"""
WITH {DOCUMENTS},
per_image AS (
    SELECT category_id, image_id, count(*) AS n FROM objects SEMI JOIN image_catalog USING (image_id) GROUP BY ALL
)
SELECT category_id, super_category, category_name, coalesce(sum(n), 0)::BIGINT AS n_objects,
       count(n) AS n_images, coalesce(max(n), 0) AS max_per_image
FROM category_catalog LEFT JOIN per_image USING (category_id) GROUP BY ALL
"""

CATEGORY_IDS = "list_sort(list_distinct(list(category_id))) AS category_ids"

MERGE_LABEL_DELIVERIES = f"""
WITH {DOCUMENTS},
winners AS (
    SELECT * FROM listings
    QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY delivered_at DESC, doc_id DESC, image_path) = 1
)
SELECT image_id, doc_id, image_path, {CATEGORY_IDS}
FROM winners LEFT JOIN objects USING (doc_id, image_id) GROUP BY ALL
"""

READ_LABEL_MAP = f"""
SELECT *, len(labels) AS n_labels FROM (SELECT image_path, {pieces("super_category")} AS labels FROM label_lists)
"""

CATEGORY_COOCCURRENCE = f"""
WITH {labels("category_name", distinct=True)},
counted AS (SELECT *, count(*) OVER (PARTITION BY label) AS users FROM labels)
SELECT a.label AS label_a, b.label AS label_b, count(*) AS n_images,
       count(*) / (any_value(a.users + b.users) - count(*)) AS jaccard
FROM counted AS a JOIN counted AS b USING (image_path) WHERE a.label < b.label GROUP BY ALL
"""
