"""DuckDB SQL for the stages that transform annotation documents into label lists."""

from pixlex.plans.collection_sql import DOCUMENTS
from pixlex.plans.labels_sql import BUILD_LABEL_TABLES

IMAGE_CATALOG = f"WITH {DOCUMENTS} SELECT * FROM image_catalog"

CATEGORY_CATALOG = f"WITH {DOCUMENTS} SELECT * FROM category_catalog"

ANNOTATION_PAIRS = (
    f"WITH {DOCUMENTS} SELECT unnest(annotations, recursive := true) FROM complete"
)

DISTINCT_PAIRS = f"WITH {DOCUMENTS} SELECT * FROM pairs"

JOIN_CATEGORIES = (
    f"WITH {DOCUMENTS} SELECT * FROM pairs JOIN category_catalog USING (category_id)"
)

IMAGE_LABELS = (
    f"WITH {DOCUMENTS} SELECT image_path, super_category, category_name FROM facts"
)

SUPER_CATEGORY_LISTS = f"SELECT image_path, super_category FROM ({BUILD_LABEL_TABLES})"

CATEGORY_LISTS = f"SELECT image_path, category_name FROM ({BUILD_LABEL_TABLES})"
