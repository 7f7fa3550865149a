"""Explicit schemas for the stored tables. Schema inference is not used."""

DESCRIPTOR_DIM = 128

IMAGES_SCHEMA = "path string, content binary"
IMAGE_FILES_SCHEMA = "path string, modified_at timestamp_ntz, content binary"
DESCRIPTORS_SCHEMA = "record_id long, file_name string, extracted_at timestamp_ntz, features array<array<double>>"
QUERIES_SCHEMA = "query_id long, wanted_category string, features array<array<double>>"
VECTOR_LINES_SCHEMA = "line string"

CODEBOOK_SCHEMA = "cluster_id long, centroid array<double>"
SNAPSHOT_SCHEMA = (
    "cluster_id long, centroid array<double>, images array<string>, loss string"
)
STORED_RUNS_SCHEMA = f"run_id long, snapshot_dir string, {SNAPSHOT_SCHEMA}"
PROJECTION_SCHEMA = "component long, loadings array<double>"

ANNOTATION_DOCS_SCHEMA = "doc_id long, delivered_at timestamp_ntz, body string"
ANNOTATION_BODY_SCHEMA = (
    "images array<struct<id: long, file_name: string>>, "
    "categories array<struct<id: long, supercategory: string, name: string>>, "
    "annotations array<struct<image_id: long, category_id: long>>"
)
LABEL_FACTS_SCHEMA = "image_id long, category_id long, super_category string, category_name string, image_path string"
LABEL_LISTS_SCHEMA = "image_path string, super_category string, category_name string"

VISUAL_REPORT_SCHEMA = "run_id long, iteration int, cluster_id long, component1 double, component2 double, cluster_size long"
ANALYSIS_REPORT_SCHEMA = (
    "run_id long, iteration int, cluster_id long, loss double, cluster_purity double"
)
