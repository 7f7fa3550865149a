"""DuckDB SQL for the feature extraction stages that do not decode images."""

from pixlex.plans.descriptors_sql import FLATTEN_DESCRIPTORS

COUNT_IMAGES = "SELECT count(*) AS n_images FROM image_files"

EXPLODE_DESCRIPTORS = FLATTEN_DESCRIPTORS
