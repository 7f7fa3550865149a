"""Parsing of JSON annotation documents into catalogs of images, categories and annotated objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    format_string,
    from_json,
    get,
    inline,
    lit,
    md5,
    schema_of_variant,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from pixlex.schemas import ANNOTATION_BODY_SCHEMA

# Required fields for the entries of each top-level array in a document.
REQUIRED_FIELDS = {
    "images": ("id", "file_name"),
    "categories": ("id", "supercategory", "name"),
    "annotations": ("image_id", "category_id"),
}
TEXT_FIELDS = ("file_name", "supercategory", "name")
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_annotations(documents: DataFrame) -> DataFrame:
    """Parse the JSON in ``body`` into ``images``, ``categories`` and ``annotations``, preserving other columns.

    Entries missing a required field are dropped and counted in ``n_dropped``. If the body is not exactly
    one well-formed object matching the schema, ``loaded`` is false and all three arrays are empty.
    """
    # Spark's parser stops after the first value, so wrap the body in an array to detect trailing text.
    # The surrounding sentinels hold the body's hash, so a body that closes the array early cannot forge them.
    sentinel = format_string('{"seal": "%s"}', md5("body"))
    envelope = concat(
        lit('{"values": ['),
        sentinel,
        lit(","),
        col("body"),
        lit(","),
        sentinel,
        lit("]}"),
    )
    # The parser would coerce any value to a string, whereas a variant preserves the original JSON type.
    fields = ANNOTATION_BODY_SCHEMA.replace("string", "variant")
    schema = f"`values` array<struct<{fields}, seal string>>, unreadable string"
    # explode() prevents the optimizer from inlining from_json into every expression that uses its result.
    parsed = documents.withColumn(
        "_json", explode(array(from_json(envelope, schema, STRICT_JSON_OPTIONS)))
    )
    header, body, footer = (get("_json.values", i) for i in range(3))
    is_envelope_valid = (
        (size("_json.values") == 3)
        & (header["seal"] == md5("body"))
        & (footer["seal"] == header["seal"])
    )
    text_arrays = [
        body[name][field]
        for name, fields in REQUIRED_FIELDS.items()
        for field in fields
        if field in TEXT_FIELDS
    ]
    has_type_mismatch = exists(
        flatten(array_compact(array(*text_arrays))),
        lambda value: ~_has_type(value, "STRING", "VOID"),
    )
    is_valid = (
        is_envelope_valid
        & col("_json.unreadable").isNull()
        & body.isNotNull()
        & ~has_type_mismatch.eqNullSafe(True)
    )
    parsed = parsed.withColumn("loaded", explode(array(coalesce(is_valid, lit(False)))))

    raw_entries = {
        name: coalesce(when(col("loaded"), body[name]), array())
        for name in REQUIRED_FIELDS
    }
    valid_entries = {
        name: _filter_complete_entries(raw_entries[name], fields)
        for name, fields in REQUIRED_FIELDS.items()
    }
    num_dropped = sum(
        size(raw_entries[name]) - size(valid_entries[name]) for name in REQUIRED_FIELDS
    )
    typed_columns = {
        field.name: valid_entries[field.name].cast(field.dataType)
        for field in StructType.fromDDL(ANNOTATION_BODY_SCHEMA)
    }
    return parsed.withColumns(
        {**typed_columns, "n_dropped": num_dropped.cast("long")}
    ).drop("_json")


def _has_type(value: Column, *types: str) -> Column:
    return schema_of_variant(value).isin(*types)


def _filter_complete_entries(entries: Column, fields: tuple[str, ...]) -> Column:
    def is_complete(entry: Column) -> Column:
        all_present = lit(True)
        for field in fields:
            all_present &= (
                _has_type(entry[field], "STRING")
                if field in TEXT_FIELDS
                else entry[field].isNotNull()
            )
        return all_present

    return F.filter(entries, is_complete)


def build_load_report(parsed: DataFrame, key: str) -> DataFrame:
    """Return the ``status`` and the loaded and dropped entry counts for each document, identified by ``key``."""
    status = when(col("loaded"), "loaded").otherwise("rejected")
    counts = [size(name).cast("long").alias(f"n_{name}") for name in REQUIRED_FIELDS]
    return parsed.select(key, status.alias("status"), *counts, "n_dropped")


def image_catalog(parsed: DataFrame) -> DataFrame:
    """Return the distinct (``image_id``, ``image_path``) rows across all documents."""
    return parsed.select(inline("images")).toDF("image_id", "image_path").distinct()


def category_catalog(parsed: DataFrame) -> DataFrame:
    """Return the distinct (``category_id``, ``super_category``, ``category_name``) rows across all documents."""
    entries = parsed.select(inline("categories"))
    return entries.toDF("category_id", "super_category", "category_name").distinct()


def annotation_pairs(parsed: DataFrame) -> DataFrame:
    """Return one (``image_id``, ``category_id``) row per annotated object."""
    return parsed.select(inline("annotations"))


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate (``image_id``, ``category_id``) pairs."""
    return pairs.select("image_id", "category_id").distinct()


def extract_image_records(parsed: DataFrame) -> DataFrame:
    """Return one record per document (``doc_id``, ``delivered_at``) and ``image_id`` listed in its ``images``.

    ``names`` and ``category_ids`` hold the image's file names and annotated categories in that document, both
    deduplicated and sorted ascending. Duplicate deliveries of a document count once.
    """
    document_keys = ["doc_id", "delivered_at"]
    # Zip the two arrays to read both in a single pass over the documents.
    entries = parsed.select(
        *document_keys, inline(arrays_zip("images", "annotations"))
    ).selectExpr(
        *document_keys,
        "stack(2, images.id, images.file_name, NULL, annotations.image_id, NULL, annotations.category_id) "
        "AS (image_id, name, category_id)",
    )
    records = entries.groupBy(*document_keys, "image_id").agg(
        sort_array(collect_set("name")).alias("names"),
        sort_array(collect_set("category_id")).alias("category_ids"),
    )
    return records.filter(size("names") > 0)
