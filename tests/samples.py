"""Builders for small, synthetic test inputs."""

import io
import json
import struct
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixlex.schemas import CODEBOOK_SCHEMA, DESCRIPTORS_SCHEMA

POINTS_SCHEMA = "record_id long, pos int, file_name string, vec array<double>"
HISTORY_SCHEMA = "run_id long, iteration int, cluster_id long, centroid array<double>, images array<string>, loss double"

EXAMPLE_IMAGES = {
    "img/a.jpg": [(0, 0), (0, 2), (10, 0)],
    "img/b.jpg": [(3, 1), (10, 2)],
    "img/c.jpg": [(20, 20), (22, 20)],
}
EXAMPLE_DOCUMENT = {
    "images": {1: "a.jpg", 2: "b.jpg", 3: "c.jpg", 4: "d.jpg"},
    "categories": {
        1: ("animal", "cat"),
        2: ("animal", "dog"),
        3: ("person", "person"),
        4: ("vehicle", "car"),
    },
    "annotations": [(1, 1), (1, 1), (1, 2), (1, 3), (2, 2), (3, 4), (3, 99)],
}


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a two-partition DataFrame backed by the JVM, so that evaluating it starts no Python task."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema).coalesce(2)


def to_floats(values) -> list[float]:
    return [float(value) for value in values]


def descriptor(*leading: float) -> list[float]:
    """Return the given values zero-padded to 128 dimensions."""
    return to_floats(leading) + [0.0] * (128 - len(leading))


def points(spark: SparkSession, images: dict) -> DataFrame:
    rows = [
        (record_id, pos, name, to_floats(vector))
        for record_id, (name, vectors) in enumerate(images.items())
        for pos, vector in enumerate(vectors)
    ]
    return make_df(spark, rows, POINTS_SCHEMA)


def make_descriptors_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, DESCRIPTORS_SCHEMA)


def codebook(spark: SparkSession, centroids: dict) -> DataFrame:
    return make_df(
        spark,
        [
            (cluster_id, to_floats(centroid))
            for cluster_id, centroid in centroids.items()
        ],
        CODEBOOK_SCHEMA,
    )


def histogram(
    spark: SparkSession, images: dict, key_ddl: str = "file_name string"
) -> DataFrame:
    """Build a histogram DataFrame from each image's word counts, or from its set of words with a count of 1 each."""
    rows = [
        (name, int(word), int(words[word]) if isinstance(words, dict) else 1)
        for name, words in images.items()
        for word in words
    ]
    return make_df(spark, rows, f"{key_ddl}, cluster_id long, n long")


def document(
    images: dict | None = None,
    categories: dict | None = None,
    annotations: list | None = None,
) -> str:
    return json.dumps(
        {
            "images": [
                {"id": key, "file_name": name} for key, name in (images or {}).items()
            ],
            "categories": [
                {"id": key, "supercategory": s, "name": n}
                for key, (s, n) in (categories or {}).items()
            ],
            "annotations": [
                {"image_id": image, "category_id": category}
                for image, category in annotations or []
            ],
        },
        indent=1,
    )


def generate_image(seed: int, height: int = 96, width: int = 120) -> np.ndarray:
    """Generate a grayscale image of random ellipses and rectangles."""
    rng = np.random.default_rng(seed)
    y, x = np.indices((height, width))
    gray = 100.0 + 0.3 * x
    for shape_index in range(30):
        dx = np.abs(x - rng.uniform(0, width)) / rng.uniform(3, 10)
        dy = np.abs(y - rng.uniform(0, height)) / rng.uniform(3, 10)
        gray[(np.hypot(dx, dy) if shape_index % 2 else np.maximum(dx, dy)) < 1] = (
            rng.uniform(20, 235)
        )
    return gray.clip(0, 255).astype(np.uint8)


def png(pixels: np.ndarray, palette: np.ndarray | None = None, depth: int = 8) -> bytes:
    """Encode pixels as a PNG whose scanlines cycle through the five filter types."""
    pixels = np.atleast_3d(pixels).astype(int)
    height, width, channels = pixels.shape
    padded = np.pad(pixels, ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    above = padded[:-1, 1:]
    upper_left = padded[:-1, :-1]
    dist_left = abs(above - upper_left)
    dist_above = abs(left - upper_left)
    dist_upper_left = abs(left + above - 2 * upper_left)
    paeth = np.argmin([dist_left, dist_above, dist_upper_left], axis=0).choose(
        [left, above, upper_left]
    )
    residuals = [
        (pixels - predictor).astype(np.uint8)
        for predictor in (0, left, above, (left + above) // 2, paeth)
    ]
    scanlines = b"".join(
        bytes([row % 5]) + residuals[row % 5][row].tobytes() for row in range(height)
    )

    color_type = {1: 0, 2: 4, 3: 2, 4: 6}[channels] if palette is None else 3
    compressed = zlib.compress(scanlines)
    buffer = io.BytesIO()
    chunks = [
        (b"IHDR", struct.pack(">IIBBBBB", width, height, depth, color_type, 0, 0, 0))
    ]
    chunks += [] if palette is None else [(b"PLTE", palette.tobytes())]
    buffer.write(b"\x89PNG\r\n\x1a\n")
    for chunk_type, body in [
        *chunks,
        (b"IDAT", compressed[:7]),
        (b"IDAT", compressed[7:]),
        (b"IEND", b""),
    ]:
        buffer.write(
            struct.pack(">I", len(body))
            + chunk_type
            + body
            + struct.pack(">I", zlib.crc32(chunk_type + body))
        )
    return buffer.getvalue()


def reencode(
    spark: SparkSession,
    content: bytes,
    format: str,
    progressive: bool = False,
    restarts: int = 0,
) -> bytes:
    """Re-encode an image in the given format using the JVM's ImageIO writer."""
    jvm = spark._jvm
    image_io = jvm.javax.imageio.ImageIO
    image = image_io.read(jvm.java.io.ByteArrayInputStream(content))
    output = jvm.java.io.ByteArrayOutputStream()
    writer = image_io.getImageWritersByFormatName(format).next()

    def invoke(target, base_class: str, method_name: str, *args):
        """Invoke a method by reflection on the public base class, since the JDK does not export its implementations."""
        methods = jvm.java.lang.Class.forName(base_class).getMethods()
        method = next(
            m
            for m in methods
            if m.getName() == method_name and m.getParameterCount() == len(args)
        )
        java_args = spark.sparkContext._gateway.new_array(
            jvm.java.lang.Object, len(args)
        )
        for index, arg in enumerate(args):
            java_args[index] = arg
        return method.invoke(target, java_args)

    write_param = invoke(writer, "javax.imageio.ImageWriter", "getDefaultWriteParam")
    metadata = None
    if progressive:
        invoke(write_param, "javax.imageio.ImageWriteParam", "setProgressiveMode", 1)
    if restarts:
        image_type = jvm.javax.imageio.ImageTypeSpecifier(image)
        native_format = "javax_imageio_jpeg_image_1.0"
        metadata = invoke(
            writer,
            "javax.imageio.ImageWriter",
            "getDefaultImageMetadata",
            image_type,
            write_param,
        )
        tree = invoke(
            metadata, "javax.imageio.metadata.IIOMetadata", "getAsTree", native_format
        )
        restart_node = jvm.javax.imageio.metadata.IIOMetadataNode("dri")
        restart_node.setAttribute("interval", str(restarts))
        tree.getLastChild().insertBefore(
            restart_node, tree.getLastChild().getFirstChild()
        )
        invoke(
            metadata,
            "javax.imageio.metadata.IIOMetadata",
            "setFromTree",
            native_format,
            tree,
        )
    stream = jvm.javax.imageio.stream.MemoryCacheImageOutputStream(output)
    invoke(writer, "javax.imageio.ImageWriter", "setOutput", stream)
    iio_image = jvm.javax.imageio.IIOImage(image, jvm.java.util.ArrayList(), metadata)
    invoke(writer, "javax.imageio.ImageWriter", "write", None, iio_image, write_param)
    stream.close()
    return bytes(output.toByteArray())
