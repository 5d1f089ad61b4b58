"""PNG and JPEG decoding in the executor JVMs, using Java's ImageIO.

Spark's image data source uses the same decoder, but only reads files and skips some of them.
``PictureDecoder.java`` exposes the decoder for binary columns.
"""

from pyspark.sql import Column, SparkSession

from deckvision.jvm import new_instance

DECODED_IMAGE_SCHEMA = (
    "file_format string, height int, width int, channels int, pixels binary"
)


def decode_image(path: Column, content: Column) -> Column:
    """Decode image bytes into a ``DECODED_IMAGE_SCHEMA`` struct.

    Returns null for empty, truncated, corrupt or non-image content. The format is detected from the
    magic bytes. Pixels are 8-bit values in row, column, channel order, with palette indices expanded
    to colours. An image that does not fit in memory raises an error that includes ``path``.
    """
    sc = SparkSession.active().sparkContext
    decoder = new_instance(sc, __package__, "PictureDecoder").asFunction(
        DECODED_IMAGE_SCHEMA
    )
    return Column(decoder.apply(sc._jvm.PythonUtils.toSeq([path._jc, content._jc])))
