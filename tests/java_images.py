"""Read and write TIFF files with Java ImageIO, as an independent reference for our decoder."""

import struct

import numpy as np
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException


def _create_reader(spark, content):
    java = spark._jvm.java
    imageio = spark._jvm.javax.imageio
    reader = imageio.ImageIO.getImageReadersByFormatName("tiff").next()
    reader.setInput(
        imageio.stream.MemoryCacheImageInputStream(
            java.io.ByteArrayInputStream(content)
        )
    )
    return reader


def compression(spark, content):
    """Return the compression code of the first page."""
    metadata = _create_reader(spark, content).getImageMetadata(0)
    tags = spark._jvm.javax.imageio.plugins.tiff.TIFFDirectory.createFromMetadata(
        metadata
    )
    return tags.getTIFFField(259).getAsInt(0)


def _has_complete_page_chain(content):
    """Check that the IFD chain ends with a zero offset. ImageIO stops silently when a file is truncated."""
    byte_order = "<" if content.startswith(b"II") else ">"
    ifd_pointer_offset = 4
    try:
        while ifd_offset := struct.unpack_from(
            f"{byte_order}I", content, ifd_pointer_offset
        )[0]:
            ifd_pointer_offset = (
                ifd_offset
                + 2
                + 12 * struct.unpack_from(f"{byte_order}H", content, ifd_offset)[0]
            )
    except struct.error:
        return False
    return True


def read_pages(spark, content):
    """Return the pages as [row, column, sample] arrays, or None if the file cannot be decoded to byte samples."""
    try:
        reader = _create_reader(spark, content)
        rasters = [
            reader.read(page).getRaster() for page in range(reader.getNumImages(True))
        ]
        pages = [
            (raster.getDataBuffer().getData(), raster.getHeight(), raster.getWidth())
            for raster in rasters
        ]
    except (Py4JError, PySparkException):
        return None
    if (
        not pages
        or not _has_complete_page_chain(content)
        or not all(isinstance(data, bytes | bytearray) for data, _, _ in pages)
    ):
        return None
    return [
        np.frombuffer(data, np.uint8).reshape(height, width, -1)
        for data, height, width in pages
    ]


def write_pages(spark, pages, compression):
    """Encode greyscale or colour [row, column, sample] arrays as a TIFF with the given compression."""
    java, javax = spark._jvm.java, spark._jvm.javax
    content = java.io.ByteArrayOutputStream()
    stream = javax.imageio.stream.MemoryCacheImageOutputStream(content)
    writer = javax.imageio.ImageIO.getImageWritersByFormatName("tiff").next()
    writer.setOutput(stream)
    write_params = writer.getDefaultWriteParam()
    write_params.setCompressionMode(javax.imageio.ImageWriteParam.MODE_EXPLICIT)
    write_params.setCompressionType(compression)
    writer.prepareWriteSequence(None)
    image_cls = java.awt.image.BufferedImage
    for page in pages:
        height, width, samples = page.shape
        image = image_cls(
            width,
            height,
            image_cls.TYPE_BYTE_GRAY if samples == 1 else image_cls.TYPE_3BYTE_BGR,
        )
        image.getRaster().setDataElements(0, 0, width, height, page.tobytes())
        writer.writeToSequence(javax.imageio.IIOImage(image, None, None), write_params)
    writer.endWriteSequence()
    stream.close()
    return bytes(content.toByteArray())
