"""Build contact sheets: pages of restored images tiled in a grid."""

import math
import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmill.constants import HEIGHT, WIDTH
from inkmill.functions.arrow import OutputSchema, matrix_to_list_array, map_tables
from inkmill.functions.features import restore_pixel_matrix
from inkmill.operators.batching import assign_chunks, require_positive
from inkmill.operators.numbering import number_rows
from inkmill.sources.files import PlannedFiles, put_file
from inkmill.sources.workspace import Workspace

# Padding, in pixels, around each image on a sheet.
PADDING = 2


def build_contact_sheets(
    samples: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    page_size: int = 100,
    per_row: int = 10,
) -> DataFrame:
    """Tile each group's images, sorted by ``order``, into pages of ``page_size`` images.

    Returns one row per page with ``page_no``, ``n_images``, ``height``, ``width`` and ``sheet``
    (the pixels in row-major order). A task holds one page at a time, regardless of group size.
    """
    require_positive(page_size=page_size, per_row=per_row)
    keys = [*by, "page_no"]
    numbered = number_rows(samples.select(*by, *order, "image"), by, order)
    pages = assign_chunks(numbered, page_size, "page_no").select(*keys, "slot", "image")
    output_schema = OutputSchema(
        pages, keys, "n_images INT, height INT, width INT, sheet ARRAY<INT>"
    )

    def render_page(page: pa.Table) -> pa.Table:
        sheet = _tile_images(
            restore_pixel_matrix(page.sort_by("slot")["image"]), per_row
        )
        return output_schema.summarize(
            page,
            {
                "n_images": [page.num_rows],
                "height": [sheet.shape[0]],
                "width": [sheet.shape[1]],
                "sheet": matrix_to_list_array(sheet.reshape(1, -1)),
            },
        )

    return pages.groupBy(*keys).applyInArrow(render_page, output_schema.schema)


def write_png_files(
    sheets: DataFrame, by: Sequence[str], workspace: Workspace
) -> PlannedFiles:
    """Build a write plan with one greyscale PNG file per sheet.

    The file listing has the columns of ``sheets``, with the ``file`` path instead of the pixels.
    """
    partition_path = "".join(f"{key}=%s/" for key in by)
    root = workspace.root
    with_paths = sheets.withColumn(
        "file", F.format_string(f"{partition_path}page-%010d.png", *by, "page_no")
    )
    output_schema = OutputSchema(
        with_paths, [name for name in sheets.columns if name != "sheet"], "file STRING"
    )

    def write_pages(pages: pa.Table) -> Iterator[pa.Table]:
        for page, sheet in zip(pages.drop_columns("sheet").to_pylist(), pages["sheet"]):
            pixels = sheet.values.to_numpy().reshape(page["height"], page["width"])
            put_file(f"{root}/{page['file']}", _encode_png(pixels))
        yield output_schema.extend(pages, {"file": pages["file"]})

    path_pattern = partition_path.replace("%s", "[^/]*") + "page-[0-9]+[.]png"
    return PlannedFiles(
        workspace,
        path_pattern,
        with_paths.select("file"),
        map_tables(with_paths, write_pages, output_schema),
    )


def _encode_png(pixels: np.ndarray) -> bytes:
    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            len(data).to_bytes(4)
            + chunk_type
            + data
            + zlib.crc32(chunk_type + data).to_bytes(4)
        )

    # 8-bit greyscale. Each scanline is prefixed with filter type 0 (no filtering).
    header = struct.pack(">2I5B", pixels.shape[1], pixels.shape[0], 8, 0, 0, 0, 0)
    scanlines = np.pad(np.clip(pixels, 0, 255).astype(np.uint8), ((0, 0), (1, 0)))
    chunks = [
        (b"IHDR", header),
        (b"IDAT", zlib.compress(scanlines.tobytes(), 3)),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(encode_chunk(*chunk) for chunk in chunks)


def _tile_images(images: np.ndarray, per_row: int) -> np.ndarray:
    cell_height = HEIGHT + PADDING
    cell_width = WIDTH + PADDING
    n_rows = math.ceil(len(images) / per_row)
    n_columns = min(len(images), per_row)
    sheet = np.zeros(
        (PADDING + cell_height * n_rows, PADDING + cell_width * n_columns), images.dtype
    )
    for i, image in enumerate(images):
        top = PADDING + cell_height * (i // per_row)
        left = PADDING + cell_width * (i % per_row)
        sheet[top : top + HEIGHT, left : left + WIDTH] = image.reshape(HEIGHT, WIDTH)
    return sheet
