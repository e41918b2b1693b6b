"""Test helper for measuring the shuffle write size of Spark jobs."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path


def measure_shuffle_bytes(spark, action: Callable[[], object]) -> int:
    """Return the total bytes of new shuffle files left on disk by ``action`` in local mode."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    sizes_before = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in sizes_before
    )
