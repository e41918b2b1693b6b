"""Lossless compression for large payloads exchanged between tasks."""

import numpy as np
import pyarrow as pa

CODEC = "zstd"
SIZE_BYTES = 4


def compress_buffer(data: bytes | np.ndarray) -> bytes:
    """Compress a flat buffer and prefix it with its uncompressed size."""
    buffer = pa.py_buffer(data)
    return buffer.size.to_bytes(SIZE_BYTES) + pa.compress(buffer, CODEC, asbytes=True)


def decompress_buffer(payload: bytes | pa.Scalar) -> np.ndarray:
    """Decompress the output of ``compress_buffer`` into a byte array."""
    buffer = (
        payload.as_buffer() if isinstance(payload, pa.Scalar) else pa.py_buffer(payload)
    )
    size = int.from_bytes(buffer[:SIZE_BYTES].to_pybytes())
    return np.frombuffer(pa.decompress(buffer[SIZE_BYTES:], size, CODEC), np.uint8)


def pack_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers, byte-shuffling them first so that small values compress well."""
    return compress_buffer(values.astype("<i4").view(np.uint8).reshape(-1, 4).T.ravel())


def unpack_ints(payload: bytes | pa.Scalar) -> np.ndarray:
    """Decode integers encoded by ``pack_ints``."""
    return (
        np.stack(decompress_buffer(payload).reshape(4, -1), axis=1).ravel().view("<i4")
    )


def pack_deltas(values: np.ndarray) -> bytes:
    """Delta-encode, then apply ``pack_ints``. Suits values that mostly increase in small steps."""
    return pack_ints(np.diff(values, prepend=0))


def unpack_deltas(payload: bytes | pa.Scalar) -> np.ndarray:
    """Decode integers encoded by ``pack_deltas``."""
    return np.cumsum(unpack_ints(payload), dtype=np.int32)
