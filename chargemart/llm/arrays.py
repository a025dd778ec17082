"""NumPy and Arrow helpers for Spark tasks. Variable-length sequences are stored as a flat array plus offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size exceeds ``limit`` by at most the size of their last row."""
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray, default: float
) -> np.ndarray:
    """Look up each key in ``sorted_keys`` and return its value, or ``default`` if it is missing."""
    return np.append(values, default)[find(sorted_keys, keys)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices. Only the unique values need sorting."""
    encoded = pa.array(values).dictionary_encode()
    uniques, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return uniques, inverse[encoded.indices.to_numpy()]


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each ``values[start:end]``, in constant time per span using prefix sums."""
    powers = np.cumprod(np.broadcast_to(HASH_BASE, len(values) + 1))
    prefix_sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    mod_inverse = np.uint64(pow(int(HASH_BASE), -len(values), 2**64))
    return _mix_bits(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(values) - starts]
        * mod_inverse
    )


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the 64-bit word hashes and each text's offset into them.

    Words of up to 16 bytes are read as two integers and hashed with vectorized operations, so only the few
    longer words are hashed individually.
    """
    buffer = b" ".join([b"", *texts, b" " * 16])
    in_word = np.frombuffer(buffer.translate(_IS_WORD_BYTE), bool)
    bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = bounds[::2]
    lengths = bounds[1::2] - bounds[::2]
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    head, tail = (
        uint64_view[starts + offset]
        & _LOW_BYTE_MASKS.take(lengths - offset, mode="clip")
        for offset in (0, 8)
    )
    hashes = _mix_bits(_mix_bits(head + lengths.view(np.uint64) * HASH_BASE) + tail)
    long_indices = np.flatnonzero(lengths > 16)
    hashes[long_indices] = [
        xxh3_64_intdigest(buffer[start:end])
        for start, end in bounds.reshape(-1, 2)[long_indices].tolist()
    ]
    return hashes, np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to each value in place."""
    for _ in range(2):
        values ^= values >> np.uint64(32)
        values *= HASH_BASE
    values ^= values >> np.uint64(29)
    return values


def encode_characters(
    texts: Sequence[str], encoder: Callable[[str], int], dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded characters and each text's offset. ``encoder`` is called once per distinct character."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    counts = np.bincount(code_points, minlength=1)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[counts > 0] = [
        encoder(chr(code_point)) for code_point in np.flatnonzero(counts)
    ]
    return lookup_table[code_points], lengths_to_offsets([len(text) for text in texts])


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and each list's offset. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def serialize_arrays(**arrays: np.ndarray) -> bytes:
    """Serialize named arrays to a compressed Arrow IPC stream, which Spark stores and shuffles as opaque binary."""
    batch = pa.record_batch(
        {
            name: build_list_array([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def deserialize_arrays(serialized: pa.BinaryScalar) -> dict[str, np.ndarray]:
    batch = pa.ipc.open_stream(
        serialized.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
