"""Pack token ids as little-endian unsigned 32-bit integers and cache the encodings of frequent text pieces."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from procedure_costs.llm.hashing import hash_strings
from procedure_costs.llm.workers import get_string_buffers

ID_BYTES = 4
ID_TYPE = "<u4"
MAX_CACHE_BYTES = 48 << 20

# Maps each string in an array to its packed token ids.
EncodeFn = Callable[[pa.Array], pa.Array]


def pack_ids(id_lists: Sequence[Sequence[int]]) -> pa.Array:
    """Pack each list of token ids into one binary value."""
    list_array = pa.array(id_lists, pa.list_(pa.uint32()))
    return pack_flat_ids(list_array.values.to_numpy(), list_array.offsets.to_numpy())


def pack_flat_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the `ids` between each pair of consecutive `offsets` into one binary value."""
    buffers = [
        None,
        pa.py_buffer((offsets * ID_BYTES).astype(np.int32)),
        pa.py_buffer(ids.astype(ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = get_string_buffers(packed)
    return pa.ListArray.from_arrays(
        (offsets // ID_BYTES).astype(np.int32), data.view("<i4")
    )


def encode_pieces(pieces: pa.ListArray, encode: EncodeFn) -> pa.Array:
    """Return the packed token ids for each list of pieces, encoding each distinct piece once."""
    dict_array = pieces.flatten().dictionary_encode()
    piece_ids = encode(dict_array.dictionary).take(dict_array.indices)
    return pc.binary_join(pa.ListArray.from_arrays(pieces.offsets, piece_ids), b"")


class EncodingCache:
    """Caches up to `max_bytes` of `encode` results for arrays of distinct strings.

    Entries are looked up by hash and then compared in full, so collisions affect performance but
    not correctness. When full, the cache evicts its newer half, since frequent words appear early.
    """

    def __init__(self, encode: EncodeFn, max_bytes: int = MAX_CACHE_BYTES):
        self._encode, self._max_bytes = encode, max_bytes
        self._pieces = pa.array([""])
        self._ids = encode(self._pieces)
        self._hashes = hash_strings(self._pieces)
        self._entries = np.zeros(1, np.int32)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        hashes = hash_strings(pieces)
        order = np.argsort(hashes)
        hashes = hashes[order]
        pieces = pieces.take(order).cast(pa.string())
        positions = np.searchsorted(self._hashes, hashes)
        entries = self._entries.take(positions, mode="clip")
        misses = np.flatnonzero(pc.not_equal(self._pieces.take(entries), pieces))
        if len(misses):
            entries[misses] = len(self._pieces) + np.arange(len(misses))
            self._ids = pa.concat_arrays([self._ids, self._encode(pieces.take(misses))])
            self._pieces = pa.concat_arrays([self._pieces, pieces.take(misses)])
            self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
            self._entries = np.insert(self._entries, positions[misses], entries[misses])
        entries_in_input_order = np.empty_like(entries)
        entries_in_input_order[order] = entries
        ids = self._ids.take(entries_in_input_order)
        while (
            self._pieces.nbytes + self._ids.nbytes > self._max_bytes
            and len(self._pieces) > 1
        ):
            self._keep_first(len(self._pieces) // 2)
        return ids

    def _keep_first(self, count: int) -> None:
        keep_mask = self._entries < count
        self._hashes, self._entries = self._hashes[keep_mask], self._entries[keep_mask]
        self._pieces, self._ids = self._pieces[:count], self._ids[:count]
