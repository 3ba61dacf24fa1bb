"""Per-task computations on one tile of a co-occurrence matrix; see ``cooccurrence``."""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from orecart.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

COSINE_SUMS = ("product", "left_square", "right_square")
NEIGHBOUR_SUMS = ("neighbours", "weight", "weighted")

_SORTED_AT_ONCE = 1 << 18


class CooccurrenceChunk(NamedTuple):
    """A bounded chunk of co-occurrences (two entries sharing a basket). An item pair never spans multiple chunks.

    For each co-occurrence, ``left`` and ``right`` are the indices of the entries with the smaller and larger item,
    and ``pair`` is an index into ``keys``, which identify the chunk's distinct item pairs.
    """

    left: np.ndarray
    right: np.ndarray
    pair: np.ndarray
    keys: np.ndarray


class Tile:
    """Entries from Parquet payloads as flat arrays. ``side`` is -1 or 1 for the two blocks, or 0 on a diagonal tile.

    Payloads are read one column at a time, so at most one payload's baskets and items are held fully decoded.
    """

    def __init__(self, payloads: pa.Table, cooccurrences_per_chunk: int):
        self._labels = payloads.select(["block", "lot", "side"]).to_pylist()
        self._parcels = [
            _open_parquet_bytes(payload) for payload in payloads["entries"]
        ]
        self._bounds = np.cumsum(
            [0, *(payload.metadata.num_rows for payload in self._parcels)],
            dtype=np.int32,
        )
        self._items = pc.unique(
            pa.chunked_array([pc.unique(column) for column in self._parts("item")])
        ).sort()
        self._item = self._joined(map(self._codes, self._parts("item")))
        column_names = self._parcels[0].schema.names
        self._value, self._known, self._chance, self._drawn = (
            (
                self._joined(column.to_numpy() for column in self._parts(name))
                if name in column_names
                else None
            )
            for name in ("value", "known", "chance", "drawn")
        )
        self._meetings_in_memory = cooccurrences_per_chunk

    def pair_sums(
        self, names: Sequence[str], at_least: float = -math.inf
    ) -> Iterator[pa.RecordBatch]:
        """Yield the named sums for each item pair whose first sum meets the ``at_least`` threshold."""
        for chunk in self._meetings():
            sums = self._sums(names, chunk)
            mask = sums[0] >= at_least
            codes = np.divmod(chunk.keys[mask], len(self._items))
            columns = [*map(self._items.take, codes), *(total[mask] for total in sums)]
            yield pa.record_batch(columns, names=["left", "right", *names])

    def neighbour_sums(self, pair_totals: pa.Table | None = None) -> pa.Table:
        """Compute the neighbour count, total weight and weighted sum within this tile for each ``wanted`` entry.

        Weights are cosine similarities, computed from ``pair_totals`` if given and otherwise from this tile's
        entries. Returns one serialized partial result per payload, to be combined by ``merge_neighbour_means``.
        """
        if pair_totals is not None:
            pair_index = pd.Index(
                self._keys(
                    self._codes(pair_totals["left"]), self._codes(pair_totals["right"])
                )
            )
            global_similarity = _cosine_similarities(
                *(pair_totals[name].to_numpy() for name in COSINE_SUMS)
            )
        counts, weight_sums, weighted_sums = np.zeros((3, len(self._item)))
        for chunk in self._meetings():
            if pair_totals is None:
                similarity = _cosine_similarities(*self._sums(COSINE_SUMS, chunk))
            else:
                similarity = global_similarity[pair_index.get_indexer(chunk.keys)]
            similarity = np.maximum(similarity, 0)[chunk.pair]
            for entry, neighbour in (
                (chunk.left, chunk.right),
                (chunk.right, chunk.left),
            ):
                weight = similarity * self._known[neighbour]
                np.add.at(counts, entry, np.sign(weight))
                np.add.at(weight_sums, entry, weight)
                np.add.at(weighted_sums, entry, weight * self._value[neighbour])
        partials = []
        for label, payload, start in zip(self._labels, self._parcels, self._bounds):
            # Every entry appears in its block's diagonal tile, so only that tile emits the identifying columns.
            names = ["place"] if label["side"] else ["place", "basket", "item", "value"]
            wanted = np.flatnonzero(_read_column(payload, "wanted").to_numpy())
            sums = {
                name: total[start + wanted]
                for name, total in zip(
                    NEIGHBOUR_SUMS, (counts, weight_sums, weighted_sums)
                )
            }
            partial = pa.table(
                {name: _read_column(payload, name).take(wanted) for name in names}
                | sums
            )
            partials.append(
                {
                    "block": label["block"],
                    "lot": label["lot"],
                    "sums": _to_parquet_bytes(partial),
                }
            )
        return pa.Table.from_pylist(partials)

    def _parts(self, name: str) -> Iterator[pa.ChunkedArray]:
        return (_read_column(payload, name) for payload in self._parcels)

    def _joined(self, arrays: Iterator[np.ndarray]) -> np.ndarray:
        """Concatenate one array per payload, consuming them lazily so they are not all in memory at once."""
        first = next(arrays)
        result = np.empty(self._bounds[-1], first.dtype)
        for start, array in zip(self._bounds, chain([first], arrays)):
            result[start : start + len(array)] = array
        return result

    def _codes(self, items: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(items, self._items).to_numpy()

    def _keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * len(self._items) + right

    def _sums(self, names: Sequence[str], chunk: CooccurrenceChunk) -> list[np.ndarray]:
        left, right, pair, _ = chunk
        x, y = self._value[left], self._value[right]
        weights = (
            np.ones(len(pair))
            if self._known is None
            else self._known[left] & self._known[right]
        )
        if self._chance is not None:
            weights = weights / np.maximum(self._chance[left], self._chance[right])
        factors = {
            "baskets": (1.0,),
            "product": (x, y),
            "left_square": (x, x),
            "right_square": (y, y),
        }
        return [
            np.bincount(pair, math.prod(factors[name], start=weights)) for name in names
        ]

    def _runs(self) -> Iterator[np.ndarray]:
        """Yield three rows per lot: one block's entry indices, and the start and stop of each entry's partner range.

        Entries are sorted by basket and item, so an entry's partners form a contiguous range in the other block.
        """
        payload_indices = {
            (label["lot"], label["side"]): i for i, label in enumerate(self._labels)
        }
        for (lot, side), current in sorted(payload_indices.items()):
            if side <= 0 and (other := payload_indices.get((lot, -side))) is not None:
                baskets, other_baskets = (
                    _read_column(self._parcels[i], "basket").to_numpy()
                    for i in (current, other)
                )
                entries = np.arange(self._bounds[current], self._bounds[current + 1])
                start, stop = (
                    self._bounds[other] + other_baskets.searchsorted(baskets, end)
                    for end in ("left", "right")
                )
                yield np.array(
                    [entries, start if side else entries + 1, stop], np.int32
                )

    def _meetings(self) -> Iterator[CooccurrenceChunk]:
        entries, start, stop = np.hstack([np.empty((3, 0), np.int32), *self._runs()])
        partner_lookup = (
            None
            if self._drawn is None
            else self._sampled_partners(entries, start, stop)
        )
        partner_counts = np.subtract(stop, start, out=stop)
        for chunk in self._chunks(entries, partner_counts):
            counts = partner_counts[chunk]
            entry_indices = np.repeat(entries[chunk], counts)
            partner_indices = np.repeat(
                start[chunk] - (np.cumsum(counts, dtype=np.int32) - counts), counts
            )
            partner_indices += np.arange(len(partner_indices), dtype=np.int32)
            partner_indices = (
                partner_indices
                if partner_lookup is None
                else partner_lookup[partner_indices]
            )
            # A single hot item can exceed the chunk size, so split oversized chunks again by partner item.
            for subchunk in (
                self._chunks(partner_indices)
                if len(partner_indices) > 2 * self._meetings_in_memory
                else [slice(None)]
            ):
                entry = entry_indices[subchunk].astype(np.intp)
                partner = partner_indices[subchunk].astype(np.intp)
                is_ordered = self._item[entry] < self._item[partner]
                left = np.where(is_ordered, entry, partner)
                right = np.where(is_ordered, partner, entry)
                yield CooccurrenceChunk(
                    left,
                    right,
                    *pd.factorize(self._keys(self._item[left], self._item[right])),
                )

    def _sampled_partners(
        self, entries: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Return all indices followed by the sampled ones, remapping unsampled entries' ranges in place to the latter."""
        all_indices = np.arange(len(self._item), dtype=np.int32)
        is_unsampled = ~self._drawn[entries]
        sampled_offsets = np.cumsum(np.append(False, self._drawn), dtype=np.int32)
        for bound in (start, stop):
            bound[is_unsampled] = (
                len(all_indices) + sampled_offsets[bound[is_unsampled]]
            )
        return np.append(all_indices, all_indices[self._drawn])

    def _chunks(
        self, entries: np.ndarray, partner_counts: np.ndarray | int = 1
    ) -> Iterator[np.ndarray]:
        """Partition indices into ``entries`` by item, so each chunk's co-occurrences roughly fit the memory budget.

        Entries are sorted in batches because sorting needs several times the memory of its input.
        """
        partner_counts = np.broadcast_to(partner_counts, entries.shape)
        item_totals = np.zeros(len(self._items))
        batches = [
            slice(start, start + _SORTED_AT_ONCE)
            for start in range(0, len(entries), _SORTED_AT_ONCE)
        ]
        for batch in batches:
            item_totals += np.bincount(
                self._item[entries[batch]], partner_counts[batch], len(item_totals)
            )
        _, item_to_chunk = np.unique(
            (np.cumsum(item_totals) - item_totals) // self._meetings_in_memory,
            return_inverse=True,
        )
        chunk_sizes = np.bincount(item_to_chunk, item_totals)
        batch_splits = []
        item_to_chunk = item_to_chunk.astype(np.min_scalar_type(len(chunk_sizes)))
        for batch in batches:
            chunk_ids = item_to_chunk[self._item[entries[batch]]]
            sorted_indices = batch.start + np.argsort(chunk_ids, kind="stable").astype(
                np.int32
            )
            batch_splits.append(
                np.split(
                    sorted_indices,
                    np.cumsum(np.bincount(chunk_ids, minlength=len(chunk_sizes))),
                )
            )
        return (
            np.concatenate([splits[chunk_id] for splits in batch_splits])
            for chunk_id in np.flatnonzero(chunk_sizes)
        )


def pack_block_payloads(
    lot: pa.Table, mask_columns: Sequence[str], num_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Serialize the entries of one block and lot for each ``other`` block, skipping baskets with no item in that block.

    ``mask_columns`` hold 64-bit masks of the blocks in each entry's basket. Bits are reused if blocks outnumber them.
    """
    lot = lot.sort_by([("basket", "ascending"), ("item", "ascending")])
    label = {name: lot[name][0].as_py() for name in ("block", "lot")}
    entries = lot.drop_columns([*label, *mask_columns])
    bitmasks = [lot[name].to_numpy() for name in mask_columns]
    if "wanted" in entries.column_names:
        entries = entries.append_column(
            "place", pa.array(np.arange(len(lot), dtype=np.int32))
        )
    for other in range(num_blocks):
        has_block = (bitmasks[other // 64 % len(bitmasks)] >> other % 64 & 1).astype(
            bool
        )
        if has_block.any():
            yield pa.RecordBatch.from_pylist(
                [
                    label
                    | {
                        "other": other,
                        "entries": _to_parquet_bytes(entries.filter(has_block)),
                    }
                ]
            )


def merge_neighbour_means(partials: Iterable[pa.RecordBatch]) -> pa.Table:
    """Merge all tiles' partial sums into ``neighbours`` and ``mean`` for the ``wanted`` entries of one block and lot."""
    totals = np.zeros((len(NEIGHBOUR_SUMS), 0))
    for partial in (
        _open_parquet_bytes(payload).read(use_threads=False)
        for batch in partials
        for payload in batch["sums"]
    ):
        indices = partial["place"].to_numpy()
        if (pad_width := indices.max(initial=-1) + 1 - totals.shape[1]) > 0:
            totals = np.pad(totals, [(0, 0), (0, pad_width)])
        for total, name in zip(totals, NEIGHBOUR_SUMS):
            total[indices] += partial[name].to_numpy()
        if "basket" in partial.column_names:
            entries = partial
    counts, weight_sums, weighted_sums = totals[:, entries["place"].to_numpy()]
    mean = pa.array(
        weighted_sums / np.where(counts > 0, weight_sums, 1), mask=counts == 0
    )
    estimates = {"neighbours": counts.astype(np.int64), "mean": mean}
    return pa.table(
        {name: entries[name] for name in ("basket", "item", "value")} | estimates
    )


def _to_parquet_bytes(table: pa.Table) -> bytes:
    """Serialize a table to compact Parquet, delta-encoding sorted columns and dictionary-encoding repeated values."""
    encodings = {
        name: "DELTA_BINARY_PACKED"
        for name in table.column_names
        if name in ("basket", "place")
    }
    dict_columns = [
        name
        for name in table.column_names
        if name in ("item", "value", "chance", "neighbours")
    ]
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=dict_columns,
        column_encoding=encodings,
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def _open_parquet_bytes(payload: pa.BinaryScalar) -> pq.ParquetFile:
    return pq.ParquetFile(pa.BufferReader(payload.as_buffer()))


def _read_column(parquet_file: pq.ParquetFile, name: str) -> pa.ChunkedArray:
    return parquet_file.read([name], use_threads=False)[name]


def _cosine_similarities(
    product: np.ndarray, left_square: np.ndarray, right_square: np.ndarray
) -> np.ndarray:
    norm_product = np.sqrt(left_square * right_square)
    return np.divide(
        product, norm_product, out=np.zeros_like(norm_product), where=norm_product > 0
    )
