"""Best-fit packing of documents into training sequences, by exact-complement hashing.

``pack_documents`` gives the sequences with their token ids. ``cut_pieces`` and ``place_pieces`` give only the plan,
for which no id need be shuffled. Pieces are dealt by hash into shards of bounded size, so every shard sees
the corpus's mix of lengths whatever its order or skew, and no two shards need to talk.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, octet_length, struct
from pyspark.sql.types import LongType, StructField, StructType

from marginbook.functions.lineage import checkpoint
from marginbook.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)
from marginbook.llm.groups import (
    GROUP_COLUMN,
    compute_group_count,
    hash_bucket,
    map_batches,
    apply_per_group,
)
from marginbook.llm.texts import select_id_and_text, iter_text_slices
from marginbook.llm.tokenizing import Encoder, read_tokenizer_json

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
SEQUENCE_SCHEMA = (
    "sequence_id long, length long, ids binary, "
    "pieces array<struct<doc_id: long, piece: int, offset: long, length: long>>"
)
PLACEMENT_FIELDS = (
    StructField("sequence_id", LongType()),
    StructField("offset", LongType()),
)

# A sequence's id is its shard, followed by so many bits for its number there.
SEQUENCE_BITS = 32


def pack_documents(
    documents: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_path: str | None = None,
    pieces_per_shard: int = 8_000,
) -> DataFrame:
    """The training sequences of ``doc_id, text`` rows; see ``cut_pieces`` for odd rows. Ids are shuffled once.

    Returns ``sequence_id``, ``length``, the ``ids``, and the ``pieces`` by which to mask attention between documents.
    Shards are sized for one token per byte, the most there can be, so nothing is tokenized just to count it.
    """
    most_pieces = (
        select_id_and_text(documents)
        .agg(F.sum(floor(octet_length("text") / capacity) + 1))
        .first()[0]
    )
    shards = compute_group_count(most_pieces, pieces_per_shard)

    def assemble(shard: pa.Table) -> dict:
        pieces = _pack_shard(shard, capacity)
        sequences, (tokens, bounds) = pieces[
            "sequence_id"
        ].to_numpy(), from_binary_array(pieces["ids"], np.uint32)
        runs = find_run_offsets(sequences)
        records = (
            pieces.select(["doc_id", "piece", "offset", "length"])
            .to_struct_array()
            .combine_chunks()
        )
        return {
            "sequence_id": sequences[runs[:-1]],
            "length": np.diff(bounds[runs]),
            "ids": to_binary_array(bounds[runs], tokens),
            "pieces": to_list_array(runs, records),
        }

    dealt = _assign_shards(
        tokenize_and_split(documents, capacity, end_id, tokenizer_path), shards
    )
    return apply_per_group(dealt, shards, assemble, SEQUENCE_SCHEMA)


def tokenize_and_split(
    documents: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows, append ``end_id``, and cut those that exceed a sequence.

    Returns ``doc_id, piece, start, length, ids``, with the ids as little-endian unsigned 32-bit numbers.
    Only a document's first piece may be shorter than ``capacity``. A null or empty text is one piece that
    holds just ``end_id``. Each row is cut by itself, so null and repeated ids stay, and no rows give none.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer_json(tokenizer_path)
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        encoder = Encoder(definition.value)
        for doc_ids, texts in iter_text_slices(batches):
            tokens, bounds = encoder.encode(texts)
            yield _build_piece_batch(
                doc_ids,
                np.insert(tokens, bounds[1:], end_id),
                np.diff(bounds) + 1,
                capacity,
            )

    return map_batches(select_id_and_text(documents), cut, PIECE_SCHEMA)


def assign_to_sequences(
    pieces: DataFrame, capacity: int = 1024, pieces_per_shard: int = 30_000
) -> DataFrame:
    """Add ``sequence_id`` and a gapless ``offset`` to ``doc_id, piece, length`` rows, keeping other columns.

    Only what the rows carry is shuffled, so a plan without ``ids`` is cheap. Pieces of equal length are
    placed in order of ``doc_id`` and ``piece``, and repeated rows are each placed. Earlier ``sequence_id`` and
    ``offset`` columns are replaced. A length that is null or outside 1 to ``capacity`` is an error.
    """
    kept = checkpoint(pieces.drop(*(field.name for field in PLACEMENT_FIELDS)))
    shards = compute_group_count(kept.count(), pieces_per_shard)
    schema = StructType([*kept.schema, *PLACEMENT_FIELDS])
    return apply_per_group(
        _assign_shards(kept, shards),
        shards,
        lambda shard: _pack_shard(shard, capacity),
        schema,
    )


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each length: first exact fills, then best fit for what is left.

    Where short pieces are scarce, spending three on one gap can leave the rest without fillers. So gaps
    are filled by up to three pieces, or by up to two or one if that needs fewer sequences in all.
    """
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
    layouts = min(
        (_build_layouts(lengths, capacity, fillers) for fillers in (3, 2, 1)), key=len
    )
    slots = np.array([length for layout in layouts for length in layout], np.int64)
    layout_bounds = lengths_to_offsets([len(layout) for layout in layouts])
    filled = lengths_to_offsets(slots)
    sequences = offsets_to_row_indices(layout_bounds)
    offsets = filled[:-1] - filled[layout_bounds[sequences]]
    slot_of = np.empty(len(lengths), np.int64)
    slot_of[np.argsort(lengths, kind="stable")] = np.argsort(slots, kind="stable")
    return sequences[slot_of], offsets[slot_of]


class LengthIndex:
    """How many pieces of each length are left, and a hash index from a sum to the lengths that make it.

    A bucket of the index is filled when its sum is first asked for. Stock only ever falls, so a
    combination that has run out is dropped from its bucket for good.
    """

    def __init__(self, lengths: np.ndarray, capacity: int):
        self._capacity = capacity
        self._left = np.bincount(lengths, minlength=capacity + 1).tolist()
        self._index: dict[tuple[int, int], list[int]] = {}

    def exact_fills(self, fillers: int = 3) -> Iterator[tuple[int, ...]]:
        """Consume full sequences: a piece and the single, pair or triple that is exactly its gap.

        Single complements go first, as no packing is ever the worse for them. Then the longest pieces,
        which have the fewest ways to be filled, choose first.
        """
        for sizes in ((0, 1), range(2, fillers + 1)):
            for length in range(self._capacity, 0, -1):
                for size in sizes:
                    while self._left[length] and (
                        layout := self._with(length, self._capacity, size + 1)
                    ):
                        times = min(
                            self._left[member] // layout.count(member)
                            for member in layout
                        )
                        for member in layout:
                            self._left[member] -= times
                        yield from [layout] * times

    def remaining(self) -> list[int]:
        return [length for length, count in enumerate(self._left) for _ in range(count)]

    def _with(self, longest: int, total: int, size: int) -> tuple[int, ...] | None:
        """So many available lengths that add up to the total and of which this one is the longest."""
        if size == 1:
            return (longest,) if longest == total else None
        self._left[longest] -= 1
        rest = self._complement(total - longest, size - 1, longest)
        self._left[longest] += 1
        return rest and (longest, *rest)

    def _complement(self, gap: int, size: int, limit: int) -> tuple[int, ...] | None:
        """So many available lengths up to the limit that fill the gap, as equal as can be to spare short pieces."""
        if (size, gap) not in self._index:
            self._index[size, gap] = list(
                range(max(1, -(-gap // size)), gap - size + 2)
            )
        bucket, place = self._index[size, gap], 0
        while place < len(bucket) and (longest := bucket[place]) <= limit:
            if self._left[longest] and (found := self._with(longest, gap, size)):
                return found
            if longest < limit:
                del bucket[place]
            else:
                place += (
                    1  # The caller holds a piece of this length, and may hand it back.
                )
        return None


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Longest first, put each length into the fullest sequence that still has room for it."""
    layouts = []
    rooms = []
    with_room = defaultdict(list)
    for length in sorted(lengths, reverse=True):
        tightest = bisect_left(rooms, length)
        if tightest == len(rooms):
            room, layout = capacity, []
            layouts.append(layout)
        else:
            room = rooms.pop(tightest)
            layout = with_room[room].pop()
        layout.append(length)
        insort(rooms, room - length)
        with_room[room - length].append(layout)
    return layouts


def _assign_shards(pieces: DataFrame, shards: int) -> DataFrame:
    return pieces.select(
        hash_bucket(shards, "doc_id", "piece", "length"), struct("*").alias("row")
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """A shard's pieces with their sequences and offsets, and in that order."""
    rows = pa.Table.from_struct_array(shard["row"])
    by_id = pc.sort_indices(
        rows, [("doc_id", "ascending"), ("piece", "ascending")]
    ).to_numpy()
    sequences, offsets = pack_lengths(
        rows["length"].fill_null(0).to_numpy()[by_id], capacity
    )
    by_place = np.lexsort((offsets, sequences))
    numbered = sequences[by_place] + (shard[GROUP_COLUMN][0].as_py() << SEQUENCE_BITS)
    placed = rows.take(by_id[by_place]).append_column("sequence_id", pa.array(numbered))
    return placed.append_column("offset", pa.array(offsets[by_place]))


def _build_layouts(
    lengths: np.ndarray, capacity: int, fillers: int
) -> list[Sequence[int]]:
    stock = LengthIndex(lengths, capacity)
    return [
        *stock.exact_fills(fillers),
        *best_fit_decreasing(stock.remaining(), capacity),
    ]


def _build_piece_batch(
    doc_ids: pa.Array, tokens: np.ndarray, totals: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-totals // capacity)
    owner = offsets_to_row_indices(lengths_to_offsets(counts))
    piece = concat_ranges(np.zeros_like(counts), counts)
    end = totals[owner] - (counts[owner] - 1 - piece) * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(owner),
            "piece": piece.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(lengths_to_offsets(end - start), tokens),
        }
    )
