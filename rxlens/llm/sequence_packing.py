"""Documents packed into training sequences of a fixed length by bounded-space online best-fit.

Texts become pieces of at most ``capacity`` token ids. Each packing task then
takes its pieces as they come and puts each into the open sequence with the
least space that still holds it. Only a fixed number of sequences is open at a
time: their free spaces form a bitset, where the best fit is the lowest set bit
from the piece's length on, and the fullest sequence closes to make room.

``pack`` gives each piece its place; only a few numbers per piece are moved, and
no token ids.

Documents stored in a training order keep it with ``packed_in_order``. Each task
encodes and packs the stretch of the table that it reads and writes a sequence
out as it closes, which is at the latest when a fixed number of later ones has
begun. So no piece moves further than that, and nothing is shuffled.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxlens.llm.tokens import TextEncoder
from rxlens.llm.words import slices
from rxlens.plans.broadcast import settle

CAPACITY = 1024
# Sequences that one task holds open.
OPEN_SEQUENCES = 2048
# The last sequences begun that a piece can join when a training order is kept.
ORDERED_SEQUENCES = 64
# Closed sequences that a task hands on together.
BATCH_SEQUENCES = 1024
# Pieces that one task packs; each task leaves its open sequences partly filled.
TASK_PIECES = 1_000_000

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SEQUENCES = """sequence_id bigint, length bigint, ids binary,
    pieces array<struct<offset: bigint, doc_id: bigint, piece: int, start: bigint, length: bigint>>"""


def token_pieces(documents: DataFrame, tokenizer: bytes, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of every text, then ``end_id``, in pieces: doc_id, piece (from 0), start, length, ids.

    ``ids`` holds unsigned 32-bit integers, little-endian; ``start`` counts the
    document's ids before the piece. A document longer than ``capacity`` is cut
    so that only its first piece is shorter. A null text counts as empty and
    gives one piece that holds ``end_id`` alone. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(tokenizer)
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                rows += [(doc_id, i, start, len(ids), ids.tobytes()) for i, (start, ids) in enumerate(_cut(encode, text, end_id, capacity))]
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            names = ["doc_id", "piece", "start", "length", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names=names)

    return _texts(documents).mapInArrow(run, _PIECES)


def _texts(documents: DataFrame, *more: Column) -> DataFrame:
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)


def _cut(encode: TextEncoder, text: str | None, end_id: int, capacity: int) -> Iterator[tuple[int, array]]:
    """Where each piece of a text starts among its ids, and the piece's ids."""
    ids = encode(text or "")
    ids.append(end_id)
    start, end = 0, len(ids) % capacity or capacity
    while start < len(ids):
        yield start, ids[start:end]
        start, end = end, end + capacity


def pack(pieces: DataFrame, capacity: int = CAPACITY, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` with a place each: ``sequence_id`` (unique numbers) and ``offset`` in it, without gaps.

    ``pieces`` needs a ``length`` between 1 and ``capacity`` and should be a
    written table, for it is read twice. Pieces are dealt to tasks and ordered
    by a hash of the row, so the same rows are packed alike every time. Columns
    of the two names are replaced; an empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    tasks = -(-pieces.count() // TASK_PIECES) or 1
    place = F.xxhash64(*[F.col(f"`{c}`") for c in pieces.columns])
    dealt = pieces.select(F.struct("*").alias("row"), F.col("length").alias("size"), place.alias("order"))
    dealt = dealt.repartition(tasks, "order").sortWithinPartitions("order", "row").select("row", "size")
    schema = dealt.select("row").schema.add("bin", "long").add("offset", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = OpenSequences(capacity, open_sequences)
        for batch in batches:
            places = [opened.place(size) for size in batch.column("size").to_pylist()]
            opened.closed.clear()
            numbers, offsets = zip(*places) if places else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(numbers, pa.int64()), pa.array(offsets, pa.int64())], names=["row", "bin", "offset"]
            )

    # A task's number is the upper half of its sequences' ids.
    number = F.shiftleft(F.spark_partition_id().cast("bigint"), 40) + F.col("bin")
    return dealt.mapInArrow(run, schema).select("row.*", number.alias("sequence_id"), "offset")


class OpenSequences:
    """Sequences with room left, found by their free space: bit ``n`` of ``_spaces`` is set where one has room for ``n`` ids.

    When more than ``most`` are open, the fullest closes. With ``in_order`` the
    oldest closes instead, as soon as ``most`` later ones have begun. ``closed``
    lists the numbers of closed sequences until a caller clears it.
    """

    def __init__(self, capacity: int, most: int, in_order: bool = False):
        self._capacity, self._most, self._in_order = capacity, most, in_order
        self._spaces, self._by_space, self._opened, self._begun = 0, defaultdict(list), 0, 0
        # With an order, the space left in each open sequence.
        self._left: dict[int, int] = {}
        self.closed: list[int] = []

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that ``size`` ids go to, and their offset in it."""
        if fitting := self._spaces >> size:
            space = size + (fitting & -fitting).bit_length() - 1
            number = self._take(space, -1)
        else:
            space, number = self._capacity, self._begun
            self._begun += 1
            if (oldest := number - self._most) in self._left:
                left = self._left.pop(oldest)
                self._take(left, self._by_space[left].index(oldest))
                self.closed.append(oldest)
        left = space - size
        if left:
            self._by_space[left].append(number)
            self._spaces |= 1 << left
            self._opened += 1
            if self._in_order:
                self._left[number] = left
            elif self._opened > self._most:
                self.closed.append(self._take((self._spaces & -self._spaces).bit_length() - 1, -1))
        else:
            self._left.pop(number, None)
            self.closed.append(number)
        return number, self._capacity - space

    def _take(self, space: int, at: int) -> int:
        number = self._by_space[space].pop(at)
        if not self._by_space[space]:
            self._spaces ^= 1 << space
        self._opened -= 1
        return number


def packed_in_order(documents: DataFrame, tokenizer: bytes, end_id: int, capacity: int = CAPACITY, open_sequences: int = ORDERED_SEQUENCES) -> DataFrame:
    """The documents' token ids in sequences that keep the order of the rows: sequence_id, length, ids, pieces.

    ``documents`` has doc_id and text; other columns are ignored, and texts become
    ids as in ``token_pieces``. A table read straight from files is packed as it
    is stored, and anything else is written first. ``sequence_id`` rises in the
    order in which sequences begin.
    ``ids`` holds unsigned 32-bit integers, little-endian, and ``pieces`` lists
    what a sequence holds: offset, doc_id, piece, start and length. Rows that
    repeat a document are packed each time.
    """
    if not _is_stored(documents):
        documents = settle(_texts(documents))
    # A stored table has its order in the numbers of its files, the splits of each and their rows.
    file = F.input_file_name()
    split = F.struct(F.length(file).alias("digits"), file.alias("file"), F.input_file_block_start().alias("block"))
    numbered = Window.partitionBy(F.lit(0)).orderBy("split")
    splits = documents.select(split.alias("split")).distinct().select("split", F.row_number().over(numbered).alias("number"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, current, held, done = TextEncoder(tokenizer), None, {}, []

        def closed(numbers: Sequence[int]) -> None:
            for number in sorted(numbers):
                ids, pieces = held.pop(number)
                done.append((current, number, len(ids) // 4, bytes(ids), pieces))

        def batch_of_closed() -> pa.RecordBatch:
            found = pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
            done.clear()
            return found

        for batch in slices(batches):
            for doc_id, text, split in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "split"))):
                if split != current:
                    closed(list(held))
                    current, opened = split, OpenSequences(capacity, open_sequences, in_order=True)
                for piece, (start, ids) in enumerate(_cut(encode, text, end_id, capacity)):
                    number, offset = opened.place(len(ids))
                    data, pieces = held.setdefault(number, (bytearray(), []))
                    data += ids.tobytes()
                    pieces.append({"offset": offset, "doc_id": doc_id, "piece": piece, "start": start, "length": len(ids)})
                    closed(opened.closed)
                    opened.closed.clear()
                    if len(done) >= BATCH_SEQUENCES:
                        yield batch_of_closed()
        closed(list(held))
        yield batch_of_closed()

    texts = _texts(documents, split.alias("split"))
    fields = StructType([*texts.select("split").schema, *StructType.fromDDL(_SEQUENCES)])
    schema = to_arrow_schema(fields)
    packed = texts.mapInArrow(run, fields).join(F.broadcast(splits), "split")
    number = F.shiftleft(F.col("number").cast("bigint"), 40) + F.col("sequence_id")
    return packed.select(number.alias("sequence_id"), "length", "ids", "pieces")


def _is_stored(rows: DataFrame) -> bool:
    """Whether rows come straight from files, with the file of each known."""
    try:
        return rows.where(F.input_file_name() == "").isEmpty()
    except AnalysisException:  # several tables
        return False
