"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.words import in_chunks

#: How a byte-level vocabulary of this kind splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def definition_of(vocabulary_file: str) -> str:
    """The full definition of a vocabulary lies beside its ranks."""
    return os.path.splitext(vocabulary_file)[0] + ".json"


@cache
def encoding(vocabulary_file: str) -> tiktoken.Encoding:
    """Tokenizer for a byte-level vocabulary stored as ranks, one per line.

    Its special tokens are those of the definition, if there is one.
    """
    with open(vocabulary_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    special = {}
    if os.path.exists(definition_of(vocabulary_file)):
        with open(definition_of(vocabulary_file), encoding="utf-8") as file:
            special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding(vocabulary_file, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@cache
def defined_tokenizer(vocabulary_file: str) -> tokenizers.Tokenizer:
    """Slower tokenizer with the same ids, for texts of any shape."""
    return tokenizers.Tokenizer.from_file(definition_of(vocabulary_file))


def token_ids(text: str, vocabulary_file: str) -> np.ndarray:
    """Ids of a whole text; the string of a special token is that token."""
    try:
        return encoding(vocabulary_file).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # the split pattern gives up on about a million white-space characters in a row
        return np.array(defined_tokenizer(vocabulary_file).encode(text, add_special_tokens=False).ids, np.uint32)


class FirstFit:
    """Tournament tree over the room left in bins.

    Each inner node holds the larger room of its two children, so the first
    bin with enough room is found, and updated, in a walk of the tree's height.
    """

    def __init__(self, bins: int, capacity: int) -> None:
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Put an item into the first bin that has room for it; return the bin."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        room[node] -= size
        bin_ = node - self.leaves
        while node > 1:
            node //= 2
            larger = max(room[2 * node], room[2 * node + 1])
            if room[node] == larger:
                break
            room[node] = larger
        return bin_


def pack(sizes: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Cut items and put the pieces into bins: (item, start, length, bin, offset).

    Items are cut into full bins and a rest. The rests are placed by first-fit
    decreasing. Then the emptiest bins are emptied piece by piece, cut where
    needed, into the gaps of the others, so only one bin of the result has a gap.
    """
    out, rests, bins = [], [], 0
    for item, size in enumerate(sizes):
        full = size // capacity
        out += [(item, i * capacity, capacity, bins + i, 0) for i in range(full)]
        bins += full
        if size % capacity:
            rests.append((size % capacity, item, full * capacity))
    rests.sort(key=lambda r: (-r[0], r[1]))
    tree = FirstFit(len(rests), capacity)
    held: dict[int, list[tuple[int, int, int]]] = {}
    for size, item, start in rests:
        held.setdefault(tree.place(size), []).append((item, start, size))
    filled = {b: sum(p[2] for p in pieces) for b, pieces in held.items()}
    order = sorted((b for b in held if filled[b] < capacity), key=lambda b: (-filled[b], b))
    into, last = 0, len(order) - 1
    while into < last:
        target, source = order[into], order[last]
        gap = capacity - filled[target]
        if not gap:
            into += 1
            continue
        item, start, size = held[source].pop()
        moved = min(gap, size)
        held[target].append((item, start + size - moved, moved))
        if moved < size:
            held[source].append((item, start, size - moved))
        filled[target] += moved
        filled[source] -= moved
        if not held[source]:
            del held[source]
            last -= 1
    for pieces in held.values():
        offset = 0
        for item, start, size in pieces:
            out.append((item, start, size, bins, offset))
            offset += size
        bins += 1
    return out


PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, vocabulary_file: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = 1024, end_id: int = 0,
                   group_pieces: int = 4096) -> DataFrame:
    """Token ids of all documents, cut and packed into sequences of ``capacity``.

    Every document is its token ids and ``end_id``, cut into pieces of at most
    ``capacity``. Pieces, not documents, are dealt at random into groups, and
    each group is packed on its own by first-fit decreasing. So a group holds
    at most about ``group_pieces`` times ``capacity`` ids however long the
    documents are, and one sequence per group, at most, isn't full.

    Returns one row per piece: ``id_col``, ``start`` (ids of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. A null or
    empty text is its end id. Repeated rows are packed as often as they occur;
    a null id stays null. An empty table gives no piece. Other columns of
    ``docs`` aren't read. ``vocabulary_file`` holds the ranks of a byte-level
    vocabulary, by default ``byte_bpe_50k.tiktoken`` in the folder
    TOKENIZER_DIR; its ids equal those of ``byte_bpe_50k.json`` beside it, at a
    fraction of the time. That file also names the special tokens and encodes
    the texts that the faster way can't.
    """
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    # ids travel as 16-bit numbers where they fit
    dtype = "<u2" if max(encoding(vocabulary_file).n_vocab, end_id) <= 1 << 16 else "<u4"

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, 2, 1 << 22):
            row, start, total, pieces = [], [], [], []
            for i, text in enumerate(batch.column(2).to_pylist()):
                ids = np.append(token_ids(text or "", vocabulary_file), end_id).astype(dtype)
                for at in range(0, len(ids), capacity):
                    row.append(i)
                    start.append(at)
                    total.append(len(ids))
                    pieces.append(ids[at:at + capacity].tobytes())
            row = pa.array(row, pa.int64())
            yield pa.record_batch([batch.column(0).take(row), batch.column(1).take(row), pa.array(start, pa.int64()),
                                   pa.array(total, pa.int64()), pa.array(pieces, pa.binary())],
                                  ["row", "id", "start", "doc_tokens", "ids"])

    def pack_group(rows: pa.Table) -> pa.Table:
        ids = [np.frombuffer(x, dtype) for x in rows["ids"].to_pylist()]
        item, start, size, bin_, offset = np.array(pack([len(x) for x in ids], capacity), np.int64).T
        pieces = [ids[i][a:a + n].astype("<u4").tobytes() for i, a, n in zip(item, start, size)]
        whole = rows.select(["id", "start", "doc_tokens"]).take(pa.array(item))
        return pa.table({"id": whole["id"], "start": whole["start"].to_numpy() + start, "length": size,
                         "ids": pa.array(pieces, pa.binary()), "doc_tokens": whole["doc_tokens"],
                         "sequence_id": (rows["pack"][0].as_py() << 32) + bin_, "offset": offset})

    text = F.col(text_col).cast("string")
    # a token is about four bytes; were each a single byte, groups would be four times as large
    pieces = docs.agg(F.count("*") + F.coalesce(F.sum(F.octet_length(text)), F.lit(0)) / (4 * capacity)).first()[0]
    groups = max(1, round(pieces / group_pieces))
    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text.alias("text"))
            .mapInArrow(tokenize, f"row long, id {id_type}, start long, doc_tokens long, ids binary")
            .select(F.pmod(F.xxhash64("row", "start"), F.lit(groups)).alias("pack"), "id", "start", "doc_tokens", "ids")
            .groupBy("pack").applyInArrow(pack_group, f"id {id_type}, {PIECES}")
            .withColumnRenamed("id", id_col))
