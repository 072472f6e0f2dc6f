"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Text is split into these pieces before byte pairs are merged (the public GPT-2 pattern; white
#: space at the end has an alternative of its own, which needs no backtracking).
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
)
#: White space in runs of this many characters is cut off before the pattern sees it.
LONG_RUN = 100_000
LONG_SPACE = re.compile(rf"[^\S\x1c-\x1f]{{{LONG_RUN},}}")


class OpenWindows:
    """Windows that still have room, in a segment tree indexed by remaining capacity.

    A node of the tree counts the open windows below it, so the tightest
    window with enough room is found in as many steps as the tree is high.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, n: int) -> None:
        at = self.leaves + room
        while at:
            self.count[at] += n
            at >>= 1

    def put(self, window: int, room: int) -> None:
        if room:
            self.windows[room].append(window)
            self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the tightest window with room for ``length``, and its room."""
        count, at = self.count, self.leaves + length
        while not count[at]:
            while at & 1:  # a right child: what is roomier lies beyond its parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at + (not count[2 * at])
        room = at - self.leaves
        self._add(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The window of each length and its offset there, the longest placed first."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, opened = OpenWindows(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        window[i], offset[i] = found[0], capacity - found[1]
        tree.put(found[0], found[1] - length)
    return window, offset


def _bytes_of_symbols() -> dict[str, int]:
    """The printable symbol of every byte in byte-level vocabularies, turned round."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def _encoder(vocabulary: dict[str, int]):
    import tiktoken

    symbols = _bytes_of_symbols()
    ranks = {bytes(symbols[c] for c in token): rank for token, rank in vocabulary.items()}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _token_ids(encoder, text: str, special: dict[str, int]) -> np.ndarray:
    """The ids of a text, in which the strings of ``special`` tokens have their own ids."""
    if not any(token in text for token in special):
        return _ordinary_ids(encoder, text)
    longest_first = sorted(special, key=len, reverse=True)
    parts = re.split(f"({'|'.join(map(re.escape, longest_first))})", text)
    return np.concatenate(
        [np.array([special[x]], np.uint32) if at % 2 else _ordinary_ids(encoder, x) for at, x in enumerate(parts)]
    )


def _ordinary_ids(encoder, text: str) -> np.ndarray:
    """The ids of a text without special tokens. Very long runs of white space, for which the pattern's
    backtracking runs out of stack, are cut where the pattern would cut them: before
    their last character, which belongs to what follows.
    """
    cuts = [0]
    if len(text) >= LONG_RUN:
        for run in LONG_SPACE.finditer(text):
            cuts += [run.start(), run.end() - (run.end() < len(text))]
    parts = [encoder.encode_to_numpy(text[a:b], disallowed_special=()) for a, b in zip(cuts, [*cuts[1:], len(text)])]
    return np.concatenate(parts)


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 2048,
    end_id: int = 1,
    block_tokens: int = 8_000_000,
) -> DataFrame:
    """Pack every document into sequences of at most ``window`` token ids.

    A document is the ids of its whole text and then ``end_id``. Whole windows
    are cut from its start as long as it fills them; what is left goes, longest
    first, to the open sequence that it fills best. A task packs its documents
    in blocks of about ``block_tokens`` ids, which bounds its memory; nothing
    is shuffled.

    Returns a row per piece: ``doc_id``, ``start`` (ids of the document before
    the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the
    sequence) and ``ids`` (little-endian unsigned 32-bit integers). A null or
    empty text is the end id alone. Repeated rows are packed as often as they
    occur. Strings of the file's added tokens in a text become these tokens' ids.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library whose
    merges stand in the order of their ids. It is read once, by the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = json.load(file)
    special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    vocabulary = {k: v for k, v in tokenizer["model"]["vocab"].items() if k not in special}
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            *(T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def packed(keys: list[pa.Array], texts: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        total = np.array([len(x) for x in texts], np.int64)
        pieces = -(-total // window)
        doc = np.repeat(np.arange(len(texts)), pieces)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
        length = np.minimum(total[doc] - start, window)
        full = length == window
        sequence, offset = np.zeros(len(doc), np.int64), np.zeros(len(doc), np.int64)
        sequence[~full], offset[~full] = best_fit_decreasing(length[~full], window)
        shared_ones = int(sequence[~full].max()) + 1 if (~full).any() else 0
        sequence[full] = shared_ones + np.arange(full.sum())
        ends = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
        ids = pa.Array.from_buffers(
            pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(texts))]
        )
        columns = [pa.array(x) for x in (start, length, total[doc], first + sequence, offset)]
        doc_ids = pa.concat_arrays(keys).take(pa.array(doc))
        return pa.RecordBatch.from_arrays([doc_ids, *columns, ids], schema.names), shared_ones + int(full.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        first = TaskContext.get().partitionId() << 32
        keys, texts, held = [], [], 0
        for batch in batches:
            begin = 0
            for at, text in enumerate(batch.column(1)):
                texts.append(np.append(_token_ids(encoder, text.as_py() or "", special), end_id).astype("<u4"))
                held += len(texts[-1])
                if held >= block_tokens:
                    keys.append(batch.column(0).slice(begin, at + 1 - begin))
                    rows, used = packed(keys, texts, first)
                    yield rows
                    first, begin, keys, texts, held = first + used, at + 1, [], [], 0
            if begin < batch.num_rows:
                keys.append(batch.column(0).slice(begin))
        if texts:
            yield packed(keys, texts, first)[0]

    return docs.select("doc_id", "text").mapInArrow(run, schema)
