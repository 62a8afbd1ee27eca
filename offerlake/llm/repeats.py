"""Removing passages that repeat between documents, by suffix sorting.

A byte goes if it lies in a stretch of ``WINDOW`` bytes that also starts in a document with a smaller key.
Sorting the suffixes of a whole corpus would move every byte many times, so the suffixes that can matter
are found first. Documents are packed into blocks. In each stretch, the piece of ``GRAM`` bytes with the
least hash is its anchor; equal stretches have equal anchors, and only anchors known from several
documents matter. Neighbouring stretches with one anchor form a fragment. Equal fragments of a block count
once, and the fragments of an anchor meet in one task, where a suffix array finds their equal stretches
and each one's first document. An anchor inside a passage that very many documents have would gather a
fragment from each of them; the single stretches of such a crowded anchor are dealt out by their digests
instead. The answers go back to the blocks, which cut their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.llm.suffixes import BASE, INVERSE, Texts, powers
from offerlake.llm.tables import written

WINDOW = 50
GRAM = 16
#: Text bytes of a block, at least; a document is never split.
BLOCK_BYTES = 2 << 20
#: Blocks whose anchors, or candidate fragments, meet in one task on average.
ANCHOR_BLOCKS, FRAGMENT_BLOCKS = 8, 1
#: An anchor with more fragments than this is crowded. Blocks report their number from ``REPORTED`` on.
CROWD, REPORTED = 1 << 11, 4
_CHUNK = 1 << 19
_LONGEST = 64
_NO_KEY = np.iinfo(np.int64).max
_ZSTD = "zstd"


def _packed(array: np.ndarray | bytes) -> bytes:
    """Length and compressed bytes."""
    raw = array if isinstance(array, bytes) else np.ascontiguousarray(array).tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec=_ZSTD, asbytes=True)


def _unpacked(packed: bytes, dtype=np.uint8) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    return np.frombuffer(pa.decompress(packed[8:], size, codec=_ZSTD), dtype)


def _rows(schema: str):
    """Arrow batches of at most one block from dictionaries."""
    names = [field.split()[0] for field in schema.split(", ")]
    return lambda rows: pa.RecordBatch.from_pydict({n: [r[n] for r in rows] for n in names})


_BLOCK_SCHEMA = "block bigint, keys binary, lengths binary, digests binary, text binary, rest binary"


def _pack(key: str, text: str):
    """Gather documents into blocks, each sorted by key; other columns ride along."""
    row = _rows(_BLOCK_SCHEMA)

    def block(number: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        keys = table.column(key).cast(pa.int64()).fill_null(_NO_KEY).to_numpy()
        order = np.argsort(keys, kind="stable")
        table = table.take(order)
        texts = [(t or "").encode() for t in table.column(text).to_pylist()]
        rest = pa.BufferOutputStream()
        with pa.ipc.new_stream(rest, table.schema.remove(table.schema.get_field_index(text))) as out:
            out.write_table(table.drop_columns([text]))
        return row(
            [
                {
                    "block": number,
                    "keys": keys[order].astype("<i8").tobytes(),
                    "lengths": np.fromiter(map(len, texts), "<i8", len(texts)).tobytes(),
                    "digests": b"".join(hashlib.blake2b(t, digest_size=16).digest() for t in texts),
                    "text": _packed(b"".join(texts)),
                    "rest": _packed(rest.getvalue().to_pybytes()),
                }
            ]
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        parts, size = [], 0
        for batch in batches:
            lengths = pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
            start = 0
            while start < len(lengths):
                fits = int(np.searchsorted(np.cumsum(lengths[start:]), BLOCK_BYTES - size)) + 1
                part = batch.slice(start, fits)
                parts.append(part)
                size += int(lengths[start : start + fits].sum())
                start += fits
                if size >= BLOCK_BYTES:
                    yield block(number, parts)
                    number, parts, size = number + 1, [], 0
        if parts:
            yield block(number, parts)

    return pack


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    return powers(BASE, _CHUNK + WINDOW), powers(INVERSE, _CHUNK + WINDOW)


class Block:
    """The texts of one block and their fragments."""

    def __init__(self, row: dict):
        self.number = row["block"]
        self.keys = np.frombuffer(row["keys"], "<i8")
        self.lengths = np.frombuffer(row["lengths"], "<i8")
        self.ends = np.cumsum(self.lengths)
        self.data = _unpacked(row["text"])
        # Documents whose whole text stands in an earlier document need no search.
        self.copy = np.zeros(len(self.keys), bool)
        self.copy[row.get("copies") or []] = True
        parts = [self._fragments(a) for a in range(0, len(self.data) - WINDOW + 1, _CHUNK)]
        self.start, self.windows, self.anchor, self.content, self.document = (
            np.concatenate(p) if parts else np.zeros(0, t)
            for p, t in zip(zip(*parts, strict=True) if parts else [()] * 5, (int, int, np.uint64, np.uint64, int), strict=True)
        )

    def _fragments(self, low: int) -> tuple[np.ndarray, ...]:
        high = min(low + _CHUNK, len(self.data) - WINDOW + 1)
        data = self.data[low : high + WINDOW - 1]
        power, inverse = _powers()
        prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * power[: len(data)], out=prefix[1:])
        least = (prefix[GRAM:] - prefix[:-GRAM]) * inverse[: len(data) - GRAM + 1]
        least ^= least >> np.uint64(31)
        least *= np.uint64(0xBF58476D1CE4E5B9)
        least ^= least >> np.uint64(29)
        # Least over WINDOW - GRAM + 1 neighbours, by doubling.
        wide, want = 1, WINDOW - GRAM + 1
        while wide < want:
            step = min(wide, want - wide)
            least = np.minimum(least[:-step], least[step:])
            wide += step
        at = np.arange(low, high)
        document = np.repeat(np.arange(len(self.ends)), np.diff(np.clip(self.ends, low, high), prepend=low))
        valid = (at + WINDOW <= self.ends[document]) & ~self.copy[document]
        new = np.ones(len(at), bool)
        new[1:] = (least[1:] != least[:-1]) | (document[1:] != document[:-1]) | (valid[1:] != valid[:-1])
        start = np.flatnonzero(new)
        size = np.diff(np.append(start, len(at)))
        start, size = start[valid[start]], size[valid[start]]
        parts = -(-size // _LONGEST)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start = np.repeat(start, parts) + nth * _LONGEST
        size = np.minimum(np.repeat(size, parts) - nth * _LONGEST, _LONGEST)
        content = (prefix[start + size + WINDOW - 1] - prefix[start]) * inverse[start] ^ size.astype(np.uint64)
        return start + low, size, least[start], content, document[start]

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct anchors, whether each stands in several documents of the block, and its number of fragments."""
        order = np.argsort(self.anchor, kind="stable")
        anchor, document = self.anchor[order], self.document[order]
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)])
        last = np.append(first[1:], len(anchor)) - 1
        # The sort keeps the order of documents.
        return anchor[first], document[first] != document[last] if len(first) else np.zeros(0, bool), last - first + 1

    def candidates(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fragments with a shared anchor, the first equal one of each, and those firsts in order."""
        anchors, several, _ = self.anchors()
        shared = np.union1d(shared, anchors[several])
        place = np.minimum(np.searchsorted(shared, self.anchor), max(len(shared) - 1, 0))
        chosen = np.flatnonzero(shared[place] == self.anchor) if len(shared) else np.zeros(0, int)
        return chosen, *_equal_stretches(self.data, self.content[chosen], self.start[chosen], self.windows[chosen] + WINDOW - 1)

    def stretches(self, fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Digests of the distinct stretches in fragments, the least key of each, and the number of every stretch."""
        windows = self.windows[fragments]
        nth = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        digests = _digests(self.data, np.repeat(self.start[fragments], windows) + nth)
        of, first = _equal_digests(digests)
        least = np.full(len(first), _NO_KEY)
        np.minimum.at(least, of, np.repeat(self.keys[self.document[fragments]], windows))
        return digests[first], least, of


def _digests(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """128 bits for the stretch of ``WINDOW`` bytes at each place."""
    out = np.zeros((len(at), 2), np.uint64)
    for i in range(0, len(at), 1 << 15):
        some = at[i : i + (1 << 15)]
        padded = np.zeros((len(some), -(-WINDOW // 8) * 8), np.uint8)
        padded[:, :WINDOW] = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[some]
        for half, factor in enumerate((0xBF58476D1CE4E5B9, 0x94D049BB133111EB)):
            mixed = np.full(len(some), factor, np.uint64)
            for word in padded.view(np.uint64).T:
                mixed = (mixed ^ word) * np.uint64(factor)
                mixed ^= mixed >> np.uint64(32)
            out[i : i + (1 << 15), half] = mixed
    return out


def _equal_digests(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each digest the number of its class, and one member of each class."""
    order = np.lexsort(digests.T)
    new = np.ones(len(order), bool)
    new[1:] = (digests[order[1:]] != digests[order[:-1]]).any(axis=1)
    of = np.empty(len(order), np.int64)
    of[order] = np.cumsum(new) - 1
    return of, order[new]


def _equal_stretches(data, content, start, length) -> tuple[np.ndarray, np.ndarray]:
    """For each stretch the number of its class, and each class's first stretch.

    Classes are proposed by hash and confirmed byte by byte; a collision becomes a class of its own.
    """
    content = content.copy()
    while True:
        _, first, of = np.unique(content, return_index=True, return_inverse=True)
        wrong = np.zeros(len(content), bool)
        for i in range(0, len(content), 1 << 14):
            some = slice(i, i + (1 << 14))
            head = first[of[some]]
            rows = np.flatnonzero(head != np.arange(i, i + len(head)))
            if len(rows):
                a, b, n = start[some][rows, None], start[head[rows], None], length[some][rows, None]
                step = np.minimum(np.arange(n.max()), n - 1)
                differ = (data[a + step] != data[b + step]).any(axis=1) | (n[:, 0] != length[head[rows]])
                wrong[i + rows[differ]] = True
        if not wrong.any():
            return of, first
        content[wrong] += start[wrong].astype(np.uint64) * np.uint64(BASE) + np.uint64(1)


def _by_bucket(values: np.ndarray, buckets: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order by bucket, and (bucket, start, end) of each bucket in it."""
    bucket = (values % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    names, start = np.unique(bucket[order], return_index=True)
    ends = [*start.tolist()[1:], len(order)]
    return order, list(zip(names.tolist(), start.tolist(), ends, strict=False))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Block]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield row, Block(row)


_ANCHOR_SCHEMA = "bucket bigint, block bigint, anchors binary, often binary"


def _send_anchors(buckets: int):
    schema = _rows(_ANCHOR_SCHEMA)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in _blocks(batches):
            anchors, _, count = block.anchors()
            order, parts = _by_bucket(anchors, buckets)
            sent, count = anchors[order], count[order]
            rows = []
            for bucket, i, j in parts:
                often = np.flatnonzero(count[i:j] >= REPORTED)
                reported = np.stack([often, count[i:j][often]]).astype("<i4")
                rows.append({"bucket": bucket, "block": block.number, "anchors": sent[i:j].tobytes(), "often": reported.tobytes()})
            if rows:
                yield schema(rows)

    return send


def _match_anchors(group: pa.Table) -> pa.Table:
    """Of each block, the anchors that other blocks have too, and which of these are crowded."""
    own = [np.frombuffer(x, np.uint64) for x in group.column("anchors").to_pylist()]
    every = np.sort(np.concatenate(own))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    often = [np.frombuffer(x, "<i4").reshape(2, -1) for x in group.column("often").to_pylist()]
    reported, of = np.unique(np.concatenate([x[o[0]] for x, o in zip(own, often, strict=True)]), return_inverse=True)
    count = np.bincount(of, np.concatenate([o[1] for o in often]), len(reported))
    count += np.searchsorted(every, reported, "right") - np.searchsorted(every, reported)
    crowded = np.union1d(reported[count > CROWD], every[CROWD:][every[CROWD:] == every[:-CROWD]])
    found = [x[np.isin(x, shared, assume_unique=True)] for x in own]
    return pa.table(
        {
            "block": group.column("block"),
            "shared": [x.tobytes() for x in found],
            "crowded": [x[np.isin(x, crowded, assume_unique=True)].tobytes() for x in found],
        }
    )


_FRAGMENT_SCHEMA = "bucket bigint, block bigint, anchors binary, keys binary, windows binary, text binary, digests binary, least binary"
_ANSWER_SCHEMA = "block bigint, answer struct<bucket: bigint, masks: binary, earlier: binary>"


def _anchors(row: dict, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(row[name] or []), np.uint64)


def _sent(block: Block, row: dict, chosen: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``first`` of the fragments sent whole, and of those with crowded anchors."""
    crowded = np.isin(block.anchor[chosen[first]], _anchors(row, "crowded"))
    return np.flatnonzero(~crowded), np.flatnonzero(crowded)


def _send_fragments(buckets: int):
    schema = _rows(_FRAGMENT_SCHEMA)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _blocks(batches):
            chosen, _, first = block.candidates(_anchors(row, "shared"))
            whole, crowded = _sent(block, row, chosen, first)
            sent = chosen[first[whole]]
            order, parts = _by_bucket(block.anchor[sent], buckets)
            sent = sent[order]
            digests, least, _ = block.stretches(chosen[first[crowded]])
            order, single = _by_bucket(digests[:, 0], buckets)
            digests, least = digests[order], least[order]
            parts, single = ({bucket: (i, j) for bucket, i, j in x} for x in (parts, single))
            rows = []
            for bucket in sorted(parts.keys() | single.keys()):
                i, j = parts.get(bucket, (0, 0))
                some = sent[i:j]
                i, j = single.get(bucket, (0, 0))
                length = block.windows[some] + WINDOW - 1
                place = np.arange(length.sum()) + np.repeat(block.start[some] - np.cumsum(length) + length, length)
                rows.append(
                    {
                        "bucket": bucket,
                        "block": block.number,
                        "anchors": block.anchor[some].tobytes(),
                        "keys": _packed(block.keys[block.document[some]]),
                        "windows": block.windows[some].astype(np.uint8).tobytes(),
                        "text": _packed(block.data[place]),
                        "digests": digests[i:j].tobytes(),
                        "least": _packed(least[i:j]),
                    }
                )
            if rows:
                yield schema(rows)

    return send


def _as_masks(late: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The flags of each fragment's stretches as the bits of one number."""
    begin = np.cumsum(windows) - windows
    nth = np.arange(len(late)) - np.repeat(begin, windows)
    return np.bitwise_or.reduceat(np.where(late, np.uint64(1) << nth.astype(np.uint64), np.uint64(0)), begin)


def _match_fragments(group: pa.Table) -> pa.Table:
    """For every fragment, a bit for each of its stretches that an earlier document has; and for every single
    stretch, whether a document before the block's first one has it."""
    rows = group.to_pylist()
    answers = [
        {"bucket": row["bucket"], "masks": masks, "earlier": earlier}
        for row, masks, earlier in zip(rows, _match_whole(rows), _match_single(rows), strict=True)
    ]
    kind = pa.struct([("bucket", pa.int64()), ("masks", pa.binary()), ("earlier", pa.binary())])
    return pa.table({"block": group.column("block"), "answer": pa.array(answers, kind)})


def _match_single(rows: list[dict]) -> list[bytes]:
    digests = [np.frombuffer(r["digests"], np.uint64).reshape(-1, 2) for r in rows]
    keys = np.concatenate([_unpacked(r["least"], "<i8") for r in rows])
    of, first = _equal_digests(np.concatenate(digests))
    least = np.full(len(first), _NO_KEY)
    np.minimum.at(least, of, keys)
    return [x.tobytes() for x in np.split(least[of] < keys, np.cumsum([len(d) for d in digests])[:-1])]


def _match_whole(rows: list[dict]) -> list[bytes]:
    keys = np.concatenate([_unpacked(r["keys"], "<i8") for r in rows])
    anchor = np.concatenate([np.frombuffer(r["anchors"], np.uint64) for r in rows])
    windows = np.concatenate([np.frombuffer(r["windows"], np.uint8) for r in rows]).astype(np.int64)
    if not len(windows):
        return [b""] * len(rows)
    data = np.concatenate([_unpacked(r["text"]) for r in rows])
    length = windows + WINDOW - 1
    texts = Texts(data, length)
    content = texts.hashes(texts.starts, length) ^ windows.astype(np.uint64) ^ anchor
    of, first = _equal_stretches(data, content, texts.starts, length)
    least = np.full(len(first), _NO_KEY)
    np.minimum.at(least, of, keys)

    # First document of each stretch of each distinct fragment.
    size = windows[first]
    begin = np.cumsum(size) - size
    at = np.arange(size.sum()) + np.repeat(texts.starts[first] - begin, size)
    earliest = np.repeat(least, size)
    _, group_of, several = np.unique(anchor[first], return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(np.repeat(several[group_of] > 1, size))
    if len(mixed):
        kind = texts.classes(at[mixed], np.repeat(group_of, size)[mixed], WINDOW)
        of_kind = np.full(kind.max() + 1, _NO_KEY)
        np.minimum.at(of_kind, kind, earliest[mixed])
        earliest[mixed] = of_kind[kind]

    nth = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    late = earliest[np.repeat(begin[of], windows) + nth] < np.repeat(keys, windows)
    masks = _as_masks(late, windows)
    ends = np.cumsum([len(r["windows"]) for r in rows]).tolist()
    return [masks[i:j].tobytes() for i, j in zip([0, *ends[:-1]], ends, strict=True)]


def _removed(block: Block, row: dict, buckets: int) -> np.ndarray:
    """For each byte of the block, whether it goes."""
    chosen, of, first = block.candidates(_anchors(row, "shared"))
    sent = chosen[first]
    whole, crowded = _sent(block, row, chosen, first)
    order, _ = _by_bucket(block.anchor[sent[whole]], buckets)
    masks = np.zeros(len(sent), np.uint64)
    answers = sorted(row["answers"] or [], key=lambda a: a["bucket"])
    masks[whole[order]] = np.frombuffer(b"".join(a["masks"] for a in answers), np.uint64)
    if len(crowded):
        digests, least, kind = block.stretches(sent[crowded])
        order, _ = _by_bucket(digests[:, 0], buckets)
        earlier = np.zeros(len(digests), bool)
        earlier[order] = np.frombuffer(b"".join(a["earlier"] for a in answers), bool)
        size = block.windows[sent[crowded]]
        late = earlier[kind] | (least[kind] < np.repeat(block.keys[block.document[sent[crowded]]], size))
        masks[crowded] = _as_masks(late, size)
    windows = block.windows[chosen]
    full = np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(_LONGEST) - windows.astype(np.uint64))
    # A later document of the block repeats the whole fragment of the first one.
    later = block.keys[block.document[chosen]] > block.keys[block.document[sent]][of]
    mask = np.where(later, full, masks[of])
    start = block.start[chosen]
    change = np.zeros(len(block.data) + 1, np.int32)
    whole = mask == full
    np.add.at(change, start[whole], 1)
    np.add.at(change, start[whole] + windows[whole] + WINDOW - 1, -1)
    part = np.flatnonzero(~whole & (mask != 0))
    for i in range(0, len(part), 1 << 14):
        some = part[i : i + (1 << 14)]
        hit, nth = np.nonzero((mask[some, None] >> np.arange(_LONGEST, dtype=np.uint64)) & np.uint64(1))
        np.add.at(change, start[some[hit]] + nth, 1)
        np.add.at(change, start[some[hit]] + nth + WINDOW, -1)
    return (np.cumsum(change[:-1]) > 0) | np.repeat(block.copy & (block.lengths >= WINDOW), block.lengths)


def _whole_characters(gone: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The removed bytes, and the other bytes of characters that these are part of."""
    character = np.cumsum((data & 0xC0) != 0x80)
    hit = np.zeros(character[-1] + 1 if len(data) else 1, bool)
    hit[character[gone]] = True
    return hit[character]


def _cut(buckets: int, whole_characters: bool):
    """The documents with what is kept of their texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _blocks(batches):
            gone = _removed(block, row, buckets)
            if whole_characters:
                gone = _whole_characters(gone, block.data)
            edge = np.zeros(len(gone) + 1, bool)
            edge[block.ends] = edge[0] = True
            begins, stops = gone & edge[:-1], gone & edge[1:]
            begins[1:] |= gone[1:] & ~gone[:-1]
            stops[:-1] |= gone[:-1] & ~gone[1:]
            begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
            offset = (block.ends - block.lengths)[np.searchsorted(block.ends, begins, "right")]
            counts = np.append(0, np.searchsorted(begins, block.ends)).astype(np.int32)
            spans = pa.StructArray.from_arrays(
                [pa.array(begins - offset, pa.int64()), pa.array(stops - offset, pa.int64())], ["start", "end"]
            )
            kept = np.append(0, np.cumsum(~gone))[np.append(0, block.ends)].astype(np.int32)
            texts = pa.Array.from_buffers(
                pa.binary(), len(block.keys), [None, pa.py_buffer(kept.tobytes()), pa.py_buffer(block.data[~gone].tobytes())]
            )
            rest = pa.ipc.open_stream(_unpacked(row["rest"]).tobytes()).read_all().combine_chunks()
            columns = [c.combine_chunks() for c in rest.columns]
            added = [pa.array(block.lengths), texts, pa.ListArray.from_arrays(pa.array(counts), spans)]
            batch = pa.RecordBatch.from_arrays(columns + added, [*rest.column_names, "n_bytes", "kept", "removed"])
            for i in range(0, batch.num_rows, 2000):
                yield batch.slice(i, 2000)

    return cut


def remove_repeats(documents: DataFrame, key: str, text: str, whole_characters: bool = False) -> DataFrame:
    """The documents without the bytes that an earlier document has in a stretch of 50.

    ``text`` gives way to ``n_bytes`` (its UTF-8 length), ``kept`` (binary; a cut may fall inside a
    character, unless ``whole_characters`` go) and ``removed`` (maximal runs of removed bytes as ``start`` and ``end``); input columns of
    these names are replaced. Matches never cross documents and are judged on the whole input. Keys are
    integers; a NULL key counts as the greatest, and documents with equal keys do not shorten each other.
    A NULL text is empty.
    """
    documents = documents.drop(*({"n_bytes", "kept", "removed"} - {key, text}))
    blocks = written(documents.mapInArrow(_pack(key, text), _BLOCK_SCHEMA), "text-blocks")
    n = blocks.count()
    anchor_buckets, fragment_buckets = max(12, n // ANCHOR_BLOCKS), max(12, n // FRAGMENT_BLOCKS)

    # Whole texts that an earlier document has; equal texts are summed up before they meet.
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.frombuffer(row["keys"], "<i8")
                each = [row["digests"][i : i + 16] for i in range(0, 16 * len(keys), 16)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]] * len(keys), pa.int64()), pa.array(range(len(keys)), pa.int32()), pa.array(keys), pa.array(each, pa.binary())],
                    ["block", "place", "key", "digest"],
                )

    texts = blocks.select("block", "keys", "digests").mapInArrow(digests, "block bigint, place int, key bigint, digest binary")
    firsts = texts.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    copies = texts.join(firsts, "digest").where("key > first").groupBy("block").agg(F.collect_list("place").alias("copies"))
    copies = written(copies, "text-copies")

    slim = blocks.select("block", "keys", "lengths", "text")
    anchors = slim.join(copies, "block", "left").mapInArrow(
        _send_anchors(anchor_buckets), _ANCHOR_SCHEMA
    )
    shared = anchors.groupBy("bucket").applyInArrow(_match_anchors, "block bigint, shared binary, crowded binary")
    shared = shared.where("octet_length(shared) > 0").groupBy("block").agg(
        F.collect_list("shared").alias("shared"), F.collect_list("crowded").alias("crowded")
    )
    known = written(copies.join(shared, "block", "full"), "shared-anchors")

    fragments = slim.join(known, "block", "left").mapInArrow(_send_fragments(fragment_buckets), _FRAGMENT_SCHEMA)
    answers = fragments.groupBy("bucket").applyInArrow(_match_fragments, _ANSWER_SCHEMA)
    answers = answers.groupBy("block").agg(F.collect_list("answer").alias("answers"))

    removed = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([f for f in documents.schema if f.name != text])
    schema = schema.add("n_bytes", T.LongType()).add("kept", T.BinaryType()).add("removed", removed)
    told = blocks.drop("digests").join(known, "block", "left").join(answers, "block", "left")
    return told.mapInArrow(_cut(fragment_buckets, whole_characters), schema)
