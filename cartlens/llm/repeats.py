"""Removal of passages that an earlier document already holds, by prefix-free parsing.

Every byte covered by a `min_bytes` long string that also starts in a document
with a smaller id goes. Matches are exact, never span documents, and are judged
on the input.

A rolling hash over short strings cuts each text into phrases: a phrase is the
run of `min_bytes` windows that share the smallest hash in them (their trigger).
The cut depends on content alone, so equal strings lie in phrases with the same
trigger, wherever they occur. The parse (trigger, phrase, document) is resolved
first: identical phrases share their earliest document, which settles most
repeated text without looking inside. Only where a trigger has several different
phrases does the dictionary matter: its distinct phrases get a suffix array,
cut off at `min_bytes`, and neighbours in that order with equal prefixes are the
repeated strings. So the work is shared between phrases and copies cost little.

Rows with a null id count as later than all others. Null and short texts have
nothing removed. Among rows that repeat an id neither is the earlier one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.llm import blocks as B
from cartlens.llm.text import Lookup, Spans, distinct, flat, mix, steps
from cartlens.session import materialize

_PARSE, _DICTIONARY = 0, 1
_KEY_BITS = np.uint64(24)  # triggers and phrases are told apart by 40 bits; equal triggers by chance only cost time
_LONGEST = 32


def _smallest(h: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every window of `width` values."""
    size = 1
    while size * 2 <= width:
        h = np.minimum(h[:-size], h[size:])
        size *= 2
    return np.minimum(h[: len(h) - (width - size)], h[width - size :]) if size < width else h


def _phrases(data: np.ndarray, offsets: np.ndarray, min_bytes: int):
    """First window, number of windows, trigger, phrase hash and row of each phrase."""
    n = len(data) - min_bytes + 1
    if n <= 0:
        return [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)]
    gram = 2 * min_bytes // 5
    spans = Spans(data)
    trigger = _smallest(spans.grams(gram), min_bytes - gram + 1)
    new = np.zeros(n + min_bytes, bool)
    new[offsets[:-1]] = True
    new[1:n] |= trigger[1:] != trigger[:-1]
    # The last windows that would reach into the next row form runs that are dropped.
    lengths = np.diff(offsets)
    tails = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    new[tails] = True
    starts = np.flatnonzero(new[:n])
    row = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.r_[starts[1:], n]
    good = (starts < tails[row]) & (lengths[row] >= min_bytes)
    starts, ends, row = starts[good], ends[good], row[good]
    pieces = (ends - starts + _LONGEST - 1) // _LONGEST  # periodic text keeps a trigger for long
    if len(pieces) and pieces.max() > 1:
        part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts, ends, row = (np.repeat(x, pieces) for x in (starts, ends, row))
        starts = starts + part * _LONGEST
        ends = np.minimum(ends, starts + _LONGEST)
    # The smallest of many hashes crowd at the low end; mixed again, they spread evenly over the buckets.
    return starts, ends - starts, mix(trigger[starts]) >> _KEY_BITS, spans.hash(starts, ends - 1 + min_bytes) >> _KEY_BITS, row


def _parsed(table: pa.Table, min_bytes: int):
    """The phrases of a block, step by step, with the bytes they were cut from."""
    data, offsets = flat(table.column("text"))
    ids = table.column("id").to_numpy()
    for i, j in steps(offsets):
        piece = data[offsets[i] : offsets[j]]
        start, count, trigger, phrase, row = _phrases(piece, offsets[i : j + 1] - offsets[i], min_bytes)
        yield i, j, offsets, piece, start, count, trigger, phrase, ids[i + row]


def _distinct_pairs(trigger: np.ndarray, phrase: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by trigger, phrase and id, and where each distinct (trigger, phrase) begins."""
    order = np.lexsort((ids, phrase, trigger))
    a, c = trigger[order], phrase[order]
    first = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (c[1:] != c[:-1])]) if len(a) else np.zeros(0, np.int64)
    return order, first


def _block_index(table: pa.Table, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct (trigger, phrase) pairs in order, with their first document."""
    parts = [(x[6], x[7], x[8]) for x in _parsed(table, min_bytes)]
    trigger, phrase, ids = (np.concatenate(x) for x in zip(*parts, strict=True))
    order, first = _distinct_pairs(trigger, phrase, ids)
    at = order[first]
    return trigger[at], phrase[at], ids[at]


def _resolve_parse(data: list[bytes]) -> list[bytes]:
    """For each phrase: its first document, and whether its trigger also has other phrases elsewhere."""
    read = [B.split_parts(x) for x in data]
    trigger = [B.unpack_sorted(x[0]) for x in read]
    sizes = [len(x) for x in trigger]
    trigger = np.concatenate(trigger)
    phrase, ids = (np.concatenate([B.unpack(x[i], t) for x in read]) for i, t in ((1, np.uint64), (2, np.int64)))
    order, first = _distinct_pairs(trigger, phrase, ids)
    group = np.diff(np.r_[first, len(order)])
    earliest = ids[order[first]]
    heads = distinct(trigger[order[first]])
    several = np.repeat(np.diff(np.r_[heads, len(first)]) > 1, np.diff(np.r_[heads, len(first)]))
    out = np.empty(len(order), np.int64)
    # A phrase that one block alone sent needs no id: the block knows its first document.
    out[order] = np.repeat(np.where(several, -2 - earliest, np.where(group > 1, earliest, -1)), group)
    return [B.pack(x) for x in np.split(out, np.cumsum(sizes)[:-1])]


def _resolve_dictionary(data: list[bytes], min_bytes: int) -> list[bytes]:
    """For each window of each phrase: the first document that holds it."""
    read = [B.split_parts(x) for x in data]
    counts = [B.unpack(x[0], np.int64) for x in read]
    ids = np.concatenate([B.unpack(x[1], np.int64) for x in read])
    text = np.frombuffer(b"".join(pa.decompress(x[2], int((c + min_bytes - 1).sum()), "zstd", asbytes=True) for x, c in zip(read, counts, strict=True)) + b"\0" * 8, np.uint8)
    sizes = [int(c.sum()) for c in counts]
    count = np.concatenate(counts)
    length = count + min_bytes - 1
    start = np.cumsum(length) - length
    # Equal phrases enter the dictionary once, with their first document.
    name = np.concatenate([B.unpack_sorted(x[3]) for x in read])
    order = np.lexsort((ids, name))
    first = distinct(name[order])
    entry = np.empty(len(name), np.int64)
    entry[order] = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(name)]))
    own = order[first]
    n = count[own]
    base = np.cumsum(n) - n
    within = np.arange(n.sum()) - np.repeat(base, n)
    suffix = np.repeat(start[own], n) + within
    word = np.zeros(len(text) - 7, np.uint64)  # eight bytes from every position, in text order
    for i in range(8):
        word = (word << np.uint64(8)) | text[i : len(word) + i]
    keys = [word[suffix + i] for i in [*range(0, min_bytes - 7, 8), min_bytes - 8]]
    array = np.lexsort(keys[::-1])
    new = np.zeros(len(array), bool)
    new[:1] = True
    for key in keys:
        key = key[array]
        new[1:] |= key[1:] != key[:-1]
    heads = np.flatnonzero(new)
    earliest = np.minimum.reduceat(np.repeat(ids[own], n)[array], heads)
    found = np.empty(len(array), np.int64)
    found[array] = np.repeat(earliest, np.diff(np.r_[heads, len(array)]))
    back = np.repeat(base[entry], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return [B.pack(x) for x in np.split(found[back], np.cumsum(sizes)[:-1])]


def without_repeats(docs: DataFrame, min_bytes: int = 50, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = B.SMALL_BLOCK_BYTES, as_text: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """What is left of each document once passages that earlier documents hold are gone.

    Returns the id column, n_bytes, removed (array of [start, end) byte spans) and
    kept (the other bytes, joined; with `as_text` a string, without what a cut has left
    of split characters). With `carry`, the struct `carried` holds the columns named there,
    which spares a later join of all texts. `min_bytes` is at least 16.
    """
    carried = [F.struct(*carry).alias("carried")] if carry else []
    rows = B.with_ids(docs, id_col, text_col, *carried)
    blocks = B.document_blocks(rows, block_bytes, level=6)
    n_buckets = 2 * B.bucket_count(blocks)  # a bucket's suffix array takes several times its text

    def parse(table: pa.Table, n: int):
        trigger, phrase, ids = _block_index(table, min_bytes)
        for bucket, at in B.by_range(trigger, n, 40):
            yield _PARSE, bucket, B.join_parts(B.pack_sorted(trigger[at]), B.pack(phrase[at]), B.pack(ids[at]))

    first = materialize(B.answer(B.ask(blocks, parse, n_buckets), lambda _, data: _resolve_parse(data)))

    def index(table: pa.Table, found: dict):
        """The block's phrases again, with the answer to each."""
        trigger, phrase, ids = _block_index(table, min_bytes)
        replies = [B.unpack(found[(_PARSE, b)], np.int64) for b, _ in B.by_range(trigger, n_buckets, 40)]
        reply = np.concatenate(replies) if replies else np.zeros(0, np.int64)
        return trigger, phrase, ids, reply

    def dictionary(table: pa.Table, found: dict) -> pa.Table:
        trigger, phrase, ids, reply = index(table, found)
        places = Lookup(_joined(trigger, phrase))
        open_ = np.flatnonzero(reply < -1)
        length = np.zeros(len(open_), np.int64)
        texts = np.empty(len(open_), object)
        number = np.full(len(reply), -1)
        number[open_] = np.arange(len(open_))
        for *_, piece, start, count, a, c, _ in _parsed(table, min_bytes):
            at = number[places.find(_joined(a, c))]
            use = np.flatnonzero((at >= 0) & (length[at] == 0)) if len(open_) else []
            for k in use:
                length[at[k]] = count[k]
                texts[at[k]] = piece[start[k] : start[k] + count[k] + min_bytes - 1].tobytes()
        rows = []
        for bucket, at in B.by_range(trigger[open_], n_buckets, 40):
            rows.append((bucket, B.join_parts(B.pack(length[at]), B.pack(ids[open_[at]]), pa.compress(b"".join(texts[at]), "zstd", asbytes=True), B.pack_sorted(_joined(trigger[open_[at]], phrase[open_[at]])))))
        return pa.table({"kind": pa.array([_DICTIONARY] * len(rows), pa.int32()), "bucket": pa.array([r[0] for r in rows], pa.int32()), "data": pa.array([r[1] for r in rows], pa.binary())})

    asked = B.finish(blocks, first, dictionary, "block long, kind int, bucket int, data binary", keep_block=True)
    second = materialize(B.answer(asked, lambda _, data: _resolve_dictionary(data, min_bytes)))

    def cut(table: pa.Table, found: dict) -> pa.Table:
        trigger, phrase, first_here, reply = index(table, found)
        open_ = reply < -1
        reply = np.where(reply == -1, first_here, reply)
        windows = [B.unpack(found[(_DICTIONARY, b)], np.int64) for b, _ in B.by_range(trigger[open_], n_buckets, 40)]
        windows = np.concatenate(windows) if windows else np.zeros(0, np.int64)
        length = np.zeros(len(reply), np.int64)
        steps_ = list(_parsed(table, min_bytes))
        names = Lookup(_joined(trigger, phrase))
        places = [names.find(_joined(x[6], x[7])) for x in steps_]
        for x, at in zip(steps_, places, strict=True):
            length[at] = x[5]
        length[~open_] = 0
        base = np.cumsum(length) - length
        n_bytes, removed, kept = [], [], []
        for (i, j, offsets, piece, start, count, _, _, ids), at in zip(steps_, places, strict=True):
            window = np.repeat(start, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            earliest = np.repeat(reply[at], count)
            inside = np.repeat(open_[at], count)
            earliest[inside] = windows[(np.repeat(base[at] - start, count) + window)[inside]]
            mark = np.zeros(len(piece) + min_bytes + 1, np.int64)
            gone = window[earliest < np.repeat(ids, count)]
            mark[gone] += 1
            mark[gone + min_bytes] -= 1
            covered = np.cumsum(mark)[: len(piece)] > 0
            own = offsets[i : j + 1] - offsets[i]
            for a, b in zip(own[:-1].tolist(), own[1:].tolist(), strict=True):
                edge = np.flatnonzero(np.diff(np.r_[False, covered[a:b], False]))
                n_bytes.append(b - a)
                removed.append([{"start": int(s), "end": int(e)} for s, e in zip(edge[::2], edge[1::2], strict=True)])
                kept.append(piece[a:b][~covered[a:b]].tobytes() if len(edge) else piece[a:b].tobytes())
        if as_text:
            kept = [x.decode("utf-8", "ignore") for x in kept]
        spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        made = pa.table({"id": table.column("id"), "n_bytes": pa.array(n_bytes, pa.int64()), "removed": spans, "kept": pa.array(kept, pa.string() if as_text else pa.binary())})
        return made.append_column("carried", table.column("carried")) if carry else made

    schema = StructType.fromDDL("id long, n_bytes long, removed array<struct<start:long,end:long>>, kept " + ("string" if as_text else "binary"))
    if carry:
        schema.add(rows.schema["carried"])
    done = B.finish(blocks, first.unionByName(second), cut, schema)
    return done.select(B.real_id().alias(id_col), *schema.names[1:])


def _joined(trigger: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """One 64-bit name for a (trigger, phrase) pair of 40 bits each."""
    return (trigger << np.uint64(24)) ^ (phrase * np.uint64(0x9E3779B97F4A7C15))
