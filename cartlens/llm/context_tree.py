"""Language-model scores by context-tree weighting over bytes.

Each byte is coded as eight binary decisions, every one with its own tree of
contexts: the 0 to 5 bytes before it, the nearest first. A tree node holds a
Krichevsky-Trofimov estimate from the training counts, and the tree mixes the
estimates of all depths with the weights that the training bytes earned them.
The result is a proper probability for every text, and so a code length per byte.

Texts are lower-cased (A-Z) and closed by an end mark. Counts cover every
training text. Every context that any text needs takes part, seen in training or
not, so no lookup falls outside the model. The model is never gathered: subtrees
of contexts that share their last two bytes are weighted side by side, and only
the top two levels (at most 65,536 nodes) pass through the driver.

Beside the model score comes a word baseline: add-half unigram estimates over
words between white space, one end token per text.

Null texts count as empty. Repeated rows are scored (and counted) one by one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm import blocks as B
from cartlens.llm.text import LOWER, Lookup, Spans, distinct, flat, mix, steps, words
from cartlens.session import materialize

DEPTH = 5
_END = 0xFF  # never part of UTF-8 text
_GRAMS, _WORDS, _TOP, _TOTALS = 0, 1, 2, 3
_END_WORD = np.uint64(0x5EED)
_LN2 = math.log(2)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """log(gamma(x)) for x > 0, by Stirling's series after a shift by 8."""
    shift = np.ones_like(x)
    for i in range(8):
        shift *= x + i
    z = x + 8
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - np.log(shift)


def _log_kt(n0: np.ndarray, n1: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of n0 zeros and n1 ones."""
    return _log_gamma(n0 + 0.5) + _log_gamma(n1 + 0.5) - math.log(math.pi) - _log_gamma(n0 + n1 + 1.0)


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """48-bit keys (five bytes before, nearest first, then the byte) of all bytes and end marks; and each row's first key."""
    n = len(offsets) - 1
    padded = np.full(len(data) + DEPTH * (n + 1), _END, np.uint64)
    keep = np.zeros(len(padded), bool)
    shifted = offsets + DEPTH * np.arange(1, n + 2)
    inside = np.ones(len(padded), bool)
    for i in range(DEPTH):
        inside[shifted - DEPTH + i] = False
    padded[inside] = data
    keep[inside] = True
    keep[shifted[1:] - DEPTH] = True  # the end mark
    key = padded[DEPTH:].copy()
    for i in range(1, DEPTH + 1):
        key |= padded[DEPTH - i : len(padded) - i] << np.uint64(8 * (DEPTH + 1 - i))
    return key[keep[DEPTH:]], offsets + np.arange(n + 1)


def _word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, row = words(data, offsets)
    return Spans(data).hash(starts, ends), row


def _tally(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = distinct(keys)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _count(keys: np.ndarray, train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how many of their occurrences are for training."""
    both = [np.sort(keys[train]), np.sort(keys[~train])]
    first = [distinct(x) for x in both]
    seen = np.diff(np.r_[first[0], len(both[0])])
    return _tally([both[0][first[0]], both[1][first[1]]], [seen, np.zeros(len(first[1]), np.int64)])


def _questions(table: pa.Table, n_buckets: int):
    data, offsets = flat(table.column("text"))
    train = table.column("train").to_numpy(zero_copy_only=False).astype(bool)
    found = {_GRAMS: ([], []), _WORDS: ([np.array([_END_WORD])], [np.array([int(train.sum())])])}
    for i, j in steps(offsets, 1 << 20):
        at = offsets[i : j + 1] - offsets[i]
        piece = LOWER[data[offsets[i] : offsets[j]]]
        gram, first = _grams(piece, at)
        word, row = _word_keys(piece, at)
        for kind, keys, by_row in ((_GRAMS, gram, np.repeat(train[i:j], np.diff(first))), (_WORDS, word, train[i:j][row])):
            for out, x in zip(found[kind], _count(keys, by_row), strict=True):
                out.append(x)
    for kind, parts in found.items():
        keys, counts = _tally(*parts)
        if kind == _WORDS:
            places = B.by_range(keys, n_buckets)
        else:  # contexts with the same last two bytes stay together
            bucket = (mix(keys >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            first = distinct(bucket[order])
            places = [(int(bucket[order[a]]), order[a:b]) for a, b in zip(first, np.r_[first[1:], len(order)], strict=True)]
        for bucket, at in places:
            yield kind, bucket, B.join_parts(B.pack_sorted(keys[at]), B.pack(counts[at].astype(np.int64)))


def _merged(data: list[bytes]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    asked, counts = [], []
    for x in data:
        keys, n = B.split_parts(x)
        asked.append(B.unpack_sorted(keys))
        counts.append(B.unpack(n, np.int64))
    return asked, *_tally(asked, counts)


def _subtree(keys: np.ndarray, counts: np.ndarray, level: int):
    """One binary decision of the bytes after contexts of depth 2 to 5.

    Gives the chance of each key's own bit at depth 2, and the depth-1 nodes (key,
    zeros, ones, log weight of the subtrees below).
    """
    byte = keys & np.uint64(0xFF)
    node = (np.uint64(1) << np.uint64(level)) | (byte >> np.uint64(8 - level))
    bit = ((byte >> np.uint64(7 - level)) & np.uint64(1)).astype(np.int64)
    own = ((keys >> np.uint64(8)) << np.uint64(8)) | node
    first = distinct(own)
    up = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(own)]))
    at, ids = own[first], [up]
    zeros = np.add.reduceat(counts * (1 - bit), first).astype(float)
    ones = np.add.reduceat(counts * bit, first).astype(float)
    kept = [(zeros, ones, np.ones(len(first)))]
    log_w = _log_kt(zeros, ones)
    for depth in range(DEPTH - 1, 1, -1):
        drop = np.uint64(8 * (DEPTH - depth) + 8)
        at, up = np.unique(((at >> drop) << drop) | (at & np.uint64(0xFF)), return_inverse=True)
        zeros, ones, below = (np.bincount(up, x, len(at)) for x in (zeros, ones, log_w))
        kt = _log_kt(zeros, ones)
        log_w = np.logaddexp(kt, below) - _LN2
        kept.append((zeros, ones, np.exp(kt - _LN2 - log_w)))
        ids.append(up[ids[-1]])
    chance = 0.0
    for (z, o, share), where in zip(kept, ids, strict=True):
        kt = (np.where(bit == 1, o[where], z[where]) + 0.5) / (z[where] + o[where] + 1)
        chance = share[where] * kt + (1 - share[where]) * chance
    top, up = np.unique(((at >> np.uint64(40)) << np.uint64(8)) | (at & np.uint64(0xFF)), return_inverse=True)
    return bit, node.astype(np.int64), chance, (top, *(np.bincount(up, x, len(top)) for x in (zeros, ones, log_w)))


def _summary(table: pa.Table) -> pa.Table:
    """Of a bucket: its depth-1 nodes, or how many words training has and how many are distinct."""
    _, keys, counts = _merged(table.column("data").to_pylist())
    if table.column("kind")[0].as_py() == _WORDS:
        rows = [np.array([-1]), *(np.array([float(x)]) for x in (counts.sum(), (counts > 0).sum(), 0))]
    else:
        rows = [np.concatenate(x) for x in zip(*(_subtree(keys, counts, level)[3] for level in range(8)), strict=True)]
    return pa.table([pa.array(rows[0].astype(np.int64)), *map(pa.array, rows[1:])], names=["node", "a", "b", "c"])


def _top(rows: list) -> np.ndarray:
    """For each last byte, node and bit: what the two top levels add to its chance, and the share left to those below."""
    node = np.array([r.node for r in rows], np.int64)
    zeros, ones, below = (np.zeros((256, 256)) for _ in range(3))
    for out, name in ((zeros, "a"), (ones, "b"), (below, "c")):
        out[node >> 8, node & 255] = [r[name] for r in rows]
    kt = _log_kt(zeros, ones)
    log_w = np.logaddexp(kt, below) - _LN2
    share = np.exp(kt - _LN2 - log_w)
    z, o = zeros.sum(0), ones.sum(0)
    kt0 = _log_kt(z, o)
    share0 = np.exp(kt0 - _LN2 - (np.logaddexp(kt0, log_w.sum(0)) - _LN2))
    out = np.zeros((3, 256, 256))
    for bit, (n0, n1) in enumerate(((z, zeros), (o, ones))):
        out[bit] = share0 * (n0 + 0.5) / (z + o + 1) + (1 - share0) * share * (n1 + 0.5) / (zeros + ones + 1)
    out[2] = (1 - share0) * (1 - share)
    return out


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = B.BLOCK_BYTES) -> DataFrame:
    """Model and baseline scores of every row of `docs`, learnt from the rows where `train` holds.

    Returns the id column, train, n_bytes, n_tokens, n_known (tokens seen in
    training), train_tokens, train_types, base_score and score (both log10 of the
    whole text's probability), and bits_per_byte.
    """
    blocks = B.document_blocks(B.with_ids(docs, id_col, text_col, F.coalesce(train, F.lit(False)).alias("train")), block_bytes)
    n_buckets = B.bucket_count(blocks)
    asked = materialize(B.ask(blocks, _questions, n_buckets))
    summary = (
        asked.groupBy("kind", "bucket").applyInArrow(_summary, "node long, a double, b double, c double")
        .groupBy("node").agg(*(F.sum(x).alias(x) for x in "abc"))
    )
    rows = summary.collect()  # at most 65,536 nodes and the word totals
    totals = next((r for r in rows if r.node < 0), None)
    tokens, types = (int(totals.a), int(totals.b)) if totals else (0, 0)
    top = _top([r for r in rows if r.node >= 0])

    def resolve(kind: int, data: list[bytes]) -> list[bytes]:
        asked, keys, counts = _merged(data)
        if kind == _WORDS:
            values = counts
        else:
            values = np.zeros(len(keys))
            last = (keys >> np.uint64(40)).astype(np.int64)
            for level in range(8):
                bit, node, chance, _ = _subtree(keys, counts, level)
                values += np.log10(top[bit, last, node] + top[2, last, node] * chance)
        return [B.pack(values[np.searchsorted(keys, x)]) for x in asked]

    def use(table: pa.Table, found: dict) -> pa.Table:
        data, offsets = flat(table.column("text"))
        held = {_GRAMS: ([], []), _WORDS: ([], [])}
        for (kind, _), x in found.items():
            keys, values = B.split_parts(x)
            held[kind][0].append(B.unpack_sorted(keys))
            held[kind][1].append(B.unpack(values, np.int64 if kind == _WORDS else float))
        at = {k: Lookup(np.concatenate(keys)) for k, (keys, _) in held.items()}
        logs, seen = np.concatenate(held[_GRAMS][1]), np.concatenate(held[_WORDS][1])
        half = np.log10(seen + 0.5)
        end = at[_WORDS].find(np.array([_END_WORD]))[0]
        n = len(offsets) - 1
        score, n_tokens, n_known, base = np.zeros(n), np.ones(n, np.int64), np.full(n, int(seen[end] > 0)), np.full(n, half[end])
        for i, j in steps(offsets):
            own = offsets[i : j + 1] - offsets[i]
            piece = LOWER[data[offsets[i] : offsets[j]]]
            gram, first = _grams(piece, own)
            score[i:j] = np.add.reduceat(logs[at[_GRAMS].find(gram)], first[:-1])
            word, row = _word_keys(piece, own)
            where = at[_WORDS].find(word)
            n_tokens[i:j] += np.bincount(row, minlength=j - i)
            n_known[i:j] += np.bincount(row, seen[where] > 0, j - i).astype(np.int64)
            base[i:j] += np.bincount(row, half[where], j - i)
        columns = {"id": table.column("id"), "train": table.column("train"), "n_bytes": np.diff(offsets), "n_tokens": n_tokens, "n_known": n_known, "base": base, "score": score}
        return pa.table(columns)

    answers = B.answer(asked, lambda kind, data: [B.join_parts(B.split_parts(x)[0], y) for x, y in zip(data, resolve(kind, data), strict=True)])
    scored = B.finish(blocks, answers, use, "id long, train boolean, n_bytes long, n_tokens long, n_known long, base double, score double")
    return scored.select(
        B.real_id().alias(id_col), "train", "n_bytes", "n_tokens", "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"), F.lit(types).cast("long").alias("train_types"),
        (F.col("base") - F.col("n_tokens") * math.log10(tokens + 0.5 * (types + 1))).alias("base_score"),
        "score", (-F.col("score") * math.log2(10) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )
