"""Score texts with a byte model built by context-tree weighting.

A text is a row of words and an end. Each word is coded byte by byte and closed by a space;
each byte is a row of binary choices, few for frequent bytes (a Huffman code). A choice has
a context: the bytes before it in the text, nearest first. At every depth of context a
Krichevsky-Trofimov estimate gives the odds of a 1. Context-tree weighting mixes the depths
by how well each has coded the training texts.

A byte costs the same wherever the same few bytes stand before it. Texts are handled in large
parts, and each part asks once for the cost of every distinct byte in context, in packed
arrays. Subtrees of different nearest bytes are independent, so Spark deals them out to
tasks, which answer all parts; the shortest contexts above them are small tables. Word
counts are asked for in the same way.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.common import read_table, stored
from ordermill.llm.hashing import mixed, pieces, word_hashes

DEPTH = 7  # bytes of context; with the byte itself they fill a 64-bit key
ROOT = 2  # nearest bytes that choose a subtree
END = b"\n"  # stands for the end of a text; no word holds it
PART = 1 << 26  # bytes of text in a part at most: larger parts ask less often for the same
DEAL = 1 << 22  # bytes of text whose subtrees make up a task, about
RAW = 1 << 21  # keys gathered before equal ones are counted
MERGED = 1 << 21  # distinct keys gathered before they are merged
NEAR = 1 << 12  # keys looked up at once


def _stream(text: str | None) -> bytes:
    """The words in lower case (A to Z only), each closed by a space."""
    return b" ".join([*(text or "").encode().lower().split(), b""])


def _bytes_in_context(streams: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte to code, the index of its text, and a key: DEPTH bytes of context, nearest first, and the byte."""
    before = b" " * DEPTH
    data = before + (END + before).join(streams) + END
    runs = np.ndarray(len(data) - DEPTH, "<u8", data, strides=(1,))  # the eight bytes from each place on
    owner = np.repeat(np.arange(len(streams)), [len(s) + 1 for s in streams])
    runs = runs[np.arange(len(owner)) + DEPTH * owner]
    return owner, runs << np.uint64(8) | runs >> np.uint64(8 * DEPTH)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series after a shift by 6."""
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _log_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimate gives to a row of zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def binary_codes(counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Huffman code of every byte value: bits from the highest of 64 down, and their number."""
    least = 1 + (sum(counts.values()) >> 16)  # keeps the codes of rare bytes short
    heap = [(counts.get(b, 0) + least, b, (b,)) for b in range(256)]
    heapq.heapify(heap)
    code, length = [0] * 256, np.zeros(256, dtype=np.int64)
    while len(heap) > 1:
        (m, first, zeros), (n, _, ones) = heapq.heappop(heap), heapq.heappop(heap)
        for b in zeros + ones:
            code[b] = code[b] >> 1 | (b in ones) << 63
            length[b] += 1
        heapq.heappush(heap, (m + n, first, zeros + ones))
    return np.array(code, dtype=np.uint64), length


def subtree_chances(keys: np.ndarray, counts: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, pd.DataFrame]:
    """Chances of the binary choices of each distinct byte in context, by contexts of ROOT bytes and more.

    ``counts`` says how often training had each byte, ``codes`` and ``lengths`` which choices
    stand for a byte. Returns a row of chances for each key, NaN where training never had the
    ROOT nearest bytes, and the nodes at that depth: near (the nearest byte), choice, zeros,
    ones and weighted (log probability of the subtree). Where a longer context was never seen
    in training, the longest seen one decides.
    """
    byte = (keys & np.uint64(255)).astype(np.int64)
    code, length = codes[byte], lengths[byte]
    rank = np.argsort(np.argsort(codes)).astype(np.uint64)[byte]
    levels = []
    for depth in range(ROOT, DEPTH + 1):
        context = keys & np.uint64(((1 << 8 * depth) - 1) << 8 * (DEPTH + 1 - depth))
        levels.append((context, np.argsort(context | rank)))
    chances, roots = np.full((len(keys), int(length.max(initial=0))), np.nan), []
    place = np.zeros(len(keys), dtype=np.int64)
    for bit in range(int(length.max(initial=0))):
        open_rows = np.flatnonzero(length > bit)
        place[open_rows] = np.arange(len(open_rows))
        one = (code[open_rows] >> np.uint64(63 - bit)) & np.uint64(1) == 1
        seen, nodes = counts[open_rows], []
        for context, order in levels:
            order = order[length[order] > bit]
            path, near = code[order] >> np.uint64(63 - bit) >> np.uint64(1), context[order]
            first = np.concatenate(([True], (path[1:] != path[:-1]) | (near[1:] != near[:-1])))
            node = np.empty(len(order), dtype=np.int64)
            node[place[order]] = np.cumsum(first) - 1
            nodes.append((node, place[order[first]]))
        chance, child, seen_below = None, None, None
        for depth in range(len(levels) - 1, -1, -1):
            node, member = nodes[depth]
            ones = np.bincount(node, weights=seen * one, minlength=len(member))
            zeros = np.bincount(node, weights=seen * ~one, minlength=len(member))
            block = _log_block(zeros, ones)
            here = (np.where(one, ones[node], zeros[node]) + 0.5) / (ones + zeros + 1)[node]
            if chance is None:
                chance, weighted = here, block
            else:
                below = np.bincount(node[nodes[depth + 1][1]], weights=child, minlength=len(member))
                weighted = np.logaddexp(block, below) - np.log(2)
                stop = np.exp(block - np.log(2) - weighted)[node]
                chance = np.where(seen_below, stop * here + (1 - stop) * chance, here)
            child, seen_below = weighted, (ones + zeros)[node] > 0
        chances[open_rows, bit] = np.where(seen_below, chance, np.nan)
        member = open_rows[member]
        roots.append(pd.DataFrame({"near": (keys[member] >> np.uint64(8 * DEPTH)).astype(np.int64), "choice": _choice(code[member], bit),
                                   "zeros": zeros, "ones": ones, "weighted": weighted}))
    return chances, pd.concat(roots)


def _choice(code: np.ndarray, bit: int) -> np.ndarray:
    """A number for the choice that follows the first ``bit`` bits of a code."""
    return (code >> np.uint64(63 - bit) >> np.uint64(1)).astype(np.int64) | 1 << bit


def _mixed_in(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probability of nodes given that of all their children, the share of their own estimates, and these for a 1."""
    block = _log_block(zeros, ones)
    weighted = np.logaddexp(block, below) - np.log(2)
    return weighted, np.exp(block - np.log(2) - weighted), (ones + 0.5) / (zeros + ones + 1)


def top_contexts(nodes: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Choices in order, and for each the share and estimate of contexts of one byte (rows 0 to 255) and none (row 256).

    ``nodes`` has near, choice, zeros, ones and weighted, summed over the subtrees of each
    nearest byte. Contexts that training never had have a share of NaN.
    """
    choices, column = np.unique(nodes["choice"].to_numpy(dtype=np.int64), return_inverse=True)
    sums = np.zeros((3, 257, len(choices)))
    sums[:, nodes["near"].to_numpy(dtype=np.int64), column] = nodes[["zeros", "ones", "weighted"]].to_numpy(dtype=float).T
    weighted, share, estimate = _mixed_in(*sums[:, :256])
    share[sums[0, :256] + sums[1, :256] == 0] = np.nan
    _, last_share, last_estimate = _mixed_in(sums[0].sum(axis=0), sums[1].sum(axis=0), weighted.sum(axis=0))
    return choices, np.stack([np.vstack([share, last_share]), np.vstack([estimate, last_estimate])])


def code_costs(keys: np.ndarray, chances: np.ndarray, codes: np.ndarray, lengths: np.ndarray, choices: np.ndarray, top: np.ndarray) -> np.ndarray:
    """log10 probability of each byte in context: ``chances`` mixed with the contexts of one byte and none."""
    byte, near = (keys & np.uint64(255)).astype(np.int64), (keys >> np.uint64(8 * DEPTH)).astype(np.int64)
    total = np.zeros(len(keys))
    for bit in range(chances.shape[1]):
        rows = np.flatnonzero(lengths[byte] > bit)
        code, chance = codes[byte[rows]], chances[rows, bit]
        one = (code >> np.uint64(63 - bit)) & np.uint64(1) == 1
        column = np.searchsorted(choices, _choice(code, bit))
        for context in (near[rows], 256):
            share, estimate = top[:, context, column]
            here = np.where(one, estimate, 1 - estimate)
            seen = ~np.isnan(share)
            chance = np.where(seen, np.where(np.isnan(chance), here, share * here + (1 - share) * chance), np.nan)
        total[rows] += np.log10(chance)
    return total


def _pack(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte of their width: sorted or small ones take little room."""
    return zlib.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _merge(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the counts of each. Empties ``found``, which saves memory."""
    keys, seen = (np.concatenate(x) for x in zip(*found, strict=True))
    found.clear()
    seen = seen[np.argsort(keys, kind="stable")]
    keys.sort()
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), dtype=bool), keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(seen, first, dtype=seen.dtype) if len(first) else seen


class _Counts:
    """Distinct keys of many texts, with how often the training texts have each."""

    def __init__(self) -> None:
        self.raw, self.found, self.size, self.fresh = {True: [], False: []}, [], 0, 0

    def add(self, keys: np.ndarray, held_out: np.ndarray) -> None:
        for out in (True, False):
            self.raw[out].append(keys[held_out == out])
        self.size += len(keys)
        if self.size > RAW:
            self._distinct()
        if self.fresh > MERGED:
            self.found, self.fresh = [_merge(self.found)], 0

    def _distinct(self) -> None:
        """Sorting many keys at once leaves fewer to merge, which takes longer."""
        for out, keys in self.raw.items():
            distinct, seen = np.unique(np.concatenate(keys), return_counts=True)  # without counts, it does not sort and is slower
            self.found.append((distinct, seen.astype(np.uint32) * np.uint32(not out)))
            self.fresh += len(distinct)
            keys.clear()
        self.size = 0

    def dealt(self, part: int, words: bool, deals: int) -> Iterator[pd.DataFrame]:
        """The keys packed for each task that answers: those of a subtree, or of words whose hashes begin alike, stay together."""
        if self.size:
            self._distinct()
        keys, seen = _merge(self.found)
        deal = (mixed(np.arange(1 << 8 * ROOT, dtype=np.uint64)) % np.uint64(deals)).astype(np.int32)
        deal = deal[keys.view(np.uint16)[3::4]]  # by the highest two bytes
        order = np.argsort(deal, kind="stable")
        borders = np.flatnonzero(np.diff(deal[order])) + 1
        for at in np.split(order, borders) if len(order) else []:  # one by one, since all together are large
            yield pd.DataFrame({"part": [part], "words": words, "deal": deal[at[0]], "keys": [_pack(keys[at])], "seen": [_pack(seen[at])],
                                "doc_id": None, "held_out": None, "texts": None, "bytes": None})


_PARTS = ("part long, words boolean, deal long, keys binary, seen binary, "
          "doc_id array<string>, held_out array<boolean>, texts binary, bytes array<bigint>")


def _parted(deals: int):
    """Rows of two kinds: texts of a part with their training bytes counted, and its distinct keys."""
    def parted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, size, contexts, words = TaskContext.get().partitionId() << 32, 0, _Counts(), _Counts()
        for batch in batches:
            for first, streams in pieces(map(_stream, batch["text"])):
                rows = batch.iloc[first:first + len(streams)]
                held_out = rows["held_out"].to_numpy(dtype=bool)
                owner, keys = _bytes_in_context(streams)
                contexts.add(keys, held_out[owner])
                counts = np.bincount((keys[~held_out[owner]] & np.uint64(255)).astype(np.int64), minlength=256)
                owner, hashes = word_hashes(streams)
                words.add(hashes, held_out[owner])
                yield pd.DataFrame({"part": [part], "words": None, "deal": None, "keys": None, "seen": None, "doc_id": [list(rows["doc_id"])],
                                    "held_out": [held_out], "texts": [zlib.compress(END.join(streams), 1)], "bytes": [counts]})
                size += sum(map(len, streams))
                if size >= PART:
                    yield from contexts.dealt(part, False, deals)
                    yield from words.dealt(part, True, deals)
                    part, size, contexts, words = part + 1, 0, _Counts(), _Counts()
        if size:
            yield from contexts.dealt(part, False, deals)
            yield from words.dealt(part, True, deals)
    return parted


def _asked(rows: pd.DataFrame) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The keys of each row, all distinct keys, and how often the training texts have these."""
    asked = [_unpack(k, np.uint64) for k in rows["keys"]]
    return asked, *_merge([(k, _unpack(s, np.uint32).astype(np.int64)) for k, s in zip(asked, rows["seen"], strict=True)])


def _answered(rows: pd.DataFrame, asked: list[np.ndarray], keys: np.ndarray, values: np.ndarray) -> pd.DataFrame:
    return rows[["part", "words", "keys"]].assign(answers=[_pack(values[np.searchsorted(keys, k)]) for k in asked])


def _count_words(rows: pd.DataFrame) -> pd.DataFrame:
    """Training counts of the words; the first row also tells how many words have one, and their sum."""
    asked, keys, seen = _asked(rows)
    first = np.arange(len(rows)) == 0
    return _answered(rows, asked, keys, seen).assign(known=first * np.count_nonzero(seen), seen=first * seen.sum())


def _subtree_nodes(codes: np.ndarray, lengths: np.ndarray):
    def nodes(rows: pd.DataFrame) -> pd.DataFrame:
        _, keys, seen = _asked(rows)
        return subtree_chances(keys, seen.astype(float), codes, lengths)[1].groupby(["near", "choice"], as_index=False).sum()
    return nodes


def _subtree_costs(codes: np.ndarray, lengths: np.ndarray, choices: np.ndarray, top: np.ndarray):
    def costs(rows: pd.DataFrame) -> pd.DataFrame:
        asked, keys, seen = _asked(rows)
        chances, _ = subtree_chances(keys, seen.astype(float), codes, lengths)
        # Single precision: seven digits of the cost of a byte.
        return _answered(rows, asked, keys, code_costs(keys, chances, codes, lengths, choices, top).astype(np.float32))
    return costs


_SCORES = pa.schema({"doc_id": pa.string(), "held_out": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(),
                     "train_tokens": pa.int64(), "base_score": pa.float64(), "score": pa.float64()})


def _runs(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys, and for each run of them with the same highest two bytes these bytes, its start and its length."""
    keys = _unpack(packed, np.uint64)
    high = keys.view(np.uint16)[3::4]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), dtype=bool), high[1:] != high[:-1])))
    return keys, high[first], first, np.diff(first, append=len(keys))


def _lookup(rows: pa.Table, words: bool, kind: type):
    """A function that gives the answer to each key."""
    at = np.flatnonzero(rows["words"].to_numpy() == words).tolist()
    # Keys with the same highest two bytes stand together in one row, in order. Rows are
    # unpacked one by one and such runs put in their place, since a part has millions of keys.
    size = np.zeros(1 << 16, dtype=np.int64)
    for i in at:
        _, high, _, length = _runs(rows["keys"][i].as_buffer())
        size[high] = length
    start = np.cumsum(size) - size
    keys, answers = np.empty(size.sum(), dtype=np.uint64), np.empty(size.sum(), dtype=kind)
    for i in at:
        some, high, first, length = _runs(rows["keys"][i].as_buffer())
        place = np.arange(len(some)) + np.repeat(start[high] - first, length)
        keys[place], answers[place] = some, _unpack(rows["answers"][i].as_buffer(), kind)

    def find(wanted: np.ndarray) -> np.ndarray:
        # Neighbours in order are found near each other. A rough order will do, so places stand in the lowest bits.
        low = np.uint64((1 << len(wanted).bit_length()) - 1)
        order = (np.sort(wanted & ~low | np.arange(len(wanted), dtype=np.uint64)) & low).view(np.int64)
        wanted = wanted[order]
        first = np.flatnonzero(np.concatenate((np.ones(min(1, len(wanted)), dtype=bool), wanted[1:] != wanted[:-1])))
        distinct, answer = wanted[first], np.empty(len(first), dtype=kind)
        for i in range(0, len(first), NEAR):  # a few at a time, whose keys fit the processor's cache
            some = distinct[i:i + NEAR]
            least, most = np.searchsorted(keys, np.array([some[0] & ~low, some[-1] | low]))
            answer[i:i + NEAR] = answers[least:most + 1][np.searchsorted(keys[least:most + 1], some)]
        found = np.empty(len(wanted), dtype=kind)
        found[order] = np.repeat(answer, np.diff(first, append=len(wanted)))
        return found
    return find


def _scorer(ends: int, seen: int, known: int):
    """Scores of the texts of a part; ``ends``, ``seen`` and ``known`` count training texts, tokens and distinct tokens."""
    def scored(texts: pa.Table, answers: pa.Table) -> pa.Table:
        cost_of, count_of = _lookup(answers, False, np.float32), _lookup(answers, True, np.int64)
        parts = []
        for at in range(len(texts)):
            row = texts.slice(at, 1).to_pylist()[0]
            streams = zlib.decompress(row["texts"]).split(END)
            n = len(streams)
            owner, keys = _bytes_in_context(streams)
            score = np.bincount(owner, weights=cost_of(keys), minlength=n)
            owner, hashes = word_hashes(streams)
            counts, n_words = count_of(hashes), np.bincount(owner, minlength=n)
            base = np.bincount(owner, weights=np.log10(counts + 1), minlength=n) + np.log10(ends + 1) - (n_words + 1) * np.log10(seen + known + 1)
            known_words = np.bincount(owner[counts > 0], minlength=n) + (ends > 0)
            parts.append(pa.table([row["doc_id"], row["held_out"], n_words + 1, known_words, np.full(n, seen), base, score], schema=_SCORES))
        return pa.concat_tables(parts)
    return scored


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text with a model learned from the texts that are not held out.

    ``docs`` has doc_id and text; other columns are ignored. ``held_out`` is a condition on
    its columns (null counts as false). Returns a row for each row of ``docs``: doc_id,
    held_out, n_tokens (words and the end), n_known (those that the training texts hold),
    train_tokens, base_score (log10 probability by word counts plus one) and score (log10
    probability by the byte model). A null text counts as empty: an end alone. Without
    training texts, the byte model gives 0.5 to every binary choice.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    # Tasks take somewhat less than a part, so that few parts are left small.
    parts = stored(texts.coalesce(ceil((size + 1) / (PART * 3 / 4))).mapInPandas(_parted(ceil((size + 1) / DEAL)), _PARTS), "parts")
    frequent = parts.select(F.posexplode("bytes").alias("byte", "seen")).groupBy("byte").agg(F.sum("seen")).collect()  # 256 rows
    frequent = dict(map(tuple, frequent))
    codes = binary_codes(frequent)

    asked = parts.where("keys is not null").select("part", "words", "deal", "keys", "seen")
    answers = "part long, words boolean, keys binary, answers binary"
    counts = stored(asked.where("words").groupBy("deal").applyInPandas(_count_words, f"{answers}, known long, seen long"), "counts")
    known, seen = counts.agg(F.coalesce(F.sum("known"), F.lit(0)), F.coalesce(F.sum("seen"), F.lit(0))).first()
    ends = frequent.get(ord(END), 0)

    subtrees = asked.where("not words").groupBy("deal")
    nodes = (subtrees.applyInPandas(_subtree_nodes(*codes), "near long, choice long, zeros double, ones double, weighted double").groupBy("near", "choice")
             .agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "weighted")]).toPandas())  # at most 256 x 255 rows
    costs = subtrees.applyInPandas(_subtree_costs(*codes, *top_contexts(nodes)), answers)
    scored = (parts.where("texts is not null").select("part", "doc_id", "held_out", "texts").groupBy("part")
              .cogroup(costs.union(counts.drop("known", "seen")).groupBy("part"))
              .applyInArrow(_scorer(ends, seen + ends, known + (ends > 0)), "doc_id string, held_out boolean, n_tokens long, n_known long, "
                             "train_tokens long, base_score double, score double"))
    return scored.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document; one in seven is held out of learning by a checksum of doc_id."""
    return score_texts(read_table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
