"""Delete long byte strings that occur more than once, with a run-length suffix index.

A corpus does not fit one index, so texts are cut where equal strings are cut alike. In
every window of the wanted length, the 32 bytes with the smallest hash are its mark.
Neighbouring windows with one mark form a segment. Equal windows have equal marks, so
repeats are only to be sought among the segments of a mark, and equal segments count once.
Around its mark, a window reaches at least half its other bytes to the left or to the right.
So segments that share a window also share one of these two sides, and segments that share
neither with another are left out: most have no more than a common phrase as their mark.

Segments that differ but share a mark go into one index: their Burrows-Wheeler transform,
compressed into runs. Only at the ends of a run must the longest match of a suffix be
measured. It shrinks by one from there with each byte further on in the text, so one pass
over the text streams the matching statistics of every place.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.common import read_table, stored
from ordermill.llm.hashing import PIECE, U, mixed, pieces, run_hashes

MARK = 32  # bytes
INDEX_BYTES = 1 << 20  # text in one index, about
CROWDED = 1000  # different segments of one mark from which their windows are counted across tasks
_PLACE = (1 << 22) - 1


def _segments(texts: list[bytes], width: int) -> pd.DataFrame:
    """Segments of texts: index of the text, at, size, mark and hashes of the content and of both sides (0: not in it)."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    lengths = np.array([len(t) for t in texts])
    windows = np.maximum(lengths - width + 1, 0)
    owner = np.repeat(np.arange(len(texts)), windows)
    offset = np.cumsum(lengths) - lengths
    start = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows) + offset[owner]
    if not len(start):
        return pd.DataFrame({"text": [], "at": [], "size": [], "mark": [], "content": [], "left": [], "right": []}, dtype=np.int64)
    every = np.arange(len(data) - MARK + 1)
    marks = run_hashes(data, every, every + MARK)
    least, reach, span = (marks & ~U(_PLACE)) | every.astype(np.uint64), 1, width - MARK + 1
    while 2 * reach <= span:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[start], least[start + span - reach])
    place = (least & U(_PLACE)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place)) - 1
    begin, end = start[first], start[last] + width
    side, middle = ceil((width - MARK) / 2), place[first]
    left = np.where(middle - side >= begin, run_hashes(data, np.maximum(middle - side, begin), middle + MARK), U(0))
    right = np.where(middle + MARK + side <= end, run_hashes(data, middle, np.minimum(middle + MARK + side, end)), U(0))
    return pd.DataFrame({"text": owner[first], "at": begin - offset[owner[first]], "size": end - begin, "mark": marks[place[first]].view(np.int64),
                         "content": run_hashes(data, begin, end).view(np.int64), "left": left.view(np.int64), "right": right.view(np.int64)})


def _cut(width: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t.encode() for t in batch["text"]]
            # Very long texts are cut into parts that share width - 1 bytes, so that each window lies in one part.
            parts = [(i, at, t[at:at + PIECE + width - 1]) for i, t in enumerate(texts) for at in range(0, max(1, len(t) - width + 1), PIECE)]
            for first, group in pieces(p[2] for p in parts):
                found = _segments(group, width)
                row = found["text"].to_numpy() + first
                found["digest"] = batch["digest"].to_numpy()[np.array([p[0] for p in parts])[row]]
                found["at"] += np.array([p[1] for p in parts])[row]
                yield found[["digest", "at", "size", "mark", "content", "left", "right"]]
    return cut


def suffix_order(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places in the order of the suffixes that start there; ``ends`` tells where the text of each place ends.

    Ranks of prefixes double in length until all differ. Equal suffixes stand by place.
    """
    at, rank = np.arange(len(data)), np.zeros(len(data), dtype=np.int64)
    reach, longest = 6, int((ends - at).max(initial=0))
    for i in range(reach):  # nine bits for each byte: 0 after the end
        inside = at + i < ends
        rank <<= 9
        rank[inside] |= data[at[inside] + i].astype(np.int64) + 1
    order = np.argsort(rank)
    rank[order] = np.cumsum(np.diff(rank[order], prepend=-1) != 0) - 1
    while True:
        follow = np.zeros(len(data), dtype=np.int64)
        inside = at + reach < ends
        follow[inside] = rank[at[inside] + reach] + 1
        key = (rank << 32) | follow
        order = np.argsort(key)
        new = np.diff(key[order], prepend=-1) != 0
        rank[order] = np.cumsum(new) - 1
        reach *= 2
        if reach >= longest or new.all():
            return np.argsort((rank << 32) | at)


def _common(data: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal bytes from places a and b on."""
    length, rest = np.zeros(len(a), dtype=np.int64), np.arange(len(a))
    limit = np.minimum(ends[a] - a, ends[b] - b)
    while len(rest):
        rest = rest[length[rest] < limit[rest]]
        rest = rest[data[a[rest] + length[rest]] == data[b[rest] + length[rest]]]
        length[rest] += 1
    return length


def longest_matches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the joined texts, the longest string from there that also starts elsewhere; and text ends."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    lengths = np.array([len(t) for t in texts])
    ends = np.repeat(np.cumsum(lengths), lengths)
    order = suffix_order(data, ends)
    begins = np.zeros(len(data), dtype=bool)
    begins[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    before = np.where(begins[order], -1 - order, data[order - 1].astype(np.int64))  # each text has a border of its own
    run = np.flatnonzero(before[1:] != before[:-1])
    low, high = order[run], order[run + 1]
    shared = _common(data, ends, low, high)
    best = np.zeros(len(data), dtype=np.int64)
    at = np.arange(len(data))
    for places, outer in ((high, order[:1]), (low, order[-1:])):
        known = np.full(len(data), -1, dtype=np.int64)
        known[places], known[outer] = shared, 0
        source = np.maximum.accumulate(np.where(known >= 0, at, 0))
        best = np.maximum(best, known[source] - (at - source))
    return best, ends


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of true values."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2] - 1


def _indexed(width: int):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        best, _ = longest_matches(list(rows["bytes"]))
        lengths = rows["bytes"].map(len).to_numpy()
        border = np.cumsum(lengths) - lengths
        first, last = _runs(best >= width)  # a window ends before its text does, so runs stay within texts
        row = np.searchsorted(border, first, side="right") - 1
        return pd.DataFrame({"mark": rows["mark"].to_numpy()[row], "content": rows["content"].to_numpy()[row],
                             "first": first - border[row], "last": last - border[row] + width})
    return search


def _windows(width: int):
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                start = np.arange(len(row.bytes) - width + 1)
                found = run_hashes(np.frombuffer(row.bytes, dtype=np.uint8), start, start + width)
                yield pd.DataFrame({"mark": row.mark, "content": row.content, "first": start, "window": mixed(found).view(np.int64)})
    return hashes


def _fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
            data = text.encode()
            yield pd.DataFrame([(w["mark"], w["content"], data[w["at"]:w["at"] + w["size"]]) for w in wanted], columns=["mark", "content", "bytes"])


def repeated_spans(texts: DataFrame, width: int = 400) -> DataFrame:
    """Byte spans covered by strings of ``width`` bytes that start more than once: digest, first, end.

    ``texts`` has digest (of the text) and text, neither null. Spans may overlap.
    """
    segments = stored(texts.mapInPandas(_cut(width), "digest binary, at long, size long, mark long, content long, left long, right long"), "segments")
    contents = segments.groupBy("mark", "content").agg(F.count(F.lit(1)).alias("places"), F.min(F.struct("digest", "at", "size")).alias("sample"),
                                                          F.min("left").alias("left"), F.min("right").alias("right"))
    contents = stored(contents, "contents")
    sides = contents.select("mark", "content", F.explode(F.array("left", "right")).alias("side")).where("side != 0")
    met = sides.groupBy("side").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a != b").select("side")
    alike = stored(sides.join(met, "side").select("mark", "content").distinct(), "alike")
    shared = alike.groupBy("mark").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    mixed_marks = contents.join(alike, ["mark", "content"])
    wanted = mixed_marks.groupBy("sample.digest").agg(F.collect_list(F.struct("mark", "content", "sample.at", "sample.size")).alias("wanted"))
    samples = (texts.join(wanted, "digest").dropDuplicates(["digest"]).select("text", "wanted")
               .mapInPandas(_fetch, "mark long, content long, bytes binary").join(shared, "mark"))
    samples = stored(samples, "samples")
    size = samples.agg(F.sum(F.length("bytes"))).first()[0] or 0
    deal = F.pmod(F.xxhash64("mark"), F.lit(ceil((size + 1) / INDEX_BYTES))).alias("deal")
    spans = "mark long, content long, first long, last long"
    matched = (samples.where(F.col("kinds") < CROWDED).drop("kinds").groupBy(deal).applyInPandas(_indexed(width), spans))
    windows = samples.where(F.col("kinds") >= CROWDED).drop("kinds").mapInPandas(_windows(width), "mark long, content long, first long, window long")
    twice = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    counted = windows.join(twice, "window").groupBy("mark", "content").agg(F.sort_array(F.collect_list("first")).alias("at"))
    counted = counted.select("mark", "content", F.explode("at").alias("first")).withColumn("last", F.col("first") + width)
    whole = contents.where("places > 1").select("mark", "content", F.lit(0).cast("long").alias("first"), F.col("sample.size").alias("last"))
    found = stored(matched.union(counted).union(whole), "matches")
    return (segments.join(found, ["mark", "content"])
            .select("digest", (F.col("at") + F.col("first")).alias("first"), (F.col("at") + F.col("last")).alias("end")))


def _delete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        kept, spans = [], []
        for text, found in zip(batch["text"], batch["found"], strict=True):
            data = np.frombuffer((text or "").encode(), dtype=np.uint8)
            change = np.zeros(len(data) + 1, dtype=np.int64)
            if found is not None:
                np.add.at(change, [s["first"] for s in found], 1)
                np.add.at(change, [s["end"] for s in found], -1)
            gone = np.cumsum(change)[:-1] > 0
            kept.append(data[~gone].tobytes())
            spans.append([{"first": int(a), "end": int(b) + 1} for a, b in zip(*_runs(gone), strict=True)])
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "spans": spans, "kept": kept})


def delete_repeated_passages(docs: DataFrame, width: int = 400) -> DataFrame:
    """Each document without the bytes that a repeated string of ``width`` bytes covers.

    ``docs`` has doc_id and text; other columns are ignored. Texts are UTF-8 bytes. A string
    repeats when it also starts at another place of any text, its own included. All its
    occurrences are deleted, judged on the texts as given. Returns a row for each row of
    ``docs``: doc_id, n_bytes, spans (deleted runs, first byte and end) and kept (the other
    bytes). Null texts count as empty. Texts shorter than ``width`` stay whole.
    """
    digest = F.unhex(F.md5("text"))
    long_texts = docs.where(F.octet_length("text") >= width).select(digest.alias("digest"), "text")
    spans = (repeated_spans(long_texts, width).distinct().groupBy("digest").agg(F.collect_list(F.struct("first", "end")).alias("found")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", digest.alias("digest"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
            .join(spans, "digest", "left").select("doc_id", "text", "n_bytes", "found")
            .mapInPandas(_delete, f"doc_id {kind}, n_bytes long, spans array<struct<first:long,end:long>>, kept binary"))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats elsewhere in strings of 400 bytes, and a digest of the rest."""
    cleaned = delete_repeated_passages(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                          F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
