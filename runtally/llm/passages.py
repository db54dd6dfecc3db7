"""Removal of passages that occur more than once, by sorting all passages of one length.

With equal passages in text order, the neighbour before a passage tells whether its
`length` bytes have occurred before.  Passages are dealt out
by the least hash among the short byte strings in their first `length` bytes, which equal
passages share wherever they stand, so each group of equal passages meets in one small array.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.llm.checkpoints import cut, sent_if_small
from runtally.llm.shingles import in_slices, mix, text_bytes

#: Bytes of text in one suffix array, on average.  The slices of a hash that come to more are not sorted together, but
#: compared by digests, in groups of at most so many slices and digests.
ARRAY_BYTES, SLICES_TOGETHER, DIGESTS_TOGETHER = 1 << 20, 20_000, 200_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


#: Per slice: its hash, digest, first occurrence, number of occurrences and of passages, and the ranges of repeated ones.
_SORTED = {
    "key": pa.int64(), "same": pa.binary(), "head": pa.int64(), "place": pa.int64(), "times": pa.int64(), "size": pa.int64(),
    "earlier": pa.list_(pa.int64()), "any": pa.list_(pa.int64()),
}
_SORTED_SCHEMA = "key long, same binary, head long, place long, times long, size long, earlier array<long>, any array<long>"


def string_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the `width` bytes from every position on."""
    if len(data) < width:
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data) - 1, _BASE)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * powers)])
    back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data) - width, _INVERSE)]))
    return mix((sums[width:] - sums[:-width]) * back)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every `width` neighbouring values, from every position on."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return values if done == width else pick(values[: len(values) - width + done], values[width - done :])


def passage_runs(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of passages of `length` bytes that share their least hash: text, first and last start, hash, weight.

    The weight is 2 if the hash turns up at several places here, so that a total of 1 over the whole
    corpus means that no passage of the run occurs twice.
    """
    width = max(1, length // 3)
    hashes = string_hashes(data, width)
    if len(data) < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64), np.empty(0, np.int64))
    span = length - width + 1
    least = sliding(hashes, span, np.minimum)
    padded = np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)])
    anchors = hashes[sliding(padded, span, np.maximum)[: len(hashes)] == hashes]
    keys, counts = np.unique(anchors, return_counts=True)
    text = np.searchsorted(starts, np.arange(len(least)), side="right") - 1
    inside = np.arange(len(least)) + length <= starts[text + 1]
    fresh = np.ones(len(least), bool)
    fresh[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(fresh & inside)
    last = np.flatnonzero(np.append(fresh[1:] | ~inside[1:], True) & inside)
    several = counts[np.searchsorted(keys, least[first])] > 1
    return text[first], first - starts[text[first]], last - starts[text[first]], least[first], 1 + several.astype(np.int64)


def previous_factors(slices: list[bytes], places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every passage of `length` bytes in the slices: its slice, and whether an equal one comes earlier, or later.

    `places` orders the slices in the corpus; overlapping slices of one text follow each other.
    """
    data = np.frombuffer(b"".join(slices), np.uint8)
    sizes = np.array([len(s) for s in slices])
    at, count = np.cumsum(sizes) - sizes, sizes - length + 1
    owner = np.repeat(np.arange(len(slices)), count)
    starts = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count) + np.repeat(at, count)
    in_text = np.argsort(places[owner], kind="stable")
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, length)[starts[in_text]])
    order = np.argsort(suffixes.view(f"V{length}").ravel(), kind="stable")
    equal = np.zeros(len(order) + 1, bool)
    for a in range(1, len(order), 1 << 16):
        b = min(a + (1 << 16), len(order))
        equal[a:b] = (suffixes[order[a:b]] == suffixes[order[a - 1 : b - 1]]).all(axis=1)
    earlier, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    earlier[in_text[order]], later[in_text[order]] = equal[:-1], equal[1:]
    return owner, earlier, later


def _ranges(owner: np.ndarray, flags: np.ndarray, slices: int) -> list[list[int]]:
    """Per slice the first and one-past-last offsets of its flagged runs, end to end."""
    found: list[list[int]] = [[] for _ in range(slices)]
    first = np.searchsorted(owner, np.arange(slices))
    edge = np.ones(len(owner) + 1, bool)
    edge[1:-1] = (flags[1:] != flags[:-1]) | (owner[1:] != owner[:-1])
    edges = np.flatnonzero(edge)
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if flags[a]:
            found[owner[a]] += [a - int(first[owner[a]]), b - int(first[owner[a]])]
    return found


def _digests(data: bytes, length: int) -> Iterator[bytes]:
    """A 128-bit digest of every passage of `length` bytes."""
    return (hashlib.blake2b(data[i : i + length], digest_size=16).digest() for i in range(len(data) - length + 1))


def compare_by_digests(slices: DataFrame, length: int) -> DataFrame:
    """Like the suffix sort, for hashes that too many different slices share: ranges of passages that occur `earlier`, or at `any` other place.

    Only digests that occur twice travel to the slices of their hash.  Slices and digests of one
    hash are dealt into a grid of groups, each of a bounded size, so a slice may come out several times,
    each time with other ranges.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, column=5):
            seen: dict[tuple, list] = {}
            for key, doc, start, data in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 5))):
                for at, digest in enumerate(_digests(data, length), start):
                    found = seen.setdefault((key, digest), [0, doc, at])
                    found[0] += 1
                    found[1:] = min(found[1:], [doc, at])
            rows = [(*passage, *found) for passage, found in seen.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["key", "digest", "n", "id", "at"])

    slices = slices.select("key", "same", "id", "start", "times", "bytes")
    counted = slices.mapInArrow(count, "key long, digest binary, n long, id long, at long")
    twice = cut(counted.groupBy("key", "digest").agg(F.sum("n").alias("n"), F.min(F.struct("id", "at")).alias("first")).where("n > 1"))
    grid = slices.groupBy("key").agg((F.floor(F.count("*") / SLICES_TOGETHER) + 1).alias("rows")).join(
        twice.groupBy("key").agg((F.floor(F.count("*") / DIGESTS_TOGETHER) + 1).alias("columns")), "key")
    grid = sent_if_small(cut(grid))

    def dealt(into: str, by: str) -> Column:
        return F.pmod(F.xxhash64(by), F.col(into))

    def everywhere(into: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(into) - 1))

    left = slices.join(grid, "key").withColumn("row", dealt("rows", "same")).withColumn("column", everywhere("columns"))
    right = twice.join(grid, "key").withColumn("column", dealt("columns", "digest")).withColumn("row", everywhere("rows"))

    def look_up(group: pa.Table, known: pa.Table) -> pa.Table:
        firsts = {d: (f["id"], f["at"]) for d, f in zip(known["digest"].to_pylist(), known["first"].to_pylist())}
        rows = []
        for key, same, doc, start, times, data in zip(*(group[c].to_pylist() for c in ("key", "same", "id", "start", "times", "bytes"))):
            size = len(data) - length + 1
            earlier, found = np.zeros(size, bool), np.zeros(size, bool)
            for at, digest in enumerate(_digests(data, length)):
                first = firsts.get(digest)
                if first:
                    found[at], earlier[at] = True, first < (doc, start + at)
            rows.append((key, same, doc, start, times, size, *(_ranges(np.zeros(size, np.int64), flags, 1)[0] for flags in (earlier, found))))
        columns = zip(*rows) if rows else [[]] * len(_SORTED)
        return pa.table([pa.array(c, t) for c, t in zip(columns, _SORTED.values())], list(_SORTED))

    grouped = left.groupBy("key", "row", "column").cogroup(right.groupBy("key", "row", "column"))
    return grouped.applyInArrow(look_up, _SORTED_SCHEMA)


def repeated_passages(docs: DataFrame, length: int = 200, keep_first: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The bytes of every text that lie in a passage of `length` bytes occurring elsewhere.

    Returns `id` and `spans`, maximal runs of such bytes as an array of (start, end), for the
    documents that have any.  With `keep_first`, the first occurrence (smallest id, then place) stays and only later
    ones are reported; without, all occurrences are.  Occurrences may overlap and lie in one text;
    none reaches across texts.  Null texts and those shorter than `length` have none.  Ids
    should be unique: rows that share id and text count as one.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.octet_length("text") >= length)
    texts = texts.where("id is not null")
    named = cut(texts.select("id", F.sha2("text", 256).alias("same"), F.octet_length("text").alias("n")))
    firsts = named.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = cut(named.join(firsts, "same").select("id", "n", (F.col("id") != F.col("first")).alias("later")))
    single = texts.join(sent_if_small(copies.where("later").select("id")), "id", "left_anti")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            text, first, last, key, weight = passage_runs(*text_bytes(batch.column(1)), length)
            columns = [batch.column(0).take(pa.array(text)), pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.array(key.view(np.int64)), pa.array(weight, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "first", "last", "key", "weight"])

    found = single.mapInArrow(runs, "id long, first int, last int, key long, weight int")
    shared = found.groupBy("key").agg(F.sum("weight").alias("times")).where("times > 1").select("key")
    hits = found.join(shared, "key").groupBy("id").agg(F.collect_list(F.struct("first", "last", "key")).alias("runs"))
    hits = cut(hits)

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
            for doc, text, own in zip(*(batch.column(i).to_pylist() for i in range(3))):
                data = text.encode()
                for run in own:
                    part = data[run["first"] : run["last"] + length]
                    yield doc, run["first"], run["key"], hashlib.blake2b(part, digest_size=16).digest(), part

        for batch in in_slices(batches, size=1 << 20):
            part: list[tuple] = []
            sent: set[tuple] = set()
            for row in rows(batch):
                # Equal slices of a part bring their bytes once.
                part.append(row if row[2:4] not in sent else (*row[:4], None))
                sent.add(row[2:4])
                if len(part) == 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part)], ["id", "start", "key", "same", "bytes"])
                    part, sent = [], set()
            if part:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part)], ["id", "start", "key", "same", "bytes"])

    with_hits = single.join(sent_if_small(hits.select("id")), "id", "left_semi").join(hits, "id")
    members = with_hits.select("id", "text", "runs").mapInArrow(slices, "id long, start long, key long, same binary, bytes binary")
    # Equal slices are sorted as one, at the place of the first of them.
    distinct = members.groupBy("key", "same").agg(F.min(F.struct("id", "start")).alias("place"), F.count("*").alias("times"), F.first("bytes", ignorenulls=True).alias("bytes"))
    distinct = distinct.select("key", "same", "place.*", "times", "bytes")
    distinct = cut(distinct)
    wide = distinct.groupBy("key").agg(F.sum(F.octet_length("bytes")).alias("n")).where(F.col("n") > ARRAY_BYTES).select("key")
    wide = sent_if_small(cut(wide))
    compared = compare_by_digests(distinct.join(wide, "key", "left_semi"), length)
    distinct = distinct.join(wide, "key", "left_anti")
    buckets = int((distinct.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0) // ARRAY_BYTES) + 1

    def sort_suffixes(group: pa.Table) -> pa.Table:
        group = group.sort_by([("id", "ascending"), ("start", "ascending")])
        owner, earlier, later = previous_factors(group["bytes"].to_pylist(), np.arange(group.num_rows), length)
        ranges = [pa.array(_ranges(owner, flags, group.num_rows), pa.list_(pa.int64())) for flags in (earlier, earlier | later)]
        sizes = pa.array(np.bincount(owner, minlength=group.num_rows))
        return pa.table([group["key"], group["same"], group["id"], group["start"], group["times"], sizes, *ranges], list(_SORTED))

    sorted_out = distinct.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets))).groupBy("bucket").applyInArrow(
        sort_suffixes, _SORTED_SCHEMA
    ).union(compared)
    sorted_out = cut(sorted_out.where((F.size("any") > 0) | (F.col("times") > 1)))
    whole = F.array(F.lit(0).cast("long"), F.col("size"))
    if keep_first:
        ranges = F.when((F.col("id") == F.col("head")) & (F.col("start") == F.col("place")), F.col("earlier")).otherwise(whole)
    else:
        ranges = F.when(F.col("times") > 1, whole).otherwise(F.col("any"))
    flat = members.select("id", "start", "key", "same").join(sorted_out, ["key", "same"]).withColumn("ranges", ranges)
    spans = flat.where(F.size("ranges") > 0).select("id", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("ranges") - 2, F.lit(2)),
        lambda i: F.struct((F.col("start") + F.get("ranges", i)).alias("a"), (F.col("start") + F.get("ranges", i + 1) + length - 1).alias("b")),
    )).alias("span"))
    spans = spans.union(copies.where("later" if keep_first else "true").select("id", F.struct(F.lit(0).cast("long").alias("a"), F.col("n").cast("long").alias("b")).alias("span")))
    return cut(spans.groupBy("id").agg(F.array_sort(F.collect_set("span")).alias("spans")))


def remove_passages(docs: DataFrame, length: int = 200, keep_first: bool = True, whole_characters: bool = False,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without its repeated passages: `id`, `n_bytes`, `n_removed`, `n_spans` and `kept`.

    `kept` holds the remaining bytes end to end.  A passage may begin or end within a character;
    with `whole_characters`, the rest of such a character goes as well, so that text is left.
    One row per row of `docs`; null texts count as empty.  Other columns are not read.
    """
    spans = repeated_passages(docs, length, keep_first, id_col, text_col)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ids = sent_if_small(spans.select("id"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = []
            for doc, text, found in zip(*(batch.column(i).to_pylist() for i in range(3))):
                data, kept, runs, end = text.encode(), [], 0, -1
                for start, stop in ((span["a"], span["b"]) for span in found):
                    if whole_characters:
                        while start and data[start] & 0xC0 == 0x80:
                            start -= 1
                        while stop < len(data) and data[stop] & 0xC0 == 0x80:
                            stop += 1
                    if start > end:
                        kept.append(data[max(end, 0) : start])
                        runs += 1
                    end = max(end, stop)
                kept = b"".join([*kept, data[end:]])
                rows.append((doc, len(data), len(data) - len(kept), runs, kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    touched = texts.join(ids, "id", "left_semi").join(spans, "id").select("id", "text", "spans")
    touched = touched.mapInArrow(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    none = F.lit(0).cast("long")
    intact = texts.join(ids, "id", "left_anti").select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), F.col("text").cast("binary").alias("kept")
    )
    return touched.union(intact)


def documents_without_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once all passages of 200 bytes that occur elsewhere are gone."""
    cleaned = remove_passages(spark.read.parquet(f"{tables}/documents.parquet"), keep_first=False)
    return cleaned.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
