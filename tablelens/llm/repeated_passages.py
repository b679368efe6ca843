"""Remove passages that an earlier document already holds.

A window is ``WINDOW`` consecutive words of one document.  A word goes if a
window over it also starts in a document with a smaller ``doc_id``.

Consecutive windows whose smallest word pair (their minimiser) is the same
travel together, as one packed string, to the bucket of that minimiser.  Equal
windows have equal minimisers, so each bucket finds all copies of its windows
by sorting them.  Two measures keep buckets even whatever repeats: a task sends
a window only for the smallest document that holds it there (the others are
settled on the spot), and word pairs common in a sample of documents are
minimisers of last resort.  The sample shapes the load, never the result.

Rows with a null ``doc_id`` are neither judged nor held against others; null
and empty texts have no words; rows that repeat a ``doc_id`` aren't earlier than
one another.  Other columns pass through.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.worker import ship_by_value
from tablelens.llm import words as w
from tablelens.llm.tables import bucket_count, durable

WINDOW = 13
PAIR = 2
#: Documents sampled to find common word pairs, their largest size, and the share that makes a pair common.
SAMPLE_DOCS, SAMPLE_BYTES, COMMON_SHARE = 2000, 20_000, 0.01
BUCKET_BYTES = 24 << 20

ship_by_value(__name__)

_PACKED = "bucket int, runs int, docs binary, places binary, sizes binary, text_bytes long, text binary"
_SPANS = "doc_id long, tag int, place int, size int"


def _window_keys(words: w.Words) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all windows by first word, and whether each lies within one text."""
    keys = w.phrase_keys(words.key, WINDOW)
    return keys, words.text[:len(keys)] == words.text[WINDOW - 1:][:len(keys)]


def _minimisers(words: w.Words, n: int, common: np.ndarray) -> np.ndarray:
    pairs = w.phrase_keys(words.key, PAIR) >> np.uint64(1)
    if len(common):
        at = np.minimum(np.searchsorted(common, pairs), len(common) - 1)
        pairs = pairs | (np.uint64(1 << 63) * (common[at] == pairs))
    span, low = 1, pairs
    while span * 2 <= WINDOW - PAIR + 1:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[:n], low[WINDOW - PAIR + 1 - span:][:n])


def _earliest(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window, the smallest document among its copies."""
    order = np.argsort(keys)
    ranked = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    low = np.minimum.reduceat(docs[order], first)
    out = np.empty_like(docs)
    out[order] = np.repeat(low, np.diff(np.append(first, len(keys))))
    return out


def _runs(chosen: np.ndarray, *same: np.ndarray, longest: int = 1 << 30) -> tuple[np.ndarray, np.ndarray]:
    """First and last entries of the runs of consecutive numbers in ``chosen`` that agree in all of ``same``."""
    if not len(chosen):
        return chosen, chosen
    new = np.diff(chosen) != 1
    for values in same:
        new |= values[1:] != values[:-1]
    first = np.concatenate([[0], np.flatnonzero(new) + 1])
    last = np.append(first[1:], len(chosen)) - 1
    if (last - first).max() >= longest:
        parts = (last - first) // longest + 1
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first, end = np.repeat(first, parts) + within * longest, np.repeat(last, parts)
        last = np.minimum(first + longest - 1, end)
    return chosen[first], chosen[last]


def _pack_windows(buckets: int, common: np.ndarray):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int32()), ("runs", pa.int32()), ("docs", pa.binary()), ("places", pa.binary()),
                            ("sizes", pa.binary()), ("text_bytes", pa.int64()), ("text", pa.binary())])
        for piece in w.pieces(batches, "text"):
            data, offsets = w.buffer_of(piece.column("text"))
            words = w.split_words(data, offsets)
            keys, whole = _window_keys(words)
            if not whole.any():
                continue
            ids, tags = piece.column("doc_id").to_numpy(), piece.column("tag").to_numpy().astype(np.int64)
            first_word = np.searchsorted(words.text, np.arange(len(ids)))
            at = np.flatnonzero(whole)
            text, docs = words.text[at], ids[words.text[at]]
            known = _earliest(keys[at], docs) < docs
            rows = []

            def add(bucket: int, start: np.ndarray, sizes: np.ndarray, packed: bytes | None) -> None:
                owner = words.text[start]
                places = (tags[owner] << 40) | (start - first_word[owner])
                rows.append((bucket, len(start), w.pack(np.diff(ids[owner], prepend=0)), w.pack(places),
                             w.pack(sizes.astype(np.int32)), None if packed is None else len(packed),
                             None if packed is None else pa.compress(packed, "zstd", asbytes=True)))

            settled = at[known]
            start, end = _runs(settled, text[known])
            if len(start):
                add(int(ids[0] % buckets), start, end - start + 1, None)
            lows = _minimisers(words, len(keys), common)
            start, end = _runs(at[~known], text[~known], lows[at[~known]], longest=1 << 16)
            bucket = (w.mix(lows[start]) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            start, end, bucket = start[order], end[order], bucket[order]
            view, begin, stop = memoryview(data), words.start[start], words.end[end + WINDOW - 1]
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1)) if len(bucket) else []
            for i, j in zip(cuts, [*cuts[1:], len(bucket)]):
                packed = b"".join([view[a:b] for a, b in zip(begin[i:j].tolist(), stop[i:j].tolist())])
                add(int(bucket[i]), start[i:j], stop[i:j] - begin[i:j], packed)
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    return pack


def _find_repeats(table: pa.Table) -> pa.Table:
    """Windows of one bucket that a smaller document holds too, as runs; settled ones pass through."""
    docs, places, sizes, texts = [], [], [], []
    out = [[np.zeros(0, np.int64)] for _ in range(3)]
    for row in table.select(["runs", "docs", "places", "sizes", "text_bytes", "text"]).to_pylist():
        n = row["runs"]
        own = (np.cumsum(w.unpack(row["docs"], n, np.int64)), w.unpack(row["places"], n, np.int64),
               w.unpack(row["sizes"], n, np.int32))
        if row["text"] is None:
            for known, values in zip(out, own):
                known.append(values)
        else:
            for part, values in zip((docs, places, sizes), own):
                part.append(values)
            texts.append(pa.decompress(row["text"], row["text_bytes"], "zstd", asbytes=True))
    if texts:
        docs, places, sizes = map(np.concatenate, (docs, places, sizes))
        data = np.frombuffer(b"".join(texts), np.uint8)
        words = w.split_words(data, np.concatenate([[0], np.cumsum(sizes.astype(np.int64))]))
        keys, whole = _window_keys(words)
        at = np.flatnonzero(whole)
        run = words.text[at]
        repeated = _earliest(keys[at], docs[run]) < docs[run]
        start, end = _runs(at[repeated], run[repeated])
        run = words.text[start]
        first_word = np.searchsorted(words.text, np.arange(len(docs)))
        for found, values in zip(out, (docs[run], places[run] + start - first_word[run], end - start + 1)):
            found.append(values)
    docs, places, sizes = map(np.concatenate, out)
    return pa.table({"doc_id": docs.astype(np.int64), "tag": (places >> 40).astype(np.int32),
                     "place": (places & ((1 << 40) - 1)).astype(np.int32), "size": sizes.astype(np.int32)})


def _cut(column_count: int):
    """Appends n_words and n_removed and cuts the spans, the last column, out of the text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, removed = [], [], []
            spans = batch.columns[-1]
            for text, own in zip(batch.column("text"), spans):
                text, own = text.as_py(), own.as_py()
                words = (text or "").encode().split()
                totals.append(len(words))
                if own:
                    gone = np.zeros(len(words) + 1, np.int64)
                    for place, size in own:
                        gone[place] += 1
                        gone[min(place + size + WINDOW - 1, len(words))] -= 1
                    kept = np.flatnonzero(np.cumsum(gone)[:-1] == 0)
                    text = b" ".join([words[i] for i in kept]).decode()
                    removed.append(len(words) - len(kept))
                else:
                    removed.append(0)
                texts.append(text)
            columns = [pa.array(texts, pa.string()) if name == "text" else batch.column(i)
                       for i, name in enumerate(batch.schema.names[:column_count])]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                names=[*batch.schema.names[:column_count], "n_words", "n_removed"])

    return cut


def _common_pairs(docs: DataFrame, n_docs: int) -> np.ndarray:
    """Keys of word pairs that many sampled documents hold, sorted."""
    if not n_docs:
        return np.zeros(0, np.uint64)
    sample = (docs.where(F.octet_length("text") <= SAMPLE_BYTES).sample(min(1.0, SAMPLE_DOCS / n_docs), seed=7)
              .select("text").limit(2 * SAMPLE_DOCS).toArrow().column("text").combine_chunks())
    words = w.split_words(*w.buffer_of(sample))
    pairs = w.phrase_keys(words.key, PAIR) >> np.uint64(1)
    each = np.unique(np.stack([words.text[:len(pairs)].astype(np.uint64), pairs]), axis=1)[1]
    pairs, counts = np.unique(each, return_counts=True)
    return pairs[counts >= max(3, COMMON_SHARE * len(sample))]


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and the counts ``n_words`` and ``n_removed``.

    A text that loses words comes back as its kept words with one space
    between them; any other text is unchanged.  Columns of ``docs`` named
    n_words or n_removed are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    n_docs, total = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = bucket_count(docs.sparkSession, 3 * total, BUCKET_BYTES)
    tag = F.pmod(F.xxhash64("text"), F.lit(1 << 22)).cast("int")
    spans = (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), tag.alias("tag"), "text")
             .mapInArrow(_pack_windows(buckets, _common_pairs(docs, n_docs)), _PACKED)
             .groupBy("bucket").applyInArrow(_find_repeats, _SPANS)
             .groupBy("doc_id", "tag").agg(F.collect_list(F.struct("place", "size")).alias("_spans")))
    spans = durable(spans).select(F.col("doc_id").alias("_doc"), F.col("tag").alias("_tag"), "_spans")
    joined = docs.join(spans, (docs.doc_id == spans["_doc"]) & (tag == spans["_tag"]), "left")
    fields = docs.schema.fields
    schema = T.StructType([*fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    pairs = F.transform(spans["_spans"], lambda s: F.array(s.place, s["size"])).alias("_spans")
    return joined.select(*[docs[f.name] for f in fields], pairs).mapInArrow(_cut(len(fields)), schema)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its words, those removed as repeats of earlier documents, and a digest of the kept ones."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    joined_words = F.when(F.col("n_removed") > 0, text).otherwise(
        F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")))
    return cut_repeated_passages(docs).select("doc_id", "n_words", "n_removed",
                                              F.sha2(joined_words, 256).alias("kept_sha256"))
