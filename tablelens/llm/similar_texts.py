"""Link documents whose sets of five-word shingles are alike, and group what is linked.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``PERCENT`` per cent.  Shingles are taken from the whole text in lower
case (A to Z); a text of fewer than five words is one shingle, a text without
words has none and links with nothing.

1. Shingles travel, packed, to buckets that count how many texts hold each.
   A shingle that a single text holds can't be shared, so only texts of which
   at least ``PERCENT`` per cent of the shingles are shared can have a partner.
2. Any partner shares a shingle among the first few of the set, whatever order
   all shingles are put in.  Pairs come from the order by rarity and must also
   meet in two further orders before their sets are compared.
3. A group that holds one shingle is first compared with a few of its members.
   What that connects needs no further pairs; only members of different
   components are then compared with one another, so nothing linked is missed
   and a large group of copies never yields all its pairs.

Equal sets are one class throughout.  A null ``doc_id`` links with nothing.
Rows that repeat a ``doc_id`` with another text are documents of their own.
Ids beyond 52 bits, such as hashes, are replaced by their places in order meanwhile.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.worker import ship_by_value
from tablelens.operators.ranges import number_rows
from tablelens.llm import words as w
from tablelens.llm.tables import bucket_count, components, durable, stored

ship_by_value(__name__)

SHINGLE = 5
PERCENT = 75
BUCKET_BYTES = 24 << 20
#: A document's reference is its id followed by so many bits of its text's hash.
TAG_BITS = 10
NO_ID = -(1 << 52)

#: Factors that put all shingles in two further orders.
ORDERS = (0x2545F4914F6CDD1D, 0x27BB2EE687B0B0FD)

_TOKEN_BITS = np.uint64(48)
_PACKED = "bucket int, owner int, size int, refs binary, a binary, b binary, c binary"
_SETS = "ref long, n_shingles long, sum_a long, sum_b long, lead int, bits array<long>, shared array<long>"


def _rows(rows: list[tuple], names: list[str]) -> pa.Table:
    kinds = {"bucket": pa.int32(), "owner": pa.int32(), "size": pa.int32()}
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.table([pa.array(x, kinds.get(n, pa.binary())) for n, x in zip(names, columns)], names=names)


def _groups(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1 if len(keys) else []
    return zip([0, *cuts], [*cuts, len(keys)]) if len(keys) else iter(())


def _owner(refs: np.ndarray, owners: int) -> np.ndarray:
    return (w.mix(refs.astype(np.uint64)) % np.uint64(owners)).astype(np.int64)


def _shingle_sets(words: w.Words, n_texts: int) -> np.ndarray:
    """Sorted distinct values of text number << 48 | shingle."""
    keys = w.phrase_keys(words.key, SHINGLE)
    whole = words.text[:len(keys)] == words.text[SHINGLE - 1:][:len(keys)]
    texts, keys = [words.text[:len(keys)][whole]], [keys[whole]]
    count = np.bincount(words.text, minlength=n_texts)
    first = np.cumsum(count) - count
    for size in range(1, SHINGLE):
        short = np.flatnonzero(count == size)
        texts.append(short)
        keys.append(w.mix(w.phrase_keys(words.key, size)[first[short]] + np.uint64(size)))
    both = np.concatenate(texts).astype(np.uint64) << _TOKEN_BITS | np.concatenate(keys) >> np.uint64(16)
    both.sort()
    return both[np.concatenate([[True], both[1:] != both[:-1]])] if len(both) else both


def _pack_shingles(buckets: int, owners: int):
    names = ["bucket", "owner", "size", "refs", "a", "b", "c"]
    width = max(1, -(-(48 - int(buckets).bit_length() + 1) // 8))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in w.pieces(batches, "text"):
            refs = piece.column("ref").to_numpy()
            piece = piece.take(pa.array(np.argsort(refs, kind="stable")))
            refs = np.sort(refs, kind="stable")
            data, offsets = w.buffer_of(piece.column("text"))
            both = _shingle_sets(w.split_words(w.lower_ascii(data), offsets), len(refs))
            text, token = (both >> _TOKEN_BITS).astype(np.int64), both & np.uint64((1 << 48) - 1)
            n = np.bincount(text, minlength=len(refs))
            sums = np.zeros((2, len(refs)), np.uint64)
            if len(both):
                at = (np.cumsum(n) - n)[n > 0]
                sums[0, n > 0] = np.add.reduceat(w.mix(token + np.uint64(1)), at)
                sums[1, n > 0] = np.add.reduceat(w.mix(token ^ np.uint64(0x5851F42D4C957F2D)), at)
            sums = sums.view(np.int64)
            rows = []
            owner = _owner(refs, owners)
            order = np.argsort(owner, kind="stable")
            for i, j in _groups(owner[order]):
                own = order[i:j]
                rows.append((int((refs[0] + owner[own[0]]) % buckets), int(owner[own[0]]), j - i, w.pack(refs[own]),
                             w.pack(n[own].astype(np.int64)), w.pack(sums[0, own]), w.pack(sums[1, own])))
            # Only the first of equal sets sends its shingles, and only if its document can link at all.
            by_set = np.lexsort((np.arange(len(refs)), n, sums[1], sums[0]))
            again = np.zeros(len(refs), bool)
            again[by_set[1:]] = ((np.diff(sums[0, by_set]) == 0) & (np.diff(sums[1, by_set]) == 0)
                                 & (refs[by_set[:-1]] >> TAG_BITS != NO_ID))
            sends = (~again & (refs >> TAG_BITS != NO_ID))[text]
            text, token = text[sends], token[sends]
            bucket = (token % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket << 16 | text)
            bucket, text, rest = bucket[order], text[order], token[order] // np.uint64(buckets)
            raw = rest.view(np.uint8).reshape(-1, 8)[:, :width]
            for i, j in _groups(bucket):
                rows.append((int(bucket[i]), None, j - i, w.pack(np.diff(refs[text[i:j]], prepend=0)),
                             np.ascontiguousarray(raw[i:j]).tobytes(), None, None))
            yield from _rows(rows, names).to_batches()

    return pack


def _count_holders(buckets: int, owners: int):
    """Sends each document's owner those of its shingles that other texts hold too, with their counts."""
    names = ["owner", "size", "refs", "a", "b", "c"]
    width = max(1, -(-(48 - int(buckets).bit_length() + 1) // 8))

    def count(table: pa.Table) -> pa.Table:
        rows, refs, rest, bucket = [], [], [], 0
        for row in table.to_pylist():
            if row["owner"] is not None:
                rows.append(tuple(row[x] for x in names))
                continue
            bucket = row["bucket"]
            refs.append(np.cumsum(w.unpack(row["refs"], row["size"], np.int64)))
            raw = np.zeros((row["size"], 8), np.uint8)
            raw[:, :width] = np.frombuffer(row["a"], np.uint8).reshape(-1, width)
            rest.append(raw.view(np.uint64)[:, 0])
        if refs:
            refs, rest = np.concatenate(refs), np.concatenate(rest)
            order = np.lexsort((refs, rest))
            refs, rest = refs[order], rest[order]
            # Copies of a row that lie in several batches each send the same shingles.
            once = np.concatenate([[True], (rest[1:] != rest[:-1]) | (refs[1:] != refs[:-1])])
            refs, rest = refs[once], rest[once]
            first = np.flatnonzero(np.concatenate([[True], rest[1:] != rest[:-1]]))
            holders = np.repeat(np.diff(np.append(first, len(rest))), np.diff(np.append(first, len(rest))))
            shared = holders > 1
            refs, rest, holders = refs[shared], rest[shared], np.minimum(holders[shared], 65535).astype(np.uint16)
            token = (rest * np.uint64(buckets) + np.uint64(bucket)).astype(np.int64)
            owner = _owner(refs, owners)
            order = np.lexsort((refs, owner))
            owner, refs, token, holders = owner[order], refs[order], token[order], holders[order]
            for i, j in _groups(owner):
                rows.append((int(owner[i]), j - i, w.pack(np.diff(refs[i:j], prepend=0)), w.pack(token[i:j]),
                             w.pack(holders[i:j]), None))
        return _rows(rows, names)

    return count


def _needed(n: np.ndarray) -> np.ndarray:
    """The least number of shingles that a set of ``n`` shares with any partner."""
    return -(-PERCENT * n // 100)


def _parity(token: np.ndarray) -> np.ndarray:
    """256 bits; each shingle turns one of them over."""
    counts = np.bincount((w.mix(token.astype(np.uint64)) & np.uint64(255)).astype(np.int64), minlength=256)
    return np.packbits(counts & 1).view(np.int64)


def _gather_sets(table: pa.Table) -> pa.Table:
    """One row per document; ``shared`` lists its shared shingles, rarest first, if it can have a partner."""
    docs, postings = [[], [], [], []], [[], [], []]
    for row in table.to_pylist():
        size = row["size"]
        if row["c"] is not None:
            for part, name in zip(docs, ("refs", "a", "b", "c")):
                part.append(w.unpack(row[name], size, np.int64))
        else:
            postings[0].append(np.cumsum(w.unpack(row["refs"], size, np.int64)))
            postings[1].append(w.unpack(row["a"], size, np.int64))
            postings[2].append(w.unpack(row["b"], size, np.uint16))
    docs = [np.concatenate(x) for x in docs]
    refs, token, holders = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in postings)
    order = np.lexsort((token, holders, refs))
    refs, token = refs[order], token[order]
    start, end = np.searchsorted(refs, docs[0], "left"), np.searchsorted(refs, docs[0], "right")
    start = np.where((n := docs[1]) > 0, start, end)
    possible = (end - start >= _needed(n)) & (n > 0)
    # Unshared shingles come first in every order used, then lead shared ones belong to the prefix.
    lead = np.where(possible, (n - _needed(n) + 1) - (n - np.minimum(end - start, n)), 0)
    shared = [token[i:j] if ok else None for i, j, ok in zip(start, end, possible)]
    bits = [_parity(x) if x is not None else None for x in shared]
    return pa.table({"ref": docs[0], "n_shingles": n, "sum_a": docs[2], "sum_b": docs[3],
                     "lead": pa.array(lead, pa.int32()), "bits": pa.array(bits, pa.list_(pa.int64())),
                     "shared": pa.array(shared, pa.list_(pa.int64()))})


def _keyed(values: np.ndarray, at: np.ndarray, factor: int | None, lead: np.ndarray | None = None) -> np.ndarray:
    """Pair number << 48 | shingle, of the first ``lead`` shingles in the order that ``factor`` makes."""
    pair = np.repeat(np.arange(len(at) - 1), np.diff(at))
    token = values.astype(np.uint64)
    if factor:
        token = w.mix(token * np.uint64(factor)) >> np.uint64(16)
    keyed = pair.astype(np.uint64) << _TOKEN_BITS | token
    if lead is None:
        return keyed
    keyed.sort()
    return keyed[np.arange(len(keyed)) - at[pair] < lead[pair]]


def _of_pairs(values: np.ndarray, at: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sets of the chosen pairs only."""
    size = np.diff(at)
    return values[np.repeat(chosen, size)], np.concatenate([[0], np.cumsum(size[chosen])])


def _common(x: np.ndarray, y: np.ndarray, pairs: int) -> np.ndarray:
    """How many shingles the two sides of each pair share."""
    both = np.concatenate([x, y])
    both.sort()
    return np.bincount((both[1:][both[1:] == both[:-1]] >> _TOKEN_BITS).astype(np.int64), minlength=pairs)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that meet in every order's prefix and whose sets are alike."""
    for batch in batches:
        for slice_ in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
            a, b, na, nb, la, lb = (slice_.column(x).to_numpy() for x in ("a", "b", "n_a", "n_b", "lead_a", "lead_b"))
            sets = []
            for name in ("shared_a", "shared_b"):
                column = slice_.column(name)
                at = column.offsets.to_numpy().astype(np.int64)
                sets.append((column.flatten().to_numpy(), at - at[0]))
            left = np.arange(len(a))
            for factor in ORDERS:
                meet = _common(_keyed(*sets[0], factor, la[left]), _keyed(*sets[1], factor, lb[left]), len(left)) > 0
                left, sets = left[meet], [_of_pairs(*x, meet) for x in sets]
            common = _common(_keyed(*sets[0], None), _keyed(*sets[1], None), len(left))
            left = left[100 * common >= PERCENT * (na[left] + nb[left] - common)]
            yield pa.RecordBatch.from_arrays([pa.array(a[left]), pa.array(b[left])], names=["a", "b"])


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    side = lambda x: sets.select(F.col("ref").alias(x), F.col("n_shingles").alias(f"n_{x}"),
                                 F.col("lead").alias(f"lead_{x}"), F.col("shared").alias(f"shared_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_compare, "a long, b long")


def _close(x: str, y: str) -> Column:
    """Whether two sets can be alike, by a lower bound of how many shingles only one of them holds.

    Shingles that no other text holds count fully; of the others, at least as
    many differ as the sets' parity bits.
    """
    differ = sum((F.bit_count(F.col(f"{x}.bits")[i].bitwiseXOR(F.col(f"{y}.bits")[i])) for i in range(4)),
                 F.col(f"{x}.alone") + F.col(f"{y}.alone"))
    return (100 + PERCENT) * differ <= (100 - PERCENT) * (F.col(f"{x}.n") + F.col(f"{y}.n"))


def _connect(sets: DataFrame) -> DataFrame:
    """Components (node, component) among the representatives of equal sets."""
    heads = stored(
        sets.withColumn("n", F.col("n_shingles")).withColumn("alone", F.col("n") - F.size("shared"))
        .select(F.struct("ref", "n", "alone", "bits").alias("x"),
                F.explode(F.slice("shared", 1, F.col("lead"))).alias("token")))
    few = [F.min("x"), *[F.min_by("x", F.xxhash64(F.lit(i), "x.ref")) for i in range(3)]]
    hubs = heads.groupBy("token").agg(F.array_distinct(F.array(*few)).alias("hubs"),
                                      F.count("*").alias("holders")).where("holders > 1").drop("holders")
    ordered = [F.least("x.ref", "y.ref").alias("a"), F.greatest("x.ref", "y.ref").alias("b")]
    tried = durable(heads.join(hubs, "token").select("x", F.explode("hubs").alias("y")).where("x.ref <> y.ref")
                    .where(_close("x", "y")).select(*ordered).distinct())
    links = durable(_links(tried, sets))
    found = components(links)
    placed = stored(heads.join(found, F.col("x.ref") == found.node, "left").select(
        "token", "x", F.coalesce("component", "x.ref").alias("component")))
    main = (placed.groupBy("token", "component").agg(F.count("*").alias("n"))
            .groupBy("token").agg(F.max_by("component", "n").alias("main"), F.count("*").alias("parts"))
            .where("parts > 1").select("token", "main"))
    outside = placed.join(main, "token").where("component <> main").select(
        "token", "main", F.col("x").alias("y"), F.col("component").alias("apart"))
    rest = (outside.join(placed, "token").where("component <> apart and (component = main or x.ref < y.ref)")
            .where(_close("x", "y")).select(*ordered).distinct().join(tried, ["a", "b"], "left_anti"))
    more = durable(_links(rest, sets))
    return found if more.isEmpty() else components(links.unionAll(more))


def _group(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (ref, text): ref, n_shingles and component, the smallest ref reachable."""
    spark = docs.sparkSession
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    # Every bucket may answer every owner, so there are only a few of either for each partition.
    buckets = bucket_count(spark, 2 * total, BUCKET_BYTES, each=2)
    owners = buckets // 2
    sets = stored(docs.select("ref", "text")
                   .mapInArrow(_pack_shingles(buckets, owners), _PACKED)
                   .groupBy("bucket").applyInArrow(_count_holders(buckets, owners), _PACKED.replace("bucket int, ", ""))
                   .groupBy("owner").applyInArrow(_gather_sets, _SETS))
    linkable = sets.where((F.col("n_shingles") > 0) & (F.shiftright("ref", TAG_BITS) != NO_ID))
    classes = durable(linkable.groupBy("sum_a", "sum_b").agg(F.min("ref").alias("head")))
    heads = durable(linkable.where("shared is not null").dropDuplicates(["ref"])
                    .join(classes, F.col("ref") == F.col("head"), "left_semi"))
    found = _connect(heads)
    classes = classes.join(found, classes["head"] == found.node, "left").select(
        "sum_a", "sum_b", F.coalesce("component", "head").alias("component"))
    linked = F.when((F.col("n_shingles") > 0) & (F.shiftright("ref", TAG_BITS) != NO_ID), F.col("component"))
    return sets.drop("shared", "lead").join(classes, ["sum_a", "sum_b"], "left").select(
        "ref", "n_shingles", F.coalesce(linked, "ref").alias("component"))


def _referred(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``docs`` (doc) with ``ref``: a number in order of ``doc_id`` that tells apart texts which share one.

    Where ids don't fit into it, their places in order stand for them, listed in the second table (place, id).
    """
    number, places = F.col("doc.doc_id").cast("long"), None
    low, high = docs.agg(F.min(number), F.max(number)).first()
    if low is not None and max(-low, high) >= -NO_ID:
        places = number_rows(docs.select(number.alias("id")).where("id is not null").distinct(), ["id"], "place")
        docs = docs.join(places, number == F.col("id"), "left")
        number = F.col("place")
    ref = F.coalesce(number, F.lit(NO_ID)) * (1 << TAG_BITS) + F.pmod(F.xxhash64("doc.text"), F.lit(1 << TAG_BITS))
    return docs.select("doc", ref.alias("ref")), places


def group_similar(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest ``doc_id`` reachable."""
    rows, places = _referred(docs.select(F.struct("doc_id", "text").alias("doc")))
    doc_id = lambda x: F.when(F.shiftright(x, TAG_BITS) != NO_ID, F.shiftright(x, TAG_BITS))
    found = _group(rows.select("ref", "doc.text")).select(
        doc_id("ref").alias("doc_id"), "n_shingles", doc_id("component").alias("component_id"))
    for name in ("doc_id", "component_id") if places is not None else ():
        found = found.join(places.withColumnRenamed("place", name), name, "left").withColumn(name, F.col("id")).drop("id")
    return found.select("doc_id", "n_shingles", "component_id")


def keep_one_of_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document of each group of linked ones; a null ``doc_id`` stays."""
    rows, _ = _referred(docs.select(F.struct("*").alias("doc")))
    gone = _group(rows.select("ref", "doc.text")).where("ref <> component").select("ref").distinct()
    lone = F.when(F.col("doc.doc_id").isNull() | F.col("doc.text").isNull(), F.monotonically_increasing_id())
    return (rows.join(gone, "ref", "left_anti").withColumn("row", lone).dropDuplicates(["ref", "row"])
            .select("doc.*"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the size of its shingle set and the group of similar documents it belongs to."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "text")
    return group_similar(docs)
