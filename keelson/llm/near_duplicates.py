"""Near-duplicate documents by an LSH forest of MinHash signatures.

Documents are sets of word shingles. Each tree of the forest sorts the documents by their
signature, starting with components of its own, so that similar documents stand close
together: the longer the common prefix, the more alike. Neighbours in these orders are
candidates; where many share a prefix, the region is followed to deeper components, and its
most typical documents are compared with all others in it. Links are confirmed on the full
sets, in rounds: once documents are known to belong together, no more of their pairs need
to be looked at. Documents that still stand in a crowd at the last component are joined on
their rarest shingles at the end, which misses no link between groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import connected_components, saved
from keelson.llm.words import column_function, mixed, split_words, strings

#: Components of a signature. Each tree starts with ``OWN`` of its own, so there are ``SIZE // OWN`` trees.
SIZE, OWN = 64, 4
#: Regions of up to ``REGION`` documents are compared in full, others at the next component.
REGION = 8
#: How many of a large region's most typical documents are compared with all of it.
TYPICAL = 3
#: A shingle that more documents of a crowd hold first has them compared with one of them before they meet.
HEAVY = 32
#: Bits of a shingle's hash that tell its place in the table of how common shingles are.
COMMON_BITS = 19
#: Bits of the filter that spares texts without candidates a shuffle.
FILTER_BITS = 1 << 26
SKETCH = "size long, print binary, prefix binary, rest binary"


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Ascending hashes of each text's distinct shingles of ``words`` words, A-Z read as a-z.

    A text with fewer words is one shingle; one without words has none.
    """
    offsets, codes, distinct = split_words(pc.ascii_lower(texts))
    hashed = np.array([int.from_bytes(hashlib.blake2b(w.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little") for w in strings(distinct)] + [0], np.uint64)[codes]
    powers = np.cumprod(np.full(words, 0xD6E8FEB86659FD93, np.uint64))
    total = np.zeros(max(len(hashed) - words + 1, 0), np.uint64)
    for k in range(words):
        total += hashed[k : k + len(total)] * powers[k]
    total = mixed(total)
    for start, stop in zip(offsets, offsets[1:]):
        if stop - start >= words:
            own = np.sort(total[start : stop - words + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        else:
            whole = (hashed[start:stop] * powers[: stop - start]).sum(dtype=np.uint64, keepdims=True)
            yield mixed(whole + np.uint64(stop - start))[: int(stop > start)]


def sketches(texts: pa.Array, words: int) -> pa.Array:
    """Size, fingerprint and MinHash signature of each text's set; the signature's components whole (``prefix``) and cut to a byte (``rest``)."""
    factors = mixed(np.arange(1, SIZE + 1, dtype=np.uint64)) | np.uint64(1)
    sizes, prints, prefixes, rests = [], [], [], []
    for own in shingle_sets(texts, words):
        least = np.full(SIZE, ~np.uint64(0))
        for start in range(0, len(own), 4096):
            least = np.minimum(least, (own[start : start + 4096, None] * factors).min(axis=0))
        least = mixed(least) >> np.uint64(32)
        sizes.append(len(own))
        prints.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
        prefixes.append(least.astype(">u4").tobytes())
        rests.append(least.astype(np.uint8).tobytes())
    fields = [pa.array(sizes, pa.int64()), *(pa.array(x, pa.binary()) for x in (prints, prefixes, rests))]
    return pa.StructArray.from_arrays(fields, ["size", "print", "prefix", "rest"])


def forest(sketched: DataFrame) -> DataFrame:
    """A row for each document and tree: its signature from the tree's own components on, as a sortable key."""
    trees = sketched.select("id", "prefix", "rest", F.explode(F.sequence(F.lit(0), F.lit(SIZE // OWN - 1))).alias("tree"))
    own = F.substring("prefix", F.col("tree") * 4 * OWN + 1, F.lit(4 * OWN))
    after, before = F.substring("rest", F.col("tree") * OWN + 1, F.lit(SIZE)), F.substring("rest", F.lit(1), F.col("tree") * OWN)
    return trees.select("tree", F.concat(own, after, before).alias("key"), "id")


def neighbours(rows: pa.Table, alike: float) -> pa.RecordBatch:
    """Pairs of documents that stand close in sorted rows of the forest and whose signatures agree in a share of at least ``alike``.

    A document paired with itself stands in a region that wasn't compared in full: one too
    large at the last component, or one at either end of the rows, which may go on beyond.
    """
    count = len(rows)
    column = rows["key"].combine_chunks()
    width = 4 * OWN + SIZE
    keys = np.frombuffer(column.buffers()[2], np.uint8)[column.offset * width :][: count * width].reshape(count, width)
    ids, tree = rows["id"].to_numpy(), rows["tree"].to_numpy()
    rest = keys[:, 4 * OWN :]
    lefts, rights, agreed = [], [], []

    def compare(left: np.ndarray, right: np.ndarray) -> None:
        for start in range(0, len(left), 1 << 16):
            a, b = left[start : start + (1 << 16)], right[start : start + (1 << 16)]
            agree = (rest[a] == rest[b]).sum(axis=1)
            close = agree >= alike * SIZE
            lefts.append(a[close])
            rights.append(b[close])
            agreed.append(agree[close])

    crowded = np.zeros(count, bool)
    open_ = np.ones(count, bool)  # documents in regions that are still too large
    start = np.concatenate([[True], tree[1:] != tree[:-1]])
    for depth in range(1, OWN + 1):
        same = keys[1:, 4 * (depth - 1) : 4 * depth] == keys[:-1, 4 * (depth - 1) : 4 * depth]
        start[1:] |= ~same.all(axis=1)
        region = np.cumsum(start) - 1
        begins = np.flatnonzero(start)
        sizes = np.diff(np.append(begins, count))
        done = open_ & (sizes[region] <= REGION)
        for k in range(1, REGION):
            # What is still too large at the last component only has its next neighbours compared.
            looked = open_ if depth == OWN and k <= TYPICAL else done
            left = np.flatnonzero(looked[: count - k] & (region[: count - k] == region[k:]))
            if not len(left):
                break
            compare(left, left + k)
        for begin, size in zip(begins[sizes > REGION], sizes[sizes > REGION]):
            own = rest[begin : begin + size]
            counts = np.bincount((own + np.arange(SIZE) * 256).ravel(), minlength=SIZE * 256).reshape(SIZE, 256)
            common = (own == counts.argmax(axis=1)).sum(axis=1)
            members = np.arange(begin, begin + size)
            for leader in begin + np.argsort(-common, kind="stable")[:TYPICAL]:
                compare(np.full(size - 1, leader), members[members != leader])
        open_ &= ~done
        if depth == OWN:
            crowded = open_ | (region == 0) | (region == region[-1])
    own = np.unique(ids[crowded])
    left, right = ids[np.concatenate(lefts or [[]]).astype(np.int64)], ids[np.concatenate(rights or [[]]).astype(np.int64)]
    larger, smaller = np.maximum(left, right), np.minimum(left, right)
    order = np.lexsort((smaller, larger))
    larger, smaller, agree = larger[order], smaller[order], np.concatenate(agreed or [[]]).astype(np.int64)[order]
    new = np.concatenate([[True], (larger[1:] != larger[:-1]) | (smaller[1:] != smaller[:-1])])[: len(order)] & (larger != smaller)
    columns = {"a": (larger[new], own), "b": (smaller[new], own), "agree": (agree[new], np.full(len(own), SIZE))}
    return pa.RecordBatch.from_pydict({name: np.concatenate(parts) for name, parts in columns.items()})


def candidates(sketched: DataFrame, alike: float, block: int = 50_000) -> DataFrame:
    """Distinct pairs ``a`` > ``b`` of documents that the forest finds alike, and in how many components they ``agree``.

    Documents in crowds are paired with themselves (see ``neighbours``).
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= block:
                rows = pa.Table.from_batches(held)
                yield neighbours(rows, alike)
                held = rows.slice(len(rows) - 2 * REGION).combine_chunks().to_batches()  # neighbours across the cut
        if held:
            yield neighbours(pa.Table.from_batches(held), alike)

    ordered = forest(sketched).repartitionByRange("tree", "key", "id").sortWithinPartitions("tree", "key", "id")
    return ordered.mapInArrow(look, "a long, b long, agree long").groupBy("a", "b").agg(F.max("agree").alias("agree"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` hundredths of their union."""

    def similar(both: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(*(side.to_pylist() for side in both.flatten())):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pa.array(found, pa.bool_())

    joined = pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("_a")), "a").join(sets.select(F.col("id").alias("b"), F.col("set").alias("_b")), "b")
    return joined.filter(F.arrow_udf(similar, "boolean")(F.struct("_a", "_b"))).select("a", "b")


def common_shingles(sets: DataFrame) -> np.ndarray:
    """About how many of the sets hold a shingle, by the first ``COMMON_BITS`` bits of its hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COMMON_BITS, np.int64)
        for batch in batches:
            for own in batch["set"]:
                np.add.at(total, np.frombuffer(own.as_buffer(), np.uint64) >> np.uint64(64 - COMMON_BITS), 1)
        place = np.flatnonzero(total > 1)
        yield pa.RecordBatch.from_pydict({"place": place, "sets": total[place]})

    counted = sets.select("set").mapInArrow(count, "place long, sets long").groupBy("place").agg(F.sum("sets").alias("sets")).toArrow()
    total = np.zeros(1 << COMMON_BITS, np.uint32)
    total[counted["place"].to_numpy()] = np.minimum(counted["sets"].to_numpy(), 0xFFFFFFFF)
    return total


def first_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, so many that sets sharing ``percent`` hundredths of their union share one of them.

    With the shingles of all sets in one order, the first that two such sets share is among
    the first few of both, and where it stands limits how many more they can share: ``most``
    is the size of the largest set that is similar enough if all from here on is shared. With
    rare shingles first, what many documents share comes too late to pair them. The order only
    has to be the same for all sets, so rough counts do.
    """
    common = common_shingles(sets)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                shingles, counts, sizes, most = [], [], [], []
                part = batch.slice(start, 256)
                for own in part["set"]:
                    own = np.frombuffer(own.as_buffer(), np.uint64)
                    size = len(own)
                    count = size + 1 - -(-percent * size // 100)
                    shingles.append(own[np.lexsort((own, common[own >> np.uint64(64 - COMMON_BITS)]))[:count]].view(np.int64))
                    most.append(((100 + percent) * (size - np.arange(count)) - percent * size) // percent)
                    counts.append(count)
                    sizes.append(size)
                rows = np.repeat(np.arange(len(part)), counts)
                columns = {"shingle": np.concatenate(shingles), "id": part["id"].take(pa.array(rows))}
                yield pa.RecordBatch.from_pydict(columns | {"size": np.array(sizes)[rows], "most": np.concatenate(most)})

    return saved(sets.select("id", "set").mapInArrow(first, "shingle long, id long, size long, most long"), "shingles")


def to_leaders(rows: DataFrame) -> DataFrame:
    """Each document with the smallest one that holds the most widely held of its ``first_shingles``, if held by over ``HEAVY``.

    Where thousands of documents share a template, these few pairs put most of them in one group.
    """
    heavy = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"), F.min(F.struct("size", "id", "most")).alias("leader"))
    heavy = saved(heavy.filter(F.col("holders") > HEAVY), "heavy")
    held = probably_in(rows.select(F.col("shingle").alias("id"), F.struct("id", "size", "most").alias("doc")), heavy.select(F.col("shingle").alias("id")))
    held = held.join(heavy, F.col("id") == F.col("shingle")).filter("doc.id != leader.id and doc.size <= leader.most and leader.size <= doc.most")
    led = held.groupBy("doc.id").agg(F.max_by("leader.id", F.struct("holders", "shingle")).alias("leader"))
    return led.select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b")).distinct()


def across_groups(rows: DataFrame) -> DataFrame:
    """All pairs of documents of different ``group`` that can be similar enough by their ``first_shingles``.

    Holders of a shingle meet by size: a document only meets those at least as large as itself that it
    can be similar to, and only where such a one of another group exists.
    """
    shared = rows.groupBy("shingle").agg(F.min("group").alias("_low"), F.max("group").alias("_high"), F.min("size").alias("_least"), F.max("most").alias("_most"))
    shared = saved(shared.filter("_low < _high and _least <= _most").select(F.col("shingle").alias("id")), "shared")
    named = probably_in(rows.select(F.col("shingle").alias("id"), F.struct("id", "group", "size", "most").alias("doc")), shared)
    band = lambda size: F.floor(2 * F.log2(size)).cast("int")
    larger = named.withColumn("band", band("doc.size"))
    ranges = larger.groupBy("id", "band").agg(
        F.min("doc.group").alias("_low"), F.max("doc.group").alias("_high"), F.min("doc.size").alias("_least"), F.max("doc.most").alias("_most")
    )
    smaller = named.filter("doc.size <= doc.most").withColumn("band", F.explode(F.sequence(band("doc.size"), band("doc.most"))))
    smaller = smaller.join(ranges, ["id", "band"]).filter("(_low != doc.group or _high != doc.group) and _least <= doc.most and doc.size <= _most")
    met = smaller.select("id", "band", "doc").join(larger.select("id", "band", F.col("doc").alias("other")), ["id", "band"])
    met = met.filter("doc.group != other.group and doc.size <= other.size and other.size <= doc.most and doc.size <= other.most")
    return met.select(F.greatest("doc.id", "other.id").alias("a"), F.least("doc.id", "other.id").alias("b")).distinct()


def marked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``_maybe`` to rows: false for most whose ``id`` is not in ``ids``, true for all others; without a shuffle.

    The ids set bits of a bitmap of ``FILTER_BITS``, 8 MB however many there are. The fuller
    the bitmap, the more others are marked too.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    marks = ids.select(bit.alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_bucket"))
    marks = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_marks"))
    found = rows.withColumn("_bit", bit).join(F.broadcast(marks), F.bitmap_bucket_number("_bit") == F.col("_bucket"), "left")
    place = F.bitmap_bit_position("_bit")
    byte = F.conv(F.hex(F.substring("_marks", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return found.select(*rows.columns, F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False)).alias("_maybe"))


def probably_in(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Leave out most rows whose ``id`` is not in ``ids``."""
    return marked(rows, ids).filter("_maybe").drop("_maybe")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar texts.

    Returns a row for each of ``docs``: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest ``doc_id`` of the group) and ``kept`` (whether the document is
    that one). Two documents are linked if their sets share ``percent`` hundredths of their
    union. A document without words is linked with nothing. So is a row without ``doc_id``:
    its ``component_id`` is null, and it is kept. Rows that repeat a ``doc_id`` each get the
    group of their own text.
    """
    sketch = column_function(lambda texts: sketches(texts, words), SKETCH)
    sketched = saved(docs.select(F.col("doc_id").alias("id"), sketch("text").alias("_sketch")).select("id", "_sketch.*"), "sketches")

    # Equal sets are one class; only its first document goes on.
    usable = sketched.filter("id is not null and size > 0")
    classes = saved(usable.groupBy("print").agg(F.min("id").alias("first")), "classes")
    firsts = usable.join(classes, (F.col("id") == F.col("first")) & (sketched["print"] == classes["print"]), "left_semi")
    near = saved(candidates(firsts, alike=percent / 100 - 0.22), "candidates")
    pairs, crowded = near.filter("a != b"), near.filter("a = b").select(F.col("a").alias("id"))

    wanted = near.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    encode = column_function(lambda texts: pa.array([own.tobytes() for own in shingle_sets(texts, words)], pa.binary()), "binary")
    texts = probably_in(docs.select(F.col("doc_id").alias("id"), "text"), wanted)
    repeated = saved(sketched.groupBy("id").count().filter("count > 1").select("id"), "repeated")
    if not repeated.isEmpty():  # only these texts are shuffled
        texts = texts.join(repeated, "id", "left_anti").union(texts.join(repeated, "id", "left_semi").dropDuplicates(["id"]))
    sets = saved(texts.select("id", encode("text").alias("set")), "sets")

    # First each document's most similar candidate, then all pairs that would still join two groups.
    both = pairs.union(pairs.select("b", "a", "agree"))
    best = both.groupBy("a").agg(F.max_by("b", F.struct("agree", "b")).alias("b"))
    best = best.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = saved(confirmed(best, sets, percent), "links")
    groups = connected_components(links)
    group = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"_{side}"))
    rest = pairs.join(best, ["a", "b"], "left_anti").join(group("a"), "a", "left").join(group("b"), "b", "left")
    rest = rest.filter(F.coalesce("_a", "a") != F.coalesce("_b", "b")).select("a", "b")
    links = saved(links.union(confirmed(rest, sets, percent)), "links")

    # Last, what the forest can have missed where many documents are alike.
    rows = first_shingles(sets.join(crowded, "id", "left_semi"), percent)
    led = saved(to_leaders(rows), "led")
    if not led.isEmpty():
        links = saved(links.union(confirmed(led, sets, percent)), "links")
    groups = connected_components(links)
    grouped = rows.join(groups, F.col("id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "id"))
    missed = confirmed(across_groups(saved(grouped.select(*rows.columns, "group"), "grouped")), sets, percent)
    groups = connected_components(links.union(missed))

    members = classes.join(groups, F.col("first") == F.col("node"), "left").select("print", F.coalesce("component", "first").alias("component_id"))
    found = sketched.join(members, "print", "left")
    component = F.when(F.col("size") > 0, F.coalesce("component_id", "id")).otherwise(F.col("id"))
    found = found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.when(F.col("id").isNotNull(), component).alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest ``doc_id``, and one row of it."""
    found = near_duplicates(docs, words, percent).filter("doc_id is not null")
    ids = saved(found.groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("rows")), "kept")
    rows = marked(docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("_doc")), ids.filter("not kept or rows > 1").select(F.col("doc_id").alias("id")))
    # Only texts whose id is repeated, and few others, need to meet the exact list.
    kept = ids.filter("kept").select(F.col("doc_id").alias("id"), "rows")
    listed = probably_in(rows.filter("_maybe").drop("_maybe"), kept.select("id")).join(kept, "id")
    left = rows.filter("not _maybe").select("_doc").union(listed.filter("rows = 1").select("_doc"))
    return left.union(listed.filter("rows > 1").dropDuplicates(["id"]).select("_doc")).select("_doc.*")
