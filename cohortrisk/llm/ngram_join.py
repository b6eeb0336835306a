"""Texts whose sets of word n-grams are similar, found by an exact join.

The n-grams of a text are ordered from rare to frequent. Similar texts share one
of their first n-grams, so an index lists only these. Three relations between
sets keep the work small:

* an n-gram that no other text has cannot be shared, so a text with too many of
  them links with nothing and never enters the index;
* the entries of an n-gram form blocks of like size and group, with the best
  position in each: a block whose positions leave too few n-grams to share is
  skipped whole;
* each text is first compared with the smallest entry of its lists. Linked
  texts have the same answers as far as groups go, so afterwards texts only
  visit other groups that a link could still join, and one link is enough.

Texts that are half as similar as a link asks form a family. Its groups share very
many n-grams, so they meet once as a family and not for each n-gram. Where a family
has too many texts outside its largest group for that, its n-grams are ordered anew,
by how many texts of the family have them: what nearly all share comes last, and
only texts that share one of their first n-grams meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.llm.components import connected_components
from cohortrisk.llm.row_ids import ROW_ID, ids_differ, in_row_ids, with_row_ids
from cohortrisk.llm.words import hash_words, mix, shingles
from cohortrisk.operators.sizing import size_checked_broadcast
from cohortrisk.sources.sinks import stage_table

#: N-grams that a task holds at a time, about.
SLICE = 2_000_000
#: N-grams of a slice that are sorted and passed on at a time, about.
SORTED = 250_000
#: Texts of a group that another text is compared with at a time, about.
BLOCK = 500
#: Texts of a part that make an n-gram common: all but two of them bypass its slice.
COMMON = 100
#: Common n-grams that are sent to all tasks, at most: 16 bytes each.
BROADCAST = 1_000_000
#: Texts of a family that visit all others, at most; beyond it they meet by n-grams of the family.
VISITORS = 10_000
#: Texts whose n-grams are found at a time, in bytes.
_PART = 4 << 20


def planes(values: np.ndarray) -> bytes:
    """Integers by byte position, which compresses well when they are in order."""
    return np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def from_planes(data: bytes | pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def parts_of(batch: pa.RecordBatch, part_bytes: int = 8 << 20) -> Iterator[tuple[list[int], list[bytes]]]:
    ids, texts, size = [], [], 0
    for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
        ids.append(doc)
        texts.append(text.as_py() or b"")
        size += len(texts[-1])
        if size > part_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _sets(batches: Iterator[pa.RecordBatch], width: int, slices: int) -> Iterator[pa.RecordBatch]:
    """Slices of n-grams with their texts, and in slice -1 the texts' sizes and fingerprints.

    An n-gram's slice gets two texts of a part in which it is common, which tell
    that several have it. The others are in slice -2, which any task can take.
    Parts have a bounded size, and so has the memory for their n-grams.
    """
    for ids, texts in (part for batch in batches for part in parts_of(batch, _PART)):
        seen: dict[tuple[int, int], int] = {}
        grams = shingles(*hash_words(texts), width)
        sizes = [len(found) for found in grams]
        prints = [int(mix(found).sum(dtype=np.uint64)) - (1 << 63) for found in grams]
        for doc, key in sorted(zip(ids, zip(sizes, prints, strict=True), strict=True)):
            seen.setdefault(key, doc)
        kept = [i for i, doc in enumerate(ids) if sizes[i] and seen.get((sizes[i], prints[i])) == doc]
        yield _slice([(-1, planes(np.array(ids)), planes(np.array(sizes)), planes(np.array(prints)))])
        if not kept:
            continue
        values = np.concatenate([grams[i] for i in kept]) >> np.uint64(16)
        texts = np.repeat(np.array(ids)[kept], np.array(sizes)[kept])
        order = np.argsort(values)
        values, texts = values[order].astype(np.int64), texts[order]
        starts = np.flatnonzero(np.diff(values, prepend=-1))
        runs = np.diff(starts, append=len(values))
        apart = np.repeat(runs >= COMMON, runs)
        if apart.any():
            apart[starts] = apart[starts[runs > 1] + 1] = False
            pieces = -(-int(apart.sum()) * 8 // SLICE)
            for v, t in zip(np.array_split(values[apart], pieces), np.array_split(texts[apart], pieces), strict=True):
                yield _slice([(-2, planes(t), planes(v), b"")])
            values, texts = values[~apart], texts[~apart]
        bounds = np.searchsorted(values, -(-(np.arange(1, slices) << 48) // slices))
        rows = zip(np.split(values, bounds), np.split(texts, bounds), strict=True)
        yield _slice([(k, planes(t), planes(v), b"") for k, (v, t) in enumerate(rows) if len(v)])


def _slice(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["slice", "texts", "numbers", "prints"])


_FOUND = "doc_id long, size long, print long, gram long, texts int"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams that several texts have, with their number of texts; the texts themselves as they come.

    The number is missing in slice -2.
    """

    def found(docs, sizes=None, prints=None, grams=None, texts=None):
        columns = zip((docs, sizes, prints, grams, texts), (pa.int64(),) * 4 + (pa.int32(),), strict=True)
        return pa.record_batch([pa.nulls(len(docs), k) if c is None else pa.array(c, k) for c, k in columns], [f.split(" ")[0] for f in _FOUND.split(", ")])

    def repeated(held):
        # each array is in order, so equal n-grams lie in the same range of all
        least, most = min(int(g[0]) for g, _ in held), max(int(g[-1]) for g, _ in held)
        ranges = sum(len(g) for g, _ in held) // SORTED + 1
        cuts = [least + (most + 1 - least) * k // ranges for k in range(ranges + 1)]
        bounds = [np.searchsorted(g, cuts).tolist() for g, _ in held]
        for k in range(ranges):
            grams, docs = (np.concatenate([h[i][b[k] : b[k + 1]] for h, b in zip(held, bounds, strict=True)]) for i in (0, 1))
            order = np.argsort(grams, kind="stable")
            grams, docs = grams[order], docs[order]
            edges = np.flatnonzero(np.diff(grams, prepend=-1, append=-1))
            texts = np.repeat(np.diff(edges), np.diff(edges))
            several = texts > 1
            yield found(docs[several], grams=grams[several], texts=texts[several].astype(np.int32))

    current, held = None, []
    for batch in batches:
        for place, *data in zip(*batch.columns, strict=True):
            place, (docs, numbers, prints) = place.as_py(), (d.as_buffer() for d in data)
            if place == -1:
                yield found(from_planes(docs), from_planes(numbers), from_planes(prints))
                continue
            if place == -2:
                yield found(from_planes(docs), grams=from_planes(numbers))
                continue
            if place != current and held:
                yield from repeated(held)
                held = []
            current = place
            held.append((from_planes(numbers), from_planes(docs)))
    if held:
        yield from repeated(held)


def _meet(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """One link of each guest with each other group in a block, whose texts come before their guests."""
    current, ids, sizes, grams, groups = None, [], [], [], []
    for batch in batches:
        links = []
        lists = batch["grams"]
        for k, (host, block, guest, doc, size, group) in enumerate(zip(*(batch[c].to_pylist() for c in ("host", "block", "guest", "id", "size", "group")), strict=True)):
            own = lists[k].values.to_numpy()
            if (host, block) != current:
                current, ids, sizes, grams, groups = (host, block), [], [], [], []
            if not guest:
                ids.append(doc)
                sizes.append(size)
                grams.append(own)
                groups.append(group)
            elif ids:
                if isinstance(grams, list):
                    starts = np.cumsum([0, *(len(g) for g in grams[:-1])])
                    grams, sizes = np.concatenate(grams), np.array(sizes)
                own = np.sort(own)
                place = np.minimum(np.searchsorted(own, grams), len(own) - 1)
                shared = np.add.reduceat((own[place] == grams).astype(np.int64), starts)
                found = np.flatnonzero(100 * shared >= percent * (sizes + size - shared))
                one_each = {groups[i]: ids[i] for i in found.tolist() if groups[i] != group}
                links += [(doc, other) for other in one_each.values()]
        yield pa.record_batch([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def _in_mixed_places(texts: DataFrame) -> DataFrame:
    """The texts of places with several groups, with the place's largest group, its blocks and the texts of other groups."""
    counts = texts.groupBy("place", "group").agg(F.count("*").alias("n"))
    mixed = counts.groupBy("place").agg(
        F.max(F.struct("n", "group"))["group"].alias("largest"),
        F.ceil(F.sum("n") / BLOCK).alias("blocks"),
        (F.sum("n") - F.max("n")).alias("visitors"),
    )
    return texts.join(mixed.where("visitors > 0"), "place")


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of texts linked by the Jaccard similarity of their word n-grams.

    Words are runs without ASCII white space, A-Z as a-z. A text with fewer than
    ``width`` words has one n-gram, the whole text; null texts and those without
    words have none and link with nothing. Texts link when the shared n-grams
    are ``percent`` of all n-grams of both, or more. Returns ``doc_id,
    n_shingles, component_id`` for each row: the size of the set and the
    smallest id reachable by links. Rows that share an id, or have none, are
    separate texts; those without come last.
    """
    if not ids_differ(docs, id_col):
        return in_row_ids(docs, lambda rows: similar_texts(rows, width, percent, ROW_ID, text_col), ["doc_id", "component_id"], id_col, text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = size // (6 * SLICE) + 1
    sets = texts.mapInArrow(lambda batches: _sets(batches, width, slices), "slice int, texts binary, numbers binary, prints binary")
    spread = F.when(F.col("slice") < 0, F.xxhash64("texts")).otherwise(F.col("slice"))
    found = stage_table(sets.repartition("slice", spread).sortWithinPartitions("slice").mapInArrow(_count, _FOUND), "ngrams")

    sizes = found.where("size is not null").select("doc_id", "size", "print")
    same = stage_table(sizes.where("size > 0").groupBy("size", "print").agg(F.min("doc_id").alias("id")), "ngram-sets")

    def least(size: Column) -> Column:
        """Fewest n-grams that a text of this size shares with a similar one."""
        return F.ceil(size * percent / 100).cast("int")

    shared = found.where("gram is not null")
    common = shared.where("texts is null").groupBy("gram").agg(F.count("*").alias("often"))
    # every text must see an n-gram at the same place of the order
    shared = shared.join(size_checked_broadcast(common, BROADCAST), "gram", "left").withColumn("texts", F.coalesce("often", "texts"))
    known = shared.groupBy(F.col("doc_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("texts", "gram"))).alias("grams"))
    candidates = known.join(same, "id").where(F.size("grams") >= least(F.col("size"))).select("id", "size", F.col("grams.gram").alias("grams"))
    candidates = stage_table(candidates, "ngram-candidates")
    first = F.slice("grams", 1, F.size("grams") - least(F.col("size")) + 1)
    entries = stage_table(
        candidates.select("id", "size", F.size("grams").alias("known"), F.posexplode(first).alias("position", "gram"))
        .select("id", "size", "gram", (F.col("known") - F.col("position")).alias("left")),
        "ngram-index",
    )

    leaders = entries.groupBy("gram").agg(F.min(F.struct("size", "id")).alias("leader"), F.count("*").alias("n")).where("n > 1")
    stars = entries.join(leaders, "gram").select(F.col("id").alias("a"), F.col("leader.id").alias("b")).where("a <> b").distinct()
    a = candidates.select(F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("grams").alias("grams_a"))
    b = candidates.select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("grams").alias("grams_b"))
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    compared = stars.join(a, "a").join(b, "b").select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"), both.alias("shared"))
    compared = stage_table(compared, "ngram-stars").withColumn("either", F.col("sizes") - F.col("shared"))
    links = compared.where(100 * F.col("shared") >= percent * F.col("either")).select("a", "b")
    groups = connected_components(links).withColumnRenamed("component_id", "group")
    families = connected_components(compared.where(200 * F.col("shared") >= percent * F.col("either"))).withColumnRenamed("component_id", "family")
    members = candidates.select("id").join(groups, "id", "left").join(families, "id", "left")
    members = stage_table(members.select("id", F.coalesce("group", "id").alias("group"), F.coalesce("family", "id").alias("family")), "ngram-groups")

    grouped = entries.join(members, "id")
    band = F.floor(F.log("size") / F.lit(-np.log(percent / 100))) if percent < 100 else F.col("size")
    grouped = stage_table(grouped.select("id", "size", "gram", "left", "group", "family", band.cast("long").alias("band")), "ngram-blocks")
    blocks = grouped.groupBy("gram", "family", "group", "band").agg(F.min("size").alias("size"), F.max("left").alias("left"))

    def may_link(size_a: str, left_a: str, size_b: str, left_b: str) -> Column:
        """Whether the n-grams from here on are enough for both sizes."""
        sizes = F.col(size_a) + F.col(size_b)
        return F.least(left_a, left_b) * (100 + percent) >= sizes * percent

    one = blocks.select("gram", *(F.col(c).alias(f"{c}_a") for c in ("family", "group", "band", "size", "left")))
    two = blocks.select("gram", *(F.col(c).alias(f"{c}_b") for c in ("family", "group", "band", "size", "left")))
    open_blocks = one.join(two, "gram").where((F.col("family_a") < F.col("family_b")) & (F.abs(F.col("band_a") - F.col("band_b")) <= 1))
    open_blocks = open_blocks.where(may_link("size_a", "left_a", "size_b", "left_b")).select("gram", "group_a", "band_a", "group_b", "band_b")
    # the smaller group visits the larger, whose texts are dealt out in blocks
    many = grouped.select("group", "id").distinct().groupBy("group").agg(F.count("*").alias("n"))
    open_blocks = open_blocks.join(many.select(F.col("group").alias("group_a"), F.col("n").alias("n_a")), "group_a")
    open_blocks = open_blocks.join(many.select(F.col("group").alias("group_b"), F.col("n").alias("n_b")), "group_b")
    sides = {s: F.struct(F.col(f"group_{s}").alias("group"), F.col(f"band_{s}").alias("band"), F.ceil(F.col(f"n_{s}") / BLOCK).alias("blocks")) for s in "ab"}
    a_visits = F.col("n_a") < F.col("n_b")
    visits = stage_table(
        open_blocks.select("gram", F.when(a_visits, sides["a"]).otherwise(sides["b"]).alias("guest"), F.when(a_visits, sides["b"]).otherwise(sides["a"]).alias("host"))
        .select("gram", F.col("guest.group").alias("group"), F.col("guest.band").alias("band"), F.col("host.group").alias("host"), F.col("host.blocks").alias("blocks")),
        "ngram-visits",
    )
    guests = visits.join(grouped, ["gram", "group", "band"]).select("host", "id", "blocks").distinct()
    guests = guests.select("host", "id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("guest"))
    hosts = visits.select("host", "blocks").distinct().join(grouped.select(F.col("group").alias("host"), "id").distinct(), "host")
    hosts = hosts.select("host", "id", F.pmod(F.xxhash64("id"), "blocks").alias("block"), F.lit(False).alias("guest"))

    # within a family, all but the largest group visit the others
    relatives = stage_table(_in_mixed_places(members.select(F.col("family").alias("place"), "id", "group")), "ngram-relatives")
    places = relatives.where(F.col("visitors") <= VISITORS)
    crowd = relatives.where(F.col("visitors") > VISITORS).select("place", "id", "group")
    if not crowd.isEmpty():
        own = crowd.join(candidates, "id").select("place", "id", "group", "size", F.explode("grams").alias("gram"))
        own = own.join(own.groupBy("place", "gram").agg(F.count("*").alias("texts")).where("texts > 1"), ["place", "gram"])
        own = own.groupBy("place", "id", "group", "size").agg(F.sort_array(F.collect_list(F.struct("texts", "gram"))).alias("grams"))
        own = own.where(F.size("grams") >= least(F.col("size"))).select("place", "id", "group", F.explode(first).alias("first"))
        # texts of two places with equal hashes are compared in vain, no more
        places = places.unionByName(_in_mixed_places(own.select(F.xxhash64("place", "first.gram").alias("place"), "id", "group")))
    # blocks below zero, as a family has the id of one of its groups
    hosts = hosts.union(places.select("place", "id", -1 - F.pmod(F.xxhash64("id"), "blocks"), F.lit(False)))
    visitors = places.where(F.col("group") != F.col("largest"))
    guests = guests.union(visitors.select("place", "id", F.explode(F.sequence(-F.col("blocks"), F.lit(-1).cast("long"))), F.lit(True)))
    met = hosts.unionByName(guests).join(candidates, "id").join(members, "id").select("host", "block", "guest", "id", "size", "group", "grams")
    met = met.repartition("host", "block").sortWithinPartitions("host", "block", "guest")
    groups = connected_components(links.union(met.mapInArrow(lambda batches: _meet(batches, percent), "a long, b long")))

    classes = same.join(groups, "id", "left").select("size", "print", F.coalesce("component_id", "id").alias("component_id"))
    return sizes.join(classes, ["size", "print"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_similar_texts(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The first row of each group of similar texts, all columns as they are, also where ids are null or repeated."""
    rows = with_row_ids(docs)
    kept = similar_texts(rows, width, percent, ROW_ID).where("doc_id = component_id").select(F.col("doc_id").alias("__kept_id"))
    return rows.join(kept, rows[ROW_ID] == F.col("__kept_id"), "left_semi").drop(ROW_ID)
