"""Group documents whose texts are near copies of each other.

Texts are weighted sets: a five-word shingle weighs as often as it occurs. DartMinHash
throws hashed darts at the regions that shingles fill (as high as their weight) and
keeps the earliest dart of every signature coordinate, so two texts agree in a
coordinate with the probability of their weighted Jaccard similarity. Texts that
agree in a whole band are compared exactly, and links join into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions.rows import union_all
from storefront.llm.textbytes import Texts, mixed, runs_of_texts, weighted_elements, words_of
from storefront.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
DISTANCE = 1 - SIMILARITY + 1e-12
BANDS = 20
ROWS = 6
#: Turns against changing heads go on while they link more than this share of their pairs.
FAIR_SHARE = 0.1
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Chance of at most 0, 1, 2, ... darts in a region of unit area (Poisson, mean 1), by 2 ** 32.
_DARTS = np.cumsum(np.exp(-1) / np.cumprod(np.r_[1.0, np.arange(1, 12)])) * 2**32


def signatures(row: np.ndarray, elements: np.ndarray, rows: int, size: int = BANDS * ROWS) -> np.ndarray:
    """The earliest dart of each coordinate, for every text that has elements.

    Time runs in unit steps: in each step, an element's region has unit area and gets a
    number of darts with their times and coordinates from its hash alone. Texts whose
    coordinates are not all hit yet go on to the next steps.
    """
    never = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(rows * size, never)
    weight = np.bincount(row, minlength=rows)
    open_, time = weight > 0, 0
    goal = size * (np.log(size) + 3)
    while open_.any():
        if not open_[row].all():
            kept = open_[row]
            row, elements = row[kept], elements[kept]
        region = mixed(elements + np.uint64((time + 1) * int(_GOLDEN) % 2**64))
        darts = np.searchsorted(_DARTS, (region >> np.uint64(32)).astype(np.float64), "right")
        at = np.arange(len(region))
        for nth in range(len(_DARTS)):
            at = at[darts[at] > nth]
            if not len(at):
                break
            dart = mixed(region[at] + np.uint64(nth + 1))
            coordinate = row[at] * size + (dart % np.uint64(size)).astype(np.int64)
            when = (np.uint64(time) << np.uint64(48)) | (dart >> np.uint64(16))
            np.minimum.at(out, coordinate, when)
        time += 1
        if time * weight[open_].max() >= goal or time % 8 == 0:
            open_ &= (out.reshape(rows, size) == never).any(1)
    return out.reshape(rows, size)


def _content(texts: Texts) -> np.ndarray:
    """128-bit digests of the texts' word sequences, as two columns."""
    words = words_of(texts)
    place = np.arange(len(words.row)) - np.searchsorted(words.row, words.row, "left")
    out = np.zeros((texts.rows, 2), np.uint64)
    for i in range(2):
        np.add.at(out[:, i], words.row, mixed(words.hash + mixed(place.astype(np.uint64) + np.uint64(i + 1))) | np.uint64(1))
    return out.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in runs_of_texts(batch["text"]):
            row, elements = weighted_elements(texts, SHINGLE_WORDS)
            coordinates = signatures(row, elements, texts.rows)
            weight = np.bincount(row, minlength=texts.rows)
            bands = np.zeros((texts.rows, BANDS), np.uint64)
            for i in range(ROWS):
                bands = mixed(bands * _GOLDEN + coordinates[:, i::ROWS] + np.arange(BANDS, dtype=np.uint64))
            # Similar texts weigh nearly the same: they are in one weight class or in two that
            # meet, so every text enters its own class and the next.
            weight_class = np.floor(np.log(np.maximum(weight, 1)) / np.log(1.001 / SIMILARITY)).astype(np.uint64)
            bands = np.concatenate([mixed(bands + mixed(weight_class + np.uint64(i))[:, None]) for i in (1, 2)], 1)
            content = _content(texts)
            filled = weight > 0
            offsets = np.r_[0, np.cumsum(np.where(filled, 2 * BANDS, 0))].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(texts.first, texts.rows), pa.array(content[:, 0]), pa.array(content[:, 1]),
                    pa.ListArray.from_arrays(offsets, pa.array(bands[filled].ravel().view(np.int64))),
                ],
                ["doc_id", "content", "content2", "bands"],
            )


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text as its weighted elements, as 32-bit hashes."""
    for batch in batches:
        for texts in runs_of_texts(batch["text"]):
            row, elements = weighted_elements(texts, SHINGLE_WORDS)
            bounds = np.searchsorted(row, np.arange(texts.rows + 1))
            short = (elements >> np.uint64(32)).astype(np.uint32)
            kept = [np.unique(short[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]
            offsets = np.cumsum([0, *map(len, kept)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(kept).view(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].slice(texts.first, texts.rows), lists], ["id", "elements"]
            )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weighted Jaccard distance of each pair, from all elements of both texts."""
    for batch in batches:
        distance = np.ones(batch.num_rows)
        for i, pair in enumerate(zip(batch["a_elements"], batch["b_elements"])):
            one, other = (side.values.to_numpy() for side in pair)
            either = np.sort(np.concatenate([one, other]), kind="stable")
            shared = np.count_nonzero(either[1:] == either[:-1])
            distance[i] = 1 - shared / max(len(either) - shared, 1)
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(distance)], ["a", "b", "distance"])


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; the root is the smallest node it can reach.

    Each round hooks every node to the smallest neighbour, first over larger and then over
    smaller neighbours, until all links point to roots. Rounds grow with the logarithm of
    the longest path, and every round is a written table.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = materialize(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "least")
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = materialize(large, "larger")
        root = materialize(large.groupBy("u").agg(F.min("v").alias("m")), "least")
        small = large.join(root, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        hooked = materialize(small.unionByName(root.select("u", F.col("m").alias("v"))).distinct(), "links")
        changed = hooked.join(links, ["u", "v"], "left_anti").isEmpty() and links.join(hooked, ["u", "v"], "left_anti").isEmpty()
        links = hooked
        if changed:
            break
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots.withColumn("root", F.col("node")))


def compare_pairs(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """Pairs (a, b) with the distance of their texts, as a written table."""
    first, second = (elements.select(F.col("id").alias(side), F.col("elements").alias(f"{side}_elements")) for side in "ab")
    with_elements = pairs.select("a", "b").distinct().join(first, "a").join(second, "b")
    compared = with_elements.select("a", "b", "a_elements", "b_elements").mapInArrow(_compare, "a long, b long, distance double")
    return materialize(compared, "compared")


def rare_elements(elements: DataFrame) -> DataFrame:
    """(id, size, place, key) for the rarest elements of each text; any two similar texts share one.

    Similar texts differ in at most a fifth of their elements. So of a text's elements in
    order of rarity, the first fifth and one more hold one that the other text has among its own.
    """
    each = elements.select("id", F.explode("elements").alias("key"))
    counted = each.join(each.groupBy("key").agg(F.count(F.lit(1)).alias("n")), "key")
    ordered = counted.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"))
    first = F.slice("keys", 1, (F.size("keys") * DISTANCE).cast("int") + 1)
    placed = ordered.select("id", F.size("keys").alias("size"), F.posexplode(first).alias("place", "rare"))
    return placed.where("rare.n > 1").select("id", "size", "place", "rare.key")


def _pairs_between_groups(keys: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts in different parts that share a rare element early enough.

    Texts of given sizes are similar only if they share a certain number of elements; their
    first shared one then leaves room for the others after it. Only texts outside a key's
    largest part look for partners, so a large group makes no pairs within itself.
    """
    sizes = keys.groupBy("key", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("key")
    main = sizes.agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    keys = materialize(keys.join(main.select("key", "main"), "key"), "keys")
    others = keys.where("part <> main").select("key", *(F.col(c).alias(f"other_{c}") for c in ("id", "part", "size", "place")))
    needed = F.ceil((F.col("size") + F.col("other_size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6)
    pairs = others.join(keys, "key").where(
        F.expr("part <> other_part and (part = main or other_id < id)")
        & (F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")) >= needed)
    )
    return pairs.select(F.least("other_id", "id").alias("a"), F.greatest("other_id", "id").alias("b"))


def _members(texts: DataFrame) -> DataFrame:
    """(id, part, band) of texts that carry the list of their bands."""
    return texts.select("id", "part", F.explode("bands").alias("band"))


def _asked(members: DataFrame, turn: int) -> DataFrame:
    """(id, head, head_part): texts outside their band's largest part, each with one text of it.

    That text differs from band to band and from turn to turn, so a text meets many others
    of a large group, yet makes no more pairs than it has bands.
    """
    draw = F.struct(F.xxhash64("id", "band", F.lit(turn)), "id")
    sizes = members.groupBy("band", "part").agg(F.count(F.lit(1)).alias("n"), F.max(draw).alias("head"))
    main = sizes.groupBy("band").agg(F.max(F.struct("n", "part", "head.id")).alias("main"), F.count(F.lit(1)).alias("parts"))
    asked = members.join(main.where("parts > 1"), "band").where("part <> main.part")
    return asked.select("id", F.col("main.id").alias("head"), F.col("main.part").alias("head_part")).distinct()


def similar_groups(elements: DataFrame, bands: DataFrame) -> DataFrame:
    """(node, root) for every text linked to a similar one.

    First, every text is compared with one head of each of its bands: the text that shares
    its bands with the most others (central), as the original of many copies does. Then
    texts outside a band's largest part are compared with changing texts of that part, as
    long as a turn still links a fair share of its pairs. That settles large groups of near
    copies with fewer pairs in a turn than texts have bands. If a band still holds
    different groups, its texts are compared across groups where they share a rare
    element, which loses no similar pair.
    """
    heads = bands.groupBy("band").agg(F.max(F.struct("central", "id")).alias("head")).select("band", F.col("head.id").alias("a"))
    members = bands.join(heads, "band").select("a", F.col("id").alias("b"))
    groups = _joined_groups(None, compare_pairs(members.where("a <> b"), elements))
    parts = groups.select(F.col("node").alias("id"), F.col("root").alias("part"))
    # A band of two texts is settled by its head.
    texts = bands.where("count > 2").groupBy("id").agg(F.collect_list("band").alias("bands"))
    texts = materialize(texts.join(parts, "id", "left").withColumn("part", F.coalesce("part", "id")), "banded-texts")
    compared, turn, share = [], 0, 1.0
    while share > FAIR_SHARE:
        asked = materialize(_asked(_members(texts), turn), "asked")
        compared.append(compare_pairs(asked.select(F.col("id").alias("a"), F.col("head").alias("b")), elements))
        near = compared[-1].where(F.col("distance") <= DISTANCE).select(F.col("a").alias("id"), F.col("b").alias("head"))
        found = asked.join(near, ["id", "head"]).groupBy("id").agg(F.min("head_part").alias("joined"))
        texts = texts.join(found, "id", "left").select("id", "bands", F.coalesce("joined", "part").alias("part"))
        texts = materialize(texts, "banded-texts")
        share, turn = near.count() / max(1, compared[-1].count()), turn + 1
    members = _members(texts)
    mixed_bands = members.groupBy("band").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most")
    left = members.join(mixed_bands.select("band"), "band", "left_semi").groupBy("id").agg(F.min("part").alias("part"))
    left = materialize(left, "unsettled")
    rare = rare_elements(elements.join(left, "id", "left_semi"))
    compared.append(compare_pairs(_pairs_between_groups(materialize(rare.join(left, "id"), "rare")), elements))
    return _joined_groups(groups, union_all(compared))


def _joined_groups(groups: DataFrame | None, compared: DataFrame) -> DataFrame:
    """The groups after the similar ones among the compared pairs are linked as well."""
    links = compared.where(F.col("distance") <= DISTANCE).select("a", "b")
    if groups is not None:
        links = links.unionByName(groups.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    return materialize(components(links), "groups")


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id (the smallest doc_id of its group), class_size.

    Texts of equal words are one text from the start, however many documents hold it.
    Texts of fewer than five words are near copies only of equal ones, and so are texts
    without any word (null, empty). Rows without doc_id are left out; other columns are
    ignored.
    """
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    signed = materialize(
        documents.mapInArrow(_sign, "doc_id long, content long, content2 long, bands array<long>"), "signatures"
    )
    content = ["content", "content2"]
    firsts = materialize(signed.groupBy(*content).agg(F.min("doc_id").alias("id")), "distinct-texts")
    bands = (
        signed.join(firsts.select(*content, F.col("id").alias("doc_id")), [*content, "doc_id"], "left_semi")
        .select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
        .distinct()
    )
    shared = materialize(bands.join(bands.groupBy("band").count().where("count > 1"), "band"), "bands")
    bands = shared.join(shared.groupBy("id").agg(F.sum("count").alias("central")), "id").select("band", "id", "central", "count")
    texts = documents.withColumnRenamed("doc_id", "id").join(shared.select("id").distinct(), "id", "left_semi")
    elements = materialize(texts.mapInArrow(_elements, "id long, elements array<int>").dropDuplicates(["id"]), "elements")
    rooted = similar_groups(elements, bands).withColumnRenamed("node", "id")
    classes = firsts.join(rooted, "id", "left").withColumn("class_id", F.coalesce("root", "id")).drop("root")
    members = materialize(signed.select("doc_id", *content).join(materialize(classes, "classes").drop("id"), content), "members")
    sizes = materialize(members.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size")), "class-sizes")
    return members.join(sizes, "class_id").select("doc_id", "class_id", "class_size")
