"""Near-duplicate documents: SuperMinHash signatures, banding, exact checks and union-find groups.

1. Each text becomes a set of word shingles and a SuperMinHash signature. Texts with the same set
   are one node from here on.
2. The signature is cut into bands. Nodes that agree on a band share a bucket.
3. Each bucket has a hub, its node that meets the most others in all its buckets: the centre of a group
   of copies. Each node is compared with the best of its hubs. Close copies of a hub are linked there
   and need no comparison with each other.
4. Nodes that are not similar enough to their hub may still be linked with one of its other nodes.
   Then both differ from the hub in the same places, so candidates are found by the rarest shingles
   in which they differ from it. Nodes of one bucket with different hubs are compared directly.
5. A pair is a link only if the full sets are similar enough. Links are grouped by union-find.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.words import map_texts, mix, shingles, words
from riskfold.session import ensure_checkpoint_dir, release

#: Signature places and places in a band. Sets of similarity 0.8 miss all 32 bands once in 20 million.
PLACES, BAND = 128, 4
WIDTH, PERCENT = 4, 80

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct hashes of the word shingles; a text shorter than ``width`` words is one shingle."""
    return np.unique(shingles(words(text)[2], width))


def super_min_hash(elements: np.ndarray, places: int = PLACES) -> np.ndarray:
    """The SuperMinHash signature of a set of 64-bit hashes, 16 bits a place (``places``: a power of 2).

    Every element visits the places in an order of its own. In step j it offers j plus a random
    fraction to its j-th place, and each place keeps its smallest offer. Offers of later steps are
    larger than all before, so the work stops once no place is empty: after one step for a large
    set, after ``places`` steps at most for a set of one element.
    """
    empty = np.uint64(np.iinfo(np.uint64).max)
    best = np.full(places, empty)
    seeds, last = mix(elements ^ _STEP)[:, None], np.uint64(places - 1)
    stride = min(places, 1 + 10 * places // max(1, len(elements)))  # steps taken at once
    for first in range(0, places if len(elements) else 0, stride):
        steps = np.arange(first, min(first + stride, places), dtype=np.uint64)
        at = steps * (seeds | np.uint64(1)) + (seeds >> np.uint64(8)) & last  # odd factors and shifts permute the places
        at ^= at >> np.uint64(3)
        at = at * (seeds >> np.uint64(16) | np.uint64(1)) + (seeds >> np.uint64(24)) & last
        at ^= at >> np.uint64(4)
        at = at * (seeds >> np.uint64(32) | np.uint64(1)) + (seeds >> np.uint64(40)) & last
        offers = (mix(seeds + steps * _STEP) >> np.uint64(8)) + (steps << np.uint64(56))
        np.minimum.at(best, at.ravel().astype(np.int64), offers.ravel())
        if not (best == empty).any():
            break
    return (mix(best) >> np.uint64(48)).astype(np.uint16)


def sketch(text: bytes, width: int = WIDTH) -> tuple:
    """Set size, two sums that identify the set, and one 64-bit key for each band of the signature."""
    elements = shingle_set(text, width)
    bands = super_min_hash(elements).reshape(-1, BAND).view(np.uint64).ravel()
    keys = mix(mix(bands) + np.arange(len(bands), dtype=np.uint64)) if len(elements) else bands[:0]
    return len(elements), int(elements.sum().view(np.int64)), int(mix(elements + _STEP).sum().view(np.int64)), keys.view(np.int64)


def connected(links: DataFrame) -> DataFrame:
    """Union-find over links (a, b): each linked ``node`` with the smallest id that it reaches, ``root``.

    Every round hangs the neighbours of each node under the smallest of them, first the larger
    neighbours, then the smaller ones, until all trees have one level. A node with very many links
    is aggregated before its links are shuffled.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before, now = None, mark(links)
    while before != now:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        wide = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        wide = wide.distinct().checkpoint()
        near = wide.join(smallest(wide), "a")
        links = (near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(near.select("a", F.col("least").alias("b")))
                 .where("a > b").distinct().checkpoint())
        before, now = now, mark(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                    width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One row per input row: id, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked if their sets of ``width``-word shingles (A-Z read as a-z) have a
    Jaccard similarity of ``percent`` or more; ``component_id`` is the smallest id reachable over
    links, and the document with that id is kept. A text without words (or NULL) is linked with
    nothing. A row without an id is linked with nothing, has no component and is kept. Repeated
    rows get equal results.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sketches = map_texts(documents, lambda text: sketch(text, width), "n_shingles long, s1 long, s2 long, bands array<long>",
                         id_column=id_column, text_column=text_column).withColumnRenamed(id_column, "id").checkpoint()
    nodes = (sketches.where("n_shingles > 0 and id is not null").groupBy(F.col("s1").alias("node"), "s2")
             .agg(F.min("id").alias("id"), F.max("n_shingles").alias("size"), F.first("bands").alias("bands")))
    places = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    places = places.join(shared, "bucket").checkpoint()
    release(documents.sparkSession)
    met = places.groupBy("node", "size").agg(F.sum("members").alias("met"))
    hubs = places.join(met, ["node", "size"]).groupBy("bucket").agg(F.max(F.struct("met", "node", "size")).alias("hub"))
    members = places.join(hubs, "bucket").select("bucket", "node", "size", "hub").checkpoint()
    stars = members.groupBy("node", "size").agg(F.max("hub").alias("hub")).select("node", "size", F.col("hub.node").alias("hub"), F.col("hub.size").alias("hub_size"))

    sources = (sketches.join(members.select(F.col("node").alias("s1")).distinct(), "s1").groupBy("s1").agg(F.min("id").alias("id")))
    texts = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text")).join(sources.select("id").distinct(), "id")
    sets = (map_texts(texts, lambda text: ((found := shingle_set(text, width)).view(np.int64), int(found.sum().view(np.int64))),
                      "shingles array<long>, node long", id_column="id").dropDuplicates(["node"]).select("node", "shingles").checkpoint())
    release(documents.sparkSession)

    slack = (100 - percent) / (100 + percent)  # of the sizes of two linked sets, at most this share lies in one of them only

    def similar(common, left, right):
        return 100 * common >= percent * (left + right - common)

    def with_sets(pairs: DataFrame, a: str, b: str) -> DataFrame:
        return (pairs.join(sets.select(F.col("node").alias(a), F.col("shingles").alias("left")), a)
                .join(sets.select(F.col("node").alias(b), F.col("shingles").alias("right")), b))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose full sets are similar enough."""
        common = F.size(F.array_intersect("left", "right"))
        return with_sets(pairs.distinct(), "a", "b").where(similar(common, F.size("left"), F.size("right"))).select("a", "b").checkpoint()

    def linked_at(stars: DataFrame) -> DataFrame:
        """Links of nodes with their hub, and among the nodes of one hub that have different roots."""
        compared = (with_sets(stars.where("node != hub"), "node", "hub")
                    .withColumn("differs", F.concat(F.array_except("left", "right"), F.array_except("right", "left")))
                    .withColumn("linked", similar((F.col("size") + F.col("hub_size") - F.size("differs")) / 2, F.col("size"), F.col("hub_size")))
                    .select("node", "hub", "size", "hub_size", "root", "linked", "differs").checkpoint())
        release(documents.sparkSession)
        at_hub = compared.where("linked").select(F.col("node").alias("a"), F.col("hub").alias("b"))

        # Two sets x and y, x not linked with the hub h, are similar enough only if 2 * |dx & dy| >= |dx| + |dy| - slack * (|x| + |y|),
        # where dx and dy are their differences from h; this is never 0. With shingles in one order, rare ones first, the first
        # one they share must therefore have enough others behind it in both differences.
        open_hubs = (compared.groupBy("hub").agg(F.min("root").alias("r"), F.max("root").alias("s"), F.min("linked").alias("all_linked"))
                     .where("r < s and not all_linked").select("hub"))
        kept = ["hub", "node", "size", "hub_size", "root", "linked"]
        differing = compared.join(open_hubs, "hub").select(*kept, F.size("differs").alias("distance"), F.explode("differs").alias("shingle"))
        common = differing.groupBy("hub", "shingle").agg(F.min("root").alias("r"), F.max("root").alias("s"), F.count("*").alias("holders")).where("r < s").drop("r", "s")
        least = F.when(F.col("linked"), F.col("distance") + slack * (F.col("hub_size") - F.col("size"))).otherwise(F.col("distance") - slack * (F.col("hub_size") + F.col("size")))
        ordered = (differing.join(common, ["hub", "shingle"]).groupBy(*kept, "distance")
                   .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("order"))
                   .select("*", F.posexplode("order").alias("place", "entry"))
                   .select("hub", "node", "size", "root", "linked", "distance", F.col("entry.shingle").alias("shingle"), (F.size("order") - F.col("place")).alias("left"), least.alias("least"))
                   .where(2 * F.col("left") >= F.col("least") - 1e-6).drop("least").checkpoint())
        release(documents.sparkSession)
        x, y = ordered.where("not linked").alias("x"), ordered.alias("y")
        needed = F.col("x.distance") + F.col("y.distance") - slack * (F.col("x.size") + F.col("y.size"))
        beside = (x.join(y, ["hub", "shingle"]).where("x.root != y.root and (x.node < y.node or y.linked)")
                  .where(2 * F.least("x.left", "y.left") >= needed - 1e-6).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")))
        return at_hub.unionByName(confirmed(beside))

    links = linked_at(stars.withColumn("root", F.col("node")))

    # Nodes that met in a bucket but were compared with different hubs, and are still apart, are compared with the bucket's own hub.
    own_hub = stars.select("node", F.col("hub").alias("best")).join(connected(links), "node", "left").select("node", "best", F.coalesce("root", "node").alias("root"))
    rooted = members.join(own_hub, "node")
    mixed = rooted.groupBy("bucket").agg(F.min("root").alias("r"), F.max("root").alias("s"), F.min("best").alias("h"), F.max("best").alias("i")).where("r < s and h < i").select("bucket")
    rest = (rooted.join(mixed, "bucket").select("node", "size", F.col("hub.node").alias("hub"), F.col("hub.size").alias("hub_size"), "root").distinct().checkpoint())
    release(documents.sparkSession)
    roots = connected(links.unionByName(linked_at(rest)))

    grouped = nodes.select("node", "s2", "id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    owners = grouped.join(grouped.groupBy("root").agg(F.min("id").alias("owner")), "root").select(F.col("node").alias("s1"), "s2", "owner")
    component = F.when(F.col("id").isNotNull(), F.coalesce("owner", "id"))
    linked = F.when(F.col("n_shingles") > 0, F.col("s1"))
    return (sketches.select("id", "n_shingles", linked.alias("s1"), "s2").join(owners, ["s1", "s2"], "left")
            .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))
