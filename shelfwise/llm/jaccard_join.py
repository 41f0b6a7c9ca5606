"""Documents whose word-shingle sets are similar, by an exact Jaccard join.

Two sets with Jaccard similarity ``t`` or more share at least ``t`` times the
larger set, so each misses only a bounded number of its own shingles in the
other.  With all sets in one order, a prefix longer than that number by ``m``
must therefore hold ``m`` shared shingles.  The join uses this in two steps:

1. Every set offers a short prefix and needs a few of its shingles to occur
   in another set.  This settles most documents.
2. The others have candidates to pay for, so their prefixes grow to about
   half the set and need correspondingly more shared shingles.  The rarest of
   these tie candidates together into families.

Only members of one family can be similar.  They are compared exactly, in
blocks of bounded size, so a large family spreads over many tasks and no list
of all its pairs is ever written: a block gives link counts and a spanning
forest of its links.  Equal sets are compared once.

Each set of a large family takes part in many blocks.  As such families mostly
hold near copies, a set is sent there as its differences from a reference, the
shingles that most of the family has; overlaps follow from these exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.textual import field, if_small, list_array, map_texts, shingle_sets, stored

# Extra shingles asked for in a prefix, in percent of the set's size: of
# every set, and of sets that have candidates.
SHORT, LONG = 5, 35
# About as many sets, and shingles sent for all of them, in one side of a compared block.
BLOCK, BLOCK_SHINGLES = 512, 250_000
# About as many sets of a large family choose its reference.
CHOOSERS = 64


def _needed(n: Column, percent: int) -> Column:
    """The least overlap of a set of ``n`` with any similar set."""
    return F.ceil(n * percent / 100)


def _matches(n: Column, extra: int) -> Column:
    return F.greatest(F.lit(1), F.floor(n * extra / 100))


def _prefix(percent: int, extra: int) -> Column:
    """The lowest hashes of a set, long enough to hold ``_matches`` shared
    ones if a similar set exists."""
    n = F.col("n_shingles")
    size = F.least(n, n - _needed(n, percent) + _matches(n, extra))
    return F.slice("shingles", F.lit(1), size.cast("int"))


def document_sets(docs: DataFrame, words: int, *, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, node, shingles)``: a text's distinct shingles as
    sorted hashes, and a hash of the whole set (null if it is empty)."""
    def sets(texts):
        import hashlib
        found = [np.sort(s.view(np.int64)) for s in shingle_sets(texts, words)]
        nodes = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little",
                                signed=True) if len(s) else None for s in found]
        return [len(s) for s in found], nodes, list_array(found)

    return map_texts(docs, sets, [field("n_shingles", "long"), field("node", "long"),
                                  field("shingles", "array<long>")],
                     text=text_col, keep=[id_col])


def _found_elsewhere(sets: DataFrame) -> DataFrame:
    """Per set how many shingles of its short prefix another set offers."""
    offers = sets.select("node", F.explode("shingles").alias("shingle"))
    common = offers.groupBy("shingle").count().where("count > 1").select("shingle")
    return offers.join(common, "shingle").groupBy("node").agg(F.count(F.lit(1)).alias("found"))


def _shared(sets: DataFrame, percent: int, extra: int) -> DataFrame:
    """Prefix shingles that more than one set offers, with their number of
    sets; only for sets that have as many of them as a link needs."""
    offers = sets.select("node", "n_shingles", F.explode(_prefix(percent, extra)).alias("shingle"))
    common = (offers.groupBy("shingle").agg(F.count(F.lit(1)).alias("n_sets"))
              .where("n_sets > 1"))
    # A partner may be smaller and then needs fewer matches.
    least = _matches(_needed(F.col("n_shingles"), percent), extra)
    return (offers.join(common, "shingle").groupBy("node", "n_shingles")
            .agg(F.sort_array(F.collect_list(F.struct("n_sets", "shingle"))).alias("found"))
            .withColumn("least", least.cast("int")).where(F.size("found") >= F.col("least")))


def _block_links(percent: int):
    """Compare the two sides of one block; see ``similar_sets``."""
    def links(block: pa.Table) -> pa.Table:
        side = block["side"].to_numpy()
        nodes, copies = block["node"].to_numpy(), block["copies"].to_numpy()
        sizes, common = block["n_shingles"].to_numpy(), block["n_common"].to_numpy()
        differing = block["differing"].combine_chunks()
        flat = differing.flatten().to_numpy()
        owner = np.repeat(np.arange(len(nodes)), differing.value_lengths().to_numpy())
        _, ids, times = np.unique(flat, return_inverse=True, return_counts=True)
        shared = times[ids] > 1
        ids = np.unique(ids[shared], return_inverse=True)[1]
        owner = owner[shared]
        order = np.argsort(ids, kind="stable")
        ids, owner = ids[order], owner[order]
        overlap = np.zeros((len(nodes), len(nodes)), np.float32)
        n_ids = int(ids[-1]) + 1 if len(ids) else 0
        for low in range(0, n_ids, 4096):
            a, b = np.searchsorted(ids, (low, low + 4096))
            part = np.zeros((len(nodes), min(4096, n_ids - low)), np.float32)
            part[owner[a:b], ids[a:b] - low] = 1
            overlap += part @ part.T
        # Two sets share what both have of the reference, and the other shingles that both have.
        overlap += (common[:, None] + common[None, :] - block["n_reference"][0].as_py()).astype(np.float32)
        union = sizes[:, None] + sizes[None, :] - overlap
        linked = 100.0 * overlap >= percent * union
        np.fill_diagonal(linked, False)
        if block["i"][0].as_py() != block["j"][0].as_py():  # one of the two may be empty
            linked &= side[:, None] != side[None, :]
        found = linked @ copies
        root = np.arange(len(nodes))
        while True:  # the smallest position reachable by links
            near = np.where(linked, root[None, :], len(nodes)).min(axis=1, initial=len(nodes))
            new = np.minimum(root, near)
            new = np.minimum(new, new[new])
            if (new == root).all():
                break
            root = new
        keep = found > 0
        return pa.table({"node": nodes[keep], "root": nodes[root[keep]], "n_links": found[keep]})
    return links


def _references(sets: DataFrame, families: DataFrame) -> DataFrame:
    """``(family, reference)`` of each family that one block cannot hold: the shingles that
    most of a few of its sets have.  The choice affects how much is sent, not what is found."""
    large = (sets.select("node", "n_shingles").join(families, "node").groupBy("family")
             .agg(F.count(F.lit(1)).alias("n_sets"), F.sum("n_shingles").alias("size"))
             .where((F.col("n_sets") > BLOCK) | (F.col("size") > BLOCK_SHINGLES)))
    choosers = (families.join(if_small(stored(large, "large")), "family")
                .where(F.pmod(F.xxhash64("node", F.lit("reference")), F.col("n_sets")) < CHOOSERS))
    return (sets.join(choosers, "node")
            .select("family", F.least("n_sets", F.lit(CHOOSERS)).alias("n"), F.explode("shingles").alias("shingle"))
            .groupBy("family", "n", "shingle").count().where("2 * count > n")
            .groupBy("family").agg(F.collect_list("shingle").alias("reference")))


def _differences(sets: DataFrame, families: DataFrame) -> DataFrame:
    """Each set's shingles that its family's reference lacks and those it lacks itself
    (``differing``), and how many of the reference it has (``n_common``)."""
    references = if_small(stored(_references(sets, families), "references"), rows=20_000)
    known = F.coalesce("reference", F.array().cast("array<long>"))
    own = F.array_except("shingles", "reference")
    return (sets.join(families, "node").join(references, "family", "left").withColumn("reference", known)
            .withColumn("own", F.when(F.size("reference") > 0, own).otherwise(F.col("shingles")))
            .select("family", "node", "n_shingles", "copies",
                    F.size("reference").alias("n_reference"), (F.col("n_shingles") - F.size("own")).alias("n_common"),
                    F.concat("own", F.array_except("reference", "shingles")).alias("differing")))


def similar_sets(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """``(node, root, n_links)`` rows: links found in each compared block.

    ``sets`` holds ``node, n_shingles, copies, shingles`` and ``families`` the
    ``family`` of each node that has one.  A family above ``BLOCK`` sets or ``BLOCK_SHINGLES``
    differing shingles is dealt into blocks, and each pair of blocks is compared in a group of its own.
    """
    members = stored(_differences(sets, families), "differences")
    sizes = members.groupBy("family").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum(F.size("differing")) / BLOCK_SHINGLES, F.lit(1)))
        .alias("n_blocks"))
    several = if_small(stored(sizes.where("n_blocks > 1"), "several"))
    dealt = (members.join(several, "family", "left").withColumn("n_blocks", F.coalesce("n_blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
             .select("family", F.least("block", "other").alias("i"),
                     F.greatest("block", "other").alias("j"),
                     (F.col("block") > F.col("other")).cast("int").alias("side"),
                     "node", "n_shingles", "copies", "n_reference", "n_common", "differing"))
    return dealt.groupBy("family", "i", "j").applyInArrow(
        _block_links(percent), "node long, root long, n_links long")


def jaccard_components(docs: DataFrame, *, words: int = 5, percent: int = 80,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have Jaccard similarity of at least
    ``percent`` / 100, directly or through others.

    Returns one row per document: its id, ``n_shingles``, ``component_id``
    (the smallest id reachable by links, its own included) and ``n_links``
    (documents linked with it directly, equal ones included).  Words are runs
    of characters other than ASCII white space, with A-Z as a-z.  A text with
    fewer than ``words`` words counts as one shingle; null texts and texts
    without words link with nothing.  Rows that repeat an id are documents of
    their own.  Rows without an id are compared like others and their links counted,
    but null never becomes the id of a component that has another one.  Sets are compared by
    64-bit hashes.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = document_sets(slim, words, id_col="id")
    offered = stored(sets.withColumn("shingles", _prefix(percent, SHORT)), "prefixes")
    classes = (offered.where("node is not null").groupBy("node", "n_shingles")
               .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")))

    single = offered.where("node is not null").dropDuplicates(["node"])
    least = _matches(_needed(F.col("n_shingles"), percent), SHORT)
    candidates = stored(_found_elsewhere(single).join(classes, "node").where(F.col("found") >= least)
                        .select("node", "first_id", "copies"), "candidates")
    # Null-safe: a set may be known by rows without an id only.
    wanted = if_small(candidates.select("first_id").distinct())
    again = slim.join(wanted, slim["id"].eqNullSafe(wanted["first_id"]), "left_semi")
    whole = stored(document_sets(again, words, id_col="id").drop("id")
                   .dropDuplicates(["node"]).join(candidates.drop("first_id"), "node"), "sets")

    shared = _shared(whole, percent, LONG)
    rarest = F.slice("found", F.lit(1), F.size("found") - F.col("least") + 1)
    ties = stored(shared.select("node", F.explode(rarest.getField("shingle")).alias("shingle")), "ties")
    hubs = ties.groupBy("shingle").agg(F.min("node").alias("hub"))
    families = connected_components(ties.join(hubs, "shingle").select("node", "hub"), "node", "hub")
    compared = stored(similar_sets(
        whole, families.withColumnRenamed("component", "family"), percent), "links")

    joined = connected_components(compared, "node", "root")
    linked = compared.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    known = classes.drop("n_shingles").join(joined, "node", "left").join(linked, "node", "left")
    lowest = (known.where("component is not null").groupBy("component")
              .agg(F.min("first_id").alias("lowest")))
    known = known.join(lowest, "component", "left").select(
        "node", F.coalesce("lowest", "first_id").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return offered.join(known, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
