"""Find test items inside documents, by MinHash containment search.

An item is short and a document may be long, so their Jaccard similarity says
little; what counts is how much of the item the document contains.  Items are
partitioned by size, and each size class has its own MinHash sketch: the
lowest shingle hashes of the item.  An item that is contained misses only a
bounded number of shingles, so a sketch longer than that number must hit the
document, and no leak is lost.  Items whose sketch hits often enough are then
verified by exact containment of all their shingles.  Everything runs as
built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.textual import if_small, stored


# Letters of scripts that put no spaces between words (Thai, Lao, Burmese, Khmer,
# Japanese syllables and Chinese); each counts as a word.
UNSPACED = (r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF"
            r"\x{20000}-\x{323AF}])")


def _words(text: str) -> Column:
    """The words of a text in lower case: runs of letters and digits, or single
    letters of unspaced scripts."""
    spaced = F.when(F.col(text).rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(F.col(text))
    return F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), "")


def _windows(words: Column, size: int) -> Column:
    """Hashes of every ``size`` consecutive words; none if there are fewer."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - size),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
    return F.when(F.size(words) >= size, hashes).otherwise(F.array().cast("array<long>"))


def _shingles(text: str, sizes: list[int]) -> Column:
    """Hashes of all stretches of so many words, in order of appearance."""
    # One-element transform: the words are split once, not once a shingle.
    return F.get(F.transform(F.array(_words(text)), lambda words: F.concat(*[_windows(words, n) for n in sizes])), 0)


def item_sketches(items: DataFrame, *, words: int, percent: int, id_col: str = "item_id",
                  text_col: str = "text") -> DataFrame:
    """``item_id, size, n_shingles, shingles, sketch, least``: the words in each of
    an item's shingles, its distinct shingle hashes in order, how many of the lowest
    form its sketch, and how many of those a document that contains the item must
    have.  An item of fewer than ``words`` words is one shingle of all its words."""
    split = items.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text"),
                         F.least(F.size(_words(text_col)), F.lit(words)).alias("size"))
    found = F.coalesce(*[F.when(F.col("size") == n, _shingles("text", [n])) for n in range(1, words + 1)])
    sized = (split.where("item_id is not null and size > 0")
             .select("item_id", "size", F.array_sort(F.array_distinct(found)).alias("shingles"))
             .withColumn("n_shingles", F.size("shingles")))
    # Largest size in the item's class (a power of two), and what it may miss.
    top = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1
    missing = F.floor(top * (100 - percent) / 100)
    may_miss = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    size = F.least("n_shingles", 2 * missing + 1).cast("int")
    return (sized.withColumn("sketch", F.slice("shingles", F.lit(1), size))
            .withColumn("least", (F.size("sketch") - may_miss).cast("int")))


def find_leaks(docs: DataFrame, items: DataFrame, *, words: int = 5, percent: int = 80,
               least_words: int = 1, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and an item of which it contains at least
    ``percent`` / 100 of the distinct word shingles.

    Returns the document's id, ``item_id``, ``n_shared`` and ``containment``.
    A shorter item must occur as a whole; items of fewer than ``least_words`` words
    are left out.  Null texts, texts without words and null ids match nothing.  Rows
    that repeat an id count as one document or item.
    """
    sketches = stored(item_sketches(items, words=words, percent=percent, id_col=item_col,
                                    text_col=item_text_col).where(F.col("size") >= least_words), "items")
    # Documents are cut into shingles of the sizes that items have: one, or a few more.
    sizes = sorted(r[0] for r in sketches.select("size").distinct().collect()) or [words]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")

    marks = sketches.select("item_id", "least", F.explode("sketch").alias("shingle"))
    candidates = stored(
        texts.select("id", F.explode(_shingles("text", sizes)).alias("shingle"))
        .join(marks, "shingle").distinct()
        .groupBy("id", "item_id", "least").count().where("count >= least")
        .select("id", "item_id"), "candidates")

    whole = sketches.select("item_id", "n_shingles", F.explode("shingles").alias("shingle"))
    suspects = texts.join(if_small(candidates.select("id").distinct()), "id", "left_semi")
    shared = (suspects.select("id", F.explode(_shingles("text", sizes)).alias("shingle"))
              .join(whole, "shingle").join(candidates, ["id", "item_id"], "left_semi").distinct()
              .groupBy("id", "item_id", "n_shingles").agg(F.count(F.lit(1)).alias("n_shared")))
    return (shared.where(100 * F.col("n_shared") >= percent * F.col("n_shingles"))
            .select(F.col("id").alias(id_col), "item_id", "n_shared",
                    (F.col("n_shared") / F.col("n_shingles")).alias("containment")))
