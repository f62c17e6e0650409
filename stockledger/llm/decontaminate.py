"""Benchmark items that occur inside documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
CONTAINMENT_PERCENT = 80
# Letters of scripts that put no spaces between words; each counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
# A sketch table of at most this many rows (16 bytes each) goes to every task.
BROADCAST_SKETCH_ROWS = 200_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits, and single letters of scripts without spaces."""
    apart = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $1 ")
    parts = F.split(apart, r"[^\p{L}\p{N}]+")
    return F.array_remove(parts, "")


def shingles(text: Column, width: Column | int = SHINGLE_WORDS) -> Column:
    """Word sequences of the given width; a shorter text is one sequence.

    The words pass through a one-element array so that they are split once,
    not again for every sequence.
    """

    def joined(word_list: Column) -> Column:
        last = F.greatest(F.size(word_list) - (width - 1), F.lit(1))
        several = F.transform(F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice(word_list, i, width), " "))
        return F.filter(several, lambda s: s != "")

    return F.element_at(F.transform(F.array(words(text)), joined), 1)


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    doc_text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    percent: int = CONTAINMENT_PERCENT,
) -> DataFrame:
    """Pairs of a document and an item of which it holds ``percent`` or more.

    Containment is the share of the item's distinct five-word shingles that
    occur anywhere in the document.  Returns ``doc_id``, ``item_id``,
    ``n_shingles`` of the item, ``n_shared`` and ``containment``.

    Items are partitioned by size.  Each partition keeps the smallest hashes
    of an item's shingles, one more than an item of the partition's largest
    size may miss, so a document with enough of the item always meets one of
    them, however long it is.  Documents that meet a sketch are then compared
    with the item shingle by shingle.

    An item of fewer than five words is one shingle of that many, and is found
    wherever these words follow each other.  Null, empty and wordless texts
    match nothing, and rows with a null id are left out.
    Repeated rows count once per id.  Other columns are ignored.
    """
    bench = items.select(
        F.col(item_id).alias("item_id"),
        F.array_distinct(shingles(F.col(item_text))).alias("item_shingles"),
        F.least(F.size(words(F.col(item_text))), F.lit(SHINGLE_WORDS)).alias("width"),
    ).where("width > 0 and item_id is not null")
    # At most five: documents are cut only into sequences as long as those of some item.
    widths = sorted(row.width for row in bench.select("width").distinct().collect())
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("item_shingles")))).cast("int")
    may_miss = F.floor(largest * (100 - percent) / 100).cast("int")
    hashes = F.array_sort(F.transform("item_shingles", lambda s: F.xxhash64(s)))
    sketches = bench.select("item_id", F.explode(F.slice(hashes, F.lit(1), may_miss + 1)).alias("shingle_hash"))
    if sketches.limit(BROADCAST_SKETCH_ROWS + 1).count() <= BROADCAST_SKETCH_ROWS:
        sketches = F.broadcast(sketches)

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(doc_text).alias("doc_text")).where("doc_id is not null")
    sequences = F.concat(*(shingles(F.col("doc_text"), width) for width in widths or [SHINGLE_WORDS]))
    doc_hashes = F.transform(sequences, lambda s: F.xxhash64(s))
    candidates = (
        texts.select("doc_id", F.explode(doc_hashes).alias("shingle_hash"))
        .join(sketches, "shingle_hash")
        .select("doc_id", "item_id")
        .distinct()
    )
    n_shared = F.size(F.array_intersect("item_shingles", shingles(F.col("doc_text"), F.col("width"))))
    return (
        texts.join(candidates, "doc_id")
        .join(bench, "item_id")
        .select("doc_id", "item_id", F.size("item_shingles").alias("n_shingles"), n_shared.alias("n_shared"))
        .where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
        .groupBy("doc_id", "item_id", "n_shingles")
        .agg(F.max("n_shared").alias("n_shared"))
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
    )
