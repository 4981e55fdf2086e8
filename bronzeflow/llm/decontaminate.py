"""Find documents that hold a benchmark item, exactly or nearly.

Windows as long as an item are laid where a document shares five words in a row with it;
a window without any is too different to match. Where an item would reach over either end of
the text, the window stops there. Windows and items get SimHash fingerprints,
whose blocks are indexed so that all pairs within the radius meet, and the shared weight of
their five-word shingles decides. A window meets only the items that it shares a shingle with.

Scripts that are written without spaces count each character as a word. Items of three or four
words are too short to be similar to anything, and are found where they stand word for word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bronzeflow.llm.tables import written

WORDS = 5
# Shorter items are part of ordinary texts.
FEWEST_WORDS = 3
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_WORD = rf"[{_UNSPACED}&&\p{{L}}]\p{{M}}*|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]+"
SIMILAR = 0.8
# Fingerprints within this many bits are compared. At a similarity of 0.8 about 9 bits of 64
# differ on average, and in 98 of 100 cases 15 at most.
RADIUS = 15


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often the lambdas in it read it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _runs(words: Column, length: int) -> Column:
    """Hashes of each ``length`` words in a row."""
    last = F.size(words) - length
    at = lambda i: F.xxhash64(*(F.get(words, i + n) for n in range(length)))
    return F.when(last < 0, F.array().cast("array<long>")).otherwise(F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), at))


def words_of(text: Column) -> Column:
    """The words of a text in lower case, without punctuation."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), F.lit(0))


def shingles(text: Column, length: int = WORDS) -> Column:
    """Hashes of each ``length`` words in a row."""
    return _once(words_of(text), lambda words: _runs(words, length))


def _fingerprint(hashes: Column) -> Column:
    """SimHash: each bit by majority of the hashes, repeats counted."""
    ahead = lambda bit: F.aggregate(hashes, F.lit(0), lambda sum_, x: sum_ + F.getbit(x, bit).cast("int"))
    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.when(2 * ahead(bit) > F.size(hashes), 1).otherwise(0))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda value, bit: F.shiftleft(value, 1).bitwiseOR(bit.cast("long")))


def _blocks() -> Column:
    """One block of bits more than may differ, so one at least is equal within the radius."""
    n = RADIUS + 1
    width = 64 // n
    return F.posexplode(F.array(*(F.shiftrightunsigned("print", width * i).bitwiseAND(F.lit((1 << width) - 1)) for i in range(n))))


def _shared(a: str, b: str) -> Column:
    """Shingles that two lists have in common, repeats counted as often as both have them."""
    times = lambda x, of: F.size(F.filter(of, lambda y: y == x))
    counted = F.aggregate(
        F.array_intersect(a, b), F.lit(0), lambda sum_, x: sum_ + F.least(times(x, F.col(a)), times(x, F.col(b)))
    )
    plain = (F.size(F.array_distinct(a)) == F.size(a)) | (F.size(F.array_distinct(b)) == F.size(b))
    return F.when(plain, F.size(F.array_intersect(a, b))).otherwise(counted)


def _short_leaks(texts: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Items of fewer words than a shingle that stand in the texts word for word; None without such items."""
    words = F.size(words_of(F.col("text")))
    short = benchmark.withColumn("n", words).where((words >= FEWEST_WORDS) & (words < WORDS))
    whole = F.coalesce(*(F.when(F.col("n") == n, F.get(shingles(F.col("text"), n), F.lit(0))) for n in range(FEWEST_WORDS, WORDS)))
    short = written(short.select("item_id", "n", whole.alias("run")).distinct(), "short_items")
    lengths = [r.n for r in short.select("n").distinct().collect()]
    if not lengths:
        return None
    of_length = lambda words, n: F.transform(_runs(words, n), lambda run: F.struct(F.lit(n).alias("n"), run.alias("run")))
    runs = lambda words: F.flatten(F.array(*(of_length(words, n) for n in lengths)))
    found = texts.select("doc_id", "text_key", F.inline(_once(words_of(F.col("text")), runs)))
    return found.join(short, ["n", "run"]).select("doc_id", "text_key", "item_id", F.lit(1.0).alias("similarity")).distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Benchmark items in the whole texts of ``docs`` (doc_id, text).

    One row (doc_id, text_key, item_id, similarity) per document and item of ``benchmark``
    (item_id, text) that share at least ``similar`` of the weight of their five-word
    shingles; repeated rows give one. Items of three or four words must stand in the text as they
    are. Null and empty texts, and items of under three words, match nothing. A null id is kept
    as it is: ``text_key`` tells the texts apart. Other columns are not read.
    """
    items = benchmark.select("item_id", shingles(F.col("text")).alias("shingles")).where(F.size("shingles") > 0).distinct()
    items = written(items.withColumn("item", F.xxhash64("shingles")), "items")
    places = items.select("item", F.size("shingles").alias("n"), F.posexplode("shingles").alias("place", "shingle")).distinct()
    places = written(places, "item_shingles")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    found = texts.select("doc_id", "text_key", F.posexplode(shingles(F.col("text"))).alias("at", "shingle"))
    # An item that begins before the text is sought in what is left of it, and in a window of full length.
    before = F.greatest(F.col("place") - F.col("at"), F.lit(0))
    start = F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start")
    window = lambda size: F.struct(start, size.alias("size"), "n", "item")
    either = F.explode(F.array_distinct(F.array(window(F.col("n")), window(F.col("n") - before))))
    found = found.join(places, "shingle").select("doc_id", "text_key", either.alias("window")).distinct()
    found = written(found.groupBy("doc_id", "text_key").agg(F.collect_list("window").alias("windows")), "windows")

    same = texts["doc_id"].eqNullSafe(found["doc_id"]) & (texts["text_key"] == found["text_key"])
    held = texts.join(found, same).select(found["*"], "text")
    cut = lambda own: F.transform("windows", lambda w: F.struct(w["item"].alias("item"), w["n"].alias("n"), F.slice(own, w["start"] + 1, w["size"]).alias("window")))
    windows = held.select("doc_id", "text_key", F.inline(_once(shingles(F.col("text")), cut)))
    # A shorter window cannot be similar enough, whatever it holds.
    windows = written(windows.where(F.size("window") / F.col("n") >= similar).drop("n").distinct(), "window_shingles")

    own = written(windows.select("item", "window").distinct().withColumn("print", _fingerprint(F.col("window"))), "window_prints")
    known = items.select("item", F.col("shingles").alias("whole")).distinct()
    known = written(known.withColumn("print", _fingerprint(F.col("whole"))), "item_prints")
    blocks = lambda df: df.select("item", "print", _blocks().alias("block", "bits")).distinct()
    pairs = blocks(own).join(blocks(known).withColumnRenamed("print", "item_print"), ["item", "block", "bits"])
    pairs = pairs.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select("item", "print").distinct()
    all_but_shared = F.size("window") + F.size("whole") - F.col("shared")
    matches = (
        pairs.join(own, ["item", "print"])
        .join(known.drop("print"), "item")
        .withColumn("shared", _shared("window", "whole"))
        .withColumn("similarity", F.col("shared") / all_but_shared)
        .where(F.col("similarity") >= similar)
        .select("item", "window", "similarity")
    )
    leaks = windows.join(matches, ["item", "window"]).groupBy("doc_id", "text_key", "item").agg(F.max("similarity").alias("similarity"))
    leaks = leaks.join(items.select("item", "item_id"), "item").select("doc_id", "text_key", "item_id", "similarity")
    short = _short_leaks(texts, benchmark)
    return leaks if short is None else leaks.unionAll(short)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns.

    Rows with null or empty texts stay; repeated rows stay or go together. An empty benchmark
    leaves all rows.
    """
    leaks = written(find_leaks(docs, benchmark, similar).select("doc_id", "text_key").distinct(), "leaks")
    same = docs["doc_id"].cast("long").eqNullSafe(leaks["doc_id"]) & (F.xxhash64(docs["text"]) == leaks["text_key"])
    return docs.join(leaks, same, "left_anti")
