"""Detect benchmark contamination in documents using only DataFrame functions.

1. Every document shingle is looked up by hash in an index of the benchmark items' shingles.
2. A span of the same length as an item can reach similarity ``t`` only if their shared shingles
   make up at least ``t`` of the item's weight. All such spans become candidates, so there are no
   false negatives.
3. Each candidate is verified against the document span that the full item would occupy.

If a radius is set, candidates come from fingerprints instead, which can miss edited items:

1. Items are bucketed by length, and each bucket uses a window of roughly that length. Windows
   slide over documents at a stride and over items one word at a time, so wherever an item occurs
   in a document, one of its windows aligns exactly with a document window.
2. Each window gets a 64-bit SimHash fingerprint of its word bigrams, split into four blocks. Within
   Hamming distance ``r``, some block differs by at most ``r // 4`` bits (Norouzi et al., 2012). The
   index stores all such variants of the items' blocks, so it finds every fingerprint within ``r``.

Words are lowercased runs of letters and digits, so punctuation and formatting are ignored.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lead,
    lit,
    lower,
    max_by,
    pmod,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rainmorrow.llm.simhash import MAX_SEGMENTS, STRIDES, window_fingerprints
from rainmorrow.llm.texts import text_or_empty, row_struct
from rainmorrow.operators.lookup import Lookup
from rainmorrow.workspace import checkpoint

WORD = r"[\p{L}\p{M}\p{N}]+"
# Use bigrams: with unigrams, stop words like "the" would dominate and make fingerprints similar.
PAIR_HASHES = (
    "transform(slice(words, 2, size(words)), (word, i) -> xxhash64(words[i], word))"
)
BLOCKS, BLOCK_BITS = 4, 16
MIN_SEGMENTS = 3
INDEX_BYTES_AT_ONCE = 128 * 2**20
TAG_DIGITS = 9


@dataclass(frozen=True)
class MatchSettings:
    """Matching options. A span matches an item if their similarity is at least ``threshold``.

    Similarity is weighted Jaccard over shingles of ``shingle_words`` words. Each occurrence of a
    shingle is weighted by its character length, so runs of short, common words contribute least.
    Setting ``radius`` enables approximate search, limited to that fingerprint Hamming distance.
    """

    radius: int | None = None
    shingle_words: int = 5
    threshold: float = 0.8


DEFAULT_SETTINGS = MatchSettings()


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the sorted ``matches`` for each input row.

    A match has ``item_id``, ``first_word`` (0-based), ``n_words`` and ``similarity``. It is the
    item's most similar span, with ties going to the earliest. ``benchmark`` has ``item_id`` and
    ``text``. Texts and items that are null or have fewer than two words never match, and an item
    shorter than a shingle must appear in full. Matching depends only on the text, so duplicate rows
    and null IDs are allowed. Items are deduplicated, and other columns are ignored.
    """
    span = struct("first_word", "n_words", "similarity")
    best_span = max_by(span, struct("similarity", -col("first_word"), "n_words"))
    text_matches = (
        _verified_matches(docs, benchmark, settings)
        .groupBy("text_key", "item_id")
        .agg(best_span.alias("best"))
        .groupBy("text_key")
        .agg(sort_array(collect_list(struct("item_id", "best.*"))).alias("matches"))
    )
    joined = Lookup.store(text_matches, ["text_key"]).join(
        docs.select("doc_id", _text_key())
    )
    return joined.selectExpr(
        "doc_id",
        "matches IS NOT NULL AS contaminated",
        "coalesce(matches, array()) AS matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Drop the rows that ``benchmark_matches`` would flag, preserving all columns."""
    matched_keys = (
        _verified_matches(docs, benchmark, settings).select("text_key").distinct()
    )
    keyed_docs = docs.select(_text_key(), row_struct(docs))
    return (
        Lookup.store(matched_keys, ["text_key"])
        .join(keyed_docs, "left_anti")
        .select("row.*")
    )


def _text_key() -> Column:
    """Hash the text to use as a join key instead of the ID, so duplicates are verified once."""
    return sha2(text_or_empty(), 256).alias("text_key")


def _tokenize() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(WORD), 0).alias("words")


def _verified_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    items = (
        benchmark.select("item_id", _tokenize()).filter("size(words) > 1").distinct()
    )
    items = checkpoint(items.withColumn("item", xxhash64("item_id", "words")))
    if settings.radius is None:
        candidates = _shingle_candidates(docs, items, settings)
    else:
        candidates = _fingerprint_candidates(docs, items, settings.radius)
    by_text = candidates.groupBy("text_key")
    by_text = checkpoint(
        by_text.agg(collect_set(struct("item", "start", "length")).alias("all"))
    )

    candidate_keys = Lookup.measure(by_text.select("text_key"), ["text_key"])
    texts = candidate_keys.join(
        docs.select(_text_key(), "text"), "left_semi"
    ).distinct()
    spans = (
        texts.join(by_text, "text_key")
        .select("text_key", "all", _tokenize())
        .selectExpr("text_key", "words", "inline(all)")
        .selectExpr(
            "text_key",
            "item",
            "bigint(greatest(start, 0)) AS first_word",
            "slice(words, greatest(start, 0) + 1, length + least(start, 0)) AS words",
        )
    )
    item_shingles = _with_shingles(items, settings.shingle_words).selectExpr(
        "item",
        "item_id",
        "array_join(shingles, ',') AS item_shingles",
        "weight AS item_weight",
    )
    overlap_sql = _total_weight_sql(
        "array_intersect(shingles, split(item_shingles, ','))"
    )
    return (
        Lookup.measure(item_shingles, ["item"])
        .join(_with_shingles(spans, settings.shingle_words), "inner")
        .selectExpr("*", f"explode(array({overlap_sql})) AS common")
        .withColumn("similarity", expr("common / (weight + item_weight - common)"))
        .filter(col("similarity") >= settings.threshold)
        .selectExpr(
            "text_key", "item_id", "first_word", "size(words) AS n_words", "similarity"
        )
    )


def _with_shingles(df: DataFrame, width: int) -> DataFrame:
    """Add ``shingles`` and their total ``weight``, numbering duplicates for multiset semantics."""
    starts = f"sequence(1, greatest(size(words) - {width} + 1, 1))"
    untagged = f"sort_array(transform({starts}, i -> array_join(slice(words, i, {width}), ' ')))"
    occurrence = (
        "if(get(plain, i - 1) = shingle, i + 1 - array_position(plain, shingle), 0)"
    )
    tag = f"lpad({occurrence}, {TAG_DIGITS}, '0')"
    tagged = f"transform(plain, (shingle, i) -> concat({tag}, shingle))"
    return (
        df.withColumn("plain", expr(untagged))
        .withColumn("shingles", expr(tagged))
        .withColumn("weight", expr(_total_weight_sql("shingles")))
        .drop("plain")
    )


def _total_weight_sql(shingles: str) -> str:
    """Build a SQL expression that sums the shingle weights.

    It must be non-nullable, or Spark adds a null check that recomputes all shingles per element.
    """
    total = f"aggregate({shingles}, 0L, (sum, shingle) -> sum + length(shingle) - {TAG_DIGITS})"
    return f"coalesce({total}, 0L)"


def _shingle_candidates(
    docs: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Find candidate ``start`` offsets, possibly negative, for each item of ``length`` words.

    A shared shingle's weight is added at the first start offset whose span contains it and
    subtracted after the last, so the running sum is an upper bound on the span-item overlap.
    """
    window = Window.partitionBy("text_key", "item").orderBy("start")
    deltas = "stack(2, place + width - length, weight, place + 1, -weight) AS (start, change)"
    return (
        _shared_shingles(docs, items, settings)
        .selectExpr("text_key", "item", "length", "needed", deltas)
        .withColumns(
            {"shared": F.sum("change").over(window), "stop": lead("start").over(window)}
        )
        .filter("shared >= needed AND stop > start")
        .selectExpr(
            "text_key", "item", "explode(sequence(start, stop - 1)) AS start", "length"
        )
    )


def _shared_shingles(
    docs: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Join document shingles to the index, returning each offset (``place``) and index columns."""
    with_width = items.selectExpr(
        "*", f"least(size(words), {settings.shingle_words}) AS width"
    )
    widths = sorted(
        width for (width,) in with_width.select("width").distinct().collect()
    )
    widths = widths or [settings.shingle_words]
    probes = (
        docs.select(_text_key(), _tokenize())
        .select(
            "text_key", explode(array(*map(_shingle_hashes, widths))).alias("hashes")
        )
        .selectExpr("text_key", "posexplode(hashes) AS (place, shingle)")
    )
    chunks = _split_index(
        _shingle_index(with_width, widths, settings.threshold), "item", "shingle"
    )
    matches = (
        probes.join(chunk, "shingle").drop("shingle").distinct() for chunk in chunks
    )
    return reduce(DataFrame.union, map(checkpoint, matches))


def _shingle_hashes(width: int) -> Column:
    """Hash every shingle of ``width`` words, or return null if there are fewer than two words."""
    words = ", ".join(f"words[i + {offset}]" for offset in range(width))
    hashes = (
        f"transform(slice(words, {width}, size(words)), (word, i) -> xxhash64({words}))"
    )
    return when(size("words") > 1, expr(hashes))


def _shingle_index(items: DataFrame, widths: list[int], threshold: float) -> DataFrame:
    """Index each ``shingle`` with its ``weight`` and its item's minimum overlap (``needed``).

    Common phrases would cause a many-to-many join explosion. Shingles shared by multiple items are
    therefore pruned and assumed to match, most frequent first, up to half of the minimum overlap.
    """
    hashes = coalesce(*(when(col("width") == w, _shingle_hashes(w)) for w in widths))
    item_window = Window.partitionBy("item")
    frequency_window = item_window.orderBy(desc("n_items"), "shingle")
    return (
        items.select("*", posexplode(hashes).alias("offset", "shingle"))
        .withColumn(
            "weight", expr("length(array_join(slice(words, offset + 1, width), ' '))")
        )
        .groupBy("item", size("words").alias("length"), "width", "shingle")
        .agg(F.max("weight").alias("weight"), F.sum("weight").alias("total"))
        .withColumn("n_items", count("*").over(Window.partitionBy("shingle")))
        .withColumn("needed", floor(F.sum("total").over(item_window) * threshold))
        .withColumn("so_far", F.sum("total").over(frequency_window))
        .withColumn(
            "granted", expr("if(n_items > 1 AND 2 * so_far <= needed, total, 0)")
        )
        .withColumn("needed", col("needed") - F.sum("granted").over(item_window))
        .filter("granted = 0")
        .select("shingle", "item", "length", "width", "weight", "needed")
    )


def _split_index(entries: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Hash-partition the index by ``keys`` into chunks small enough to broadcast."""
    index = Lookup.store(entries, keys)
    num_chunks = math.ceil(index.size_in_bytes / INDEX_BYTES_AT_ONCE) or 1
    for chunk in range(num_chunks):
        yield broadcast(
            index.table.filter(pmod(xxhash64(*keys), lit(num_chunks)) == chunk)
        )


def _fingerprint_candidates(
    docs: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Like ``_shingle_candidates``, but match fingerprints within Hamming distance ``radius``."""
    stride = greatest(
        lit(1), *(when(size("words") >= (MIN_SEGMENTS + 1) * s, s) for s in STRIDES)
    )
    segments = f"int(least(size(words) div stride - 1, {MAX_SEGMENTS})) AS segments"
    bucketed = items.withColumn("stride", stride).selectExpr("*", segments)
    shapes = defaultdict(list)
    for shape in sorted(bucketed.select("stride", "segments").distinct().collect()) or [
        (1, 1)
    ]:
        shapes[shape[0]].append(shape[1])

    chunks = _split_index(
        _fingerprint_index(bucketed, shapes, radius), "item", "offset"
    )
    hashed = docs.select(_text_key(), _tokenize()).selectExpr(
        "text_key", f"{PAIR_HASHES} AS hashes"
    )
    probes = window_fingerprints(hashed, shapes).select(
        "*", explode(_fingerprint_block_keys()).alias("block")
    )

    def probe_chunk(chunk: DataFrame) -> DataFrame:
        matches = probes.join(chunk, "block").filter(
            f"bit_count(fingerprint ^ item_fingerprint) <= {radius}"
        )
        candidates = matches.selectExpr(
            "text_key", "item", "place - offset AS start", "length"
        )
        return checkpoint(candidates.distinct())

    return reduce(DataFrame.union, map(probe_chunk, chunks))


def _fingerprint_block_keys() -> Column:
    """Pack each fingerprint block, its position and the window width into an integer join key."""
    return array(
        *(
            expr(
                f"shiftleft(width * {BLOCKS}L + {block}, {BLOCK_BITS})"
                f" | shiftright(fingerprint, {BLOCK_BITS * block}) & {2**BLOCK_BITS - 1}"
            )
            for block in range(BLOCKS)
        )
    )


def _fingerprint_index(
    items: DataFrame, shapes: dict[int, list[int]], radius: int
) -> DataFrame:
    shifted = items.selectExpr(
        "*", "explode(sequence(0, stride - 1)) AS shift"
    ).selectExpr(
        "item",
        "shift",
        "size(words) AS length",
        "stride * segments AS own_width",
        f"slice({PAIR_HASHES}, shift + 1, size(words)) AS hashes",
    )
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range(radius // BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), num_flips)
    ]
    return (
        window_fingerprints(shifted, shapes)
        .filter("width = own_width")
        .selectExpr("item", "length", "place + shift AS offset", "width", "fingerprint")
        .distinct()
        .select("*", explode(_fingerprint_block_keys()).alias("exact"))
        .select("*", explode(lit(flip_masks)).alias("flip"))
        .selectExpr(
            "exact ^ flip AS block",
            "fingerprint AS item_fingerprint",
            "item",
            "length",
            "offset",
        )
    )
