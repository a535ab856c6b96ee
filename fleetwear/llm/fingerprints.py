"""Fingerprints of documents that add up over their paragraphs.

Every paragraph (line) is hashed to a wide vector; a document's fingerprint is the sum of its
paragraphs' vectors, lane by lane, modulo a power of two. So equal texts, in fact equal
multisets of paragraphs in any order, have equal fingerprints, and a paragraph can be added or
taken away without reading the rest. The vector has two parts:

- ``exact``: lanes of 60 bits of the paragraph's SHA-512, for equality;
- ``sketch``: for each bit of a 64-bit hash of each pair of neighbouring words, +1 or -1, kept
  modulo 2^32, which no text has the word pairs to reach. The cosine of two sketches estimates the share of word pairs that two texts
  have in common, so a partly edited text stays close to the original.

Defined results for odd rows: a null text is the empty text, whose fingerprint is all zeros;
two empty texts have likeness 1, an empty and another text 0; repeated rows each get their
own result. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwear.llm.texts import filled, read_table, words_of
from fleetwear.operators.joins import join_small
from fleetwear.session import stage_table

EXACT_LANES = 4
EXACT_MODULUS = 1 << 60
SKETCH_LANES = 64
SKETCH_MODULUS = 1 << 32
SKETCH_DIGITS = 8
# Documents that are put in order within one task, and bins of ids from which their ranges are formed.
RANGE_DOCS = 4096
ID_BINS = 1 << 16
# Each bigint sum counts two bits of the hashes, 32 bits apart.
_PAIR_MASK = (1 << 32) + 1
_LOW_HALF = (1 << 32) - 1


def _modulo_sum(column: Column, copies: Column) -> Column:
    """Sum of values below 2^60, over ``copies`` equal rows, modulo 2^60 and without overflow."""
    low_bits = (1 << 30) - 1
    high = F.sum(F.shiftright(column, 30)) / copies
    low = (F.sum(column.bitwiseAND(low_bits)) / copies).cast("long")
    carried = high.cast("long") + F.shiftright(low, 30)
    return carried.bitwiseAND(low_bits) * (1 << 30) + low.bitwiseAND(low_bits)


def fingerprint_texts(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys``, ``exact`` and ``sketch`` (arrays of bigint), one row for each value of the keys.

    The keys must determine the text; rows repeated as a whole give one row. Words are
    exploded and summed before any exchange, so only one row of sums per text is shuffled.
    """
    paragraphs = texts.select(*keys, F.posexplode(F.split(filled(text), "\n", -1)).alias("_line", "_paragraph"))
    digest = F.sha2("_paragraph", 512)
    lanes = [
        F.when(F.col("_paragraph") == "", 0).otherwise(F.conv(F.substring(digest, 15 * i + 1, 15), 16, 10).cast("long"))
        .alias(f"_exact{i}")
        for i in range(EXACT_LANES)
    ]
    words = paragraphs.select(*keys, "_line", words_of(F.col("_paragraph")).alias("_words"), *lanes)
    pairs = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1)))
    exact = [f"_exact{i}" for i in range(EXACT_LANES)]
    features = words.select(*keys, "_line", *exact, F.posexplode_outer(pairs).alias("_at", "_hash"))
    first = F.coalesce(F.col("_at"), F.lit(0)) == 0
    copies = F.count_if(first & (F.col("_line") == 0))
    sums = [_modulo_sum(F.when(first, F.col(lane)).otherwise(0), copies).alias(lane) for lane in exact]
    bits = [
        F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(_PAIR_MASK)).alias(f"_bits{i}") for i in range(SKETCH_LANES // 2)
    ]
    summed = features.groupBy(*keys).agg(copies.alias("_copies"), F.count("_hash").alias("_n"), *sums, *bits)

    def lane(ones: Column) -> Column:
        signed = (2 * F.coalesce(ones, F.lit(0)) - F.col("_n")) / F.col("_copies")
        return F.pmod(signed.cast("long"), F.lit(SKETCH_MODULUS))

    low = [lane(F.col(f"_bits{i}").bitwiseAND(_LOW_HALF)) for i in range(SKETCH_LANES // 2)]
    high = [lane(F.shiftrightunsigned(f"_bits{i}", 32)) for i in range(SKETCH_LANES // 2)]
    return summed.select(*keys, F.array(*exact).alias("exact"), F.array(*low, *high).alias("sketch"))


def combine(a: Column, b: Column, modulus: int, sign: int = 1) -> Column:
    """Lanes of two fingerprints added (``sign`` 1) or taken away (-1): insertion, deletion."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x + sign * y, F.lit(modulus)))


def as_text(exact: Column, sketch: Column) -> Column:
    """The fingerprint as hexadecimal digits: 15 for each exact lane, 8 for each sketch lane."""
    digits = lambda lanes, n: F.array_join(F.transform(lanes, lambda x: F.lpad(F.hex(x), n, "0")), "")
    return F.lower(F.concat(digits(exact, 15), F.lit("-"), digits(sketch, SKETCH_DIGITS)))


def likeness(a: Column, b: Column) -> Column:
    """Cosine of two sketches, between 0 and 1."""
    # As doubles, since products of the lanes of very long texts do not fit a bigint.
    signed = lambda v: F.transform(
        v, lambda x: F.when(x >= SKETCH_MODULUS // 2, x - SKETCH_MODULUS).otherwise(x).cast("double")
    )
    total = lambda v: F.aggregate(v, F.lit(0.0), lambda s, x: s + x)
    dot = total(F.zip_with(signed(a), signed(b), lambda x, y: x * y))
    size = lambda v: total(F.transform(signed(v), lambda x: x * x))
    scale = F.sqrt(size(a)) * F.sqrt(size(b))
    cosine = F.when(scale > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot / scale))).otherwise(0.0)
    return F.when(a == b, F.lit(1.0)).otherwise(cosine)


def id_ranges(docs: DataFrame) -> tuple[DataFrame, Column]:
    """``_bin, range`` of a table that cuts the ids into ranges of few documents, and the bin of a row.

    Bins have equal widths and grow with the ids; neighbouring bins form a range until they hold
    ``RANGE_DOCS`` documents. Only ids are read, and there are at most ``ID_BINS`` bins.
    """
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    width = float((high or 0) - (low or 0)) or 1.0
    share = (F.col("doc_id").cast("double") - float(low or 0)) / width
    place = F.coalesce(F.floor(share * (ID_BINS - 1)).cast("int"), F.lit(-1))
    counts = docs.groupBy(place.alias("_bin")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_bin")) - F.col("_n")
    full = counts.withColumn("_full", F.floor(before / RANGE_DOCS))
    return full.select("_bin", (F.dense_rank().over(Window.orderBy("_full")) - 1).alias("range")), place


def edit_with_next(docs: DataFrame) -> DataFrame:
    """``range, row, doc_id, next_id, text, edited``: the last quarter replaced by the next document's start.

    The next document has the next higher ``doc_id``; after the last comes the first. Of rows with
    one id the smallest text counts as the next one. Texts are moved once, so that each range of ids
    lies together in order; only the first document of each range is also sent to the range before.
    """
    ranges, place = id_ranges(docs)
    ranges = stage_table(ranges, "id-ranges")
    rows = join_small(docs.select("doc_id", filled("text").alias("text"), place.alias("_bin")), ranges, "_bin").drop("_bin")
    firsts = join_small(docs.select("doc_id", place.alias("_bin")), ranges, "_bin").groupBy("range").agg(
        F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id")).alias("_first")
    )
    firsts = firsts.select("range", F.col("_first.doc_id").alias("first_id"))
    first_rows = _join_ids(docs.select("doc_id", filled("text").alias("_text")), stage_table(firsts, "range-starts"), "first_id", "doc_id")
    count = ranges.agg(F.max("range")).first()[0]
    before = F.pmod(F.col("range") - 1, F.lit((count or 0) + 1))
    first_rows = first_rows.groupBy(before.alias("range"), F.col("doc_id").alias("first_id")).agg(F.min("_text").alias("first_text"))

    down = Window.partitionBy("range").orderBy(F.desc("doc_id"), F.desc("text"))
    above = F.lag(F.struct("doc_id", "text")).over(down)
    rows = rows.withColumn("row", F.row_number().over(down)).withColumn("_above", above)
    changed = F.when(~F.col("_above.doc_id").eqNullSafe(F.col("doc_id")), F.col("_above"))
    rows = rows.withColumn("_next", F.last(changed, ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, 0)))
    rows = join_small(rows.drop("_above"), first_rows, "range", "left")
    inside = F.col("_next").isNotNull()
    start = F.when(inside, F.col("_next.text")).otherwise(F.col("first_text"))
    quarter = F.floor(F.length("text") / 4).cast("int")
    kept = F.substring(F.col("text"), F.lit(1), F.length("text") - quarter)
    return rows.select(
        "range", "row", "doc_id", F.when(inside, F.col("_next.doc_id")).otherwise(F.col("first_id")).alias("next_id"),
        "text", F.concat(kept, F.substring(start, F.lit(1), quarter)).alias("edited"), kept.alias("kept"),
    )


def _join_ids(left: DataFrame, right: DataFrame, key: str, own: str | None = None) -> DataFrame:
    """Inner join of ``own`` (by default ``key``) with ``key`` of the other side; null equals null."""
    right = stage_table(right.withColumnRenamed(key, "_key"), "keys")
    return left.join(right, F.col(own or key).eqNullSafe(F.col("_key"))).drop("_key")


# A SHA-256 travels as numbers of 13 (the last: 12) hexadecimal digits: texts as grouping keys
# would be copied for every word.
DIGEST_PARTS = [f"_digest{i}" for i in range(5)]


def _digest_parts(digest: Column) -> list[Column]:
    return [
        F.conv(F.substring(digest, 13 * i + 1, 13), 16, 10).cast("long").alias(p) for i, p in enumerate(DIGEST_PARTS)
    ]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, and their likenesses.

    The lines before the edit are hashed once. The text's fingerprint adds its own last lines to
    theirs, that of the edited text the lines which replace them.
    """
    edits = edit_with_next(docs)
    shared = F.length("kept") - F.length(F.substring_index("kept", "\n", -1))
    rest = lambda c: F.substring(F.col(c), shared + 1, F.length(c))
    parts = (("shared", F.substring(F.col("text"), F.lit(1), shared)), ("old", rest("text")), ("new", rest("edited")))
    pieces = edits.select(
        "range", "row", "doc_id", "next_id", F.length("text").cast("long").alias("n_chars"),
        *_digest_parts(F.sha2("edited", 256)),
        F.inline(F.array(*[F.struct(F.lit(i).alias("part"), c.alias("piece")) for i, (_, c) in enumerate(parts)])),
    )
    # The range leads the keys: its rows lie together already, so nothing is moved.
    keys = ["range", "row", "doc_id", "next_id", "n_chars", *DIGEST_PARTS]
    prints = fingerprint_texts(pieces, [*keys, "part"], "piece")
    lanes = F.struct("exact", "sketch")
    found = prints.groupBy(*keys).agg(*[F.max(F.when(F.col("part") == i, lanes)).alias(name) for i, (name, _) in enumerate(parts)])
    total = lambda name: F.struct(
        combine(F.col("shared.exact"), F.col(f"{name}.exact"), EXACT_MODULUS).alias("exact"),
        combine(F.col("shared.sketch"), F.col(f"{name}.sketch"), SKETCH_MODULUS).alias("sketch"),
    )
    both = stage_table(found.select(*keys[2:], total("old").alias("own"), total("new").alias("new")), "fingerprints")
    following = both.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("own.sketch").alias("_following"))
    return _join_ids(both, following, "next_id").select(
        "doc_id",
        "n_chars",
        F.concat(*[F.lower(F.lpad(F.hex(p), 13 if i < 4 else 12, "0")) for i, p in enumerate(DIGEST_PARTS)]).alias(
            "edited_sha256"
        ),
        as_text(F.col("own.exact"), F.col("own.sketch")).alias("fingerprint"),
        as_text(F.col("new.exact"), F.col("new.sketch")).alias("edited_fingerprint"),
        likeness(F.col("own.sketch"), F.col("new.sketch")).alias("near_edited"),
        likeness(F.col("own.sketch"), F.col("_following")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every row of ``documents`` and compare it with an edit and the next document."""
    return compare_with_edits(read_table(spark, folder, "documents").select("doc_id", "text"))
