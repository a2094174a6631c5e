"""Document fingerprints by consistent weighted sampling, in Spark's own functions only.

A text is a bag of words weighted by their counts. For each of ``SAMPLES`` positions every
word draws a quantised weight and a rank from gamma variables that are hashed from the word
and the position alone, and the lowest rank is the text's sample there. Two texts agree at a
position with the chance min-sum / max-sum of their weights, the generalised Jaccard
similarity, so the share of equal positions estimates it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.rows import saved, text_of

SAMPLES = 32


def _gamma(seed: int) -> Column:
    """A Gamma(2, 1) variable: minus the logarithm of a product of two uniform numbers."""
    bits = F.xxhash64("_term", F.lit(seed))
    high, low = F.shiftrightunsigned(bits, 32) + F.lit(0.5), bits.bitwiseAND(F.lit(0xFFFFFFFF)) + F.lit(0.5)
    return -F.ln(high * low * F.lit(2.0**-64))


def _rank(position: int) -> Column:
    """Logarithm of the rank a word takes at a position, given its log weight ``_log``.

    Words that occur once, the most by far, skip the quantisation, which leaves weight one as it is.
    """
    step, shift = _gamma(3 * position), F.shiftrightunsigned(F.xxhash64("_term", F.lit(3 * position + 1)), 11) * F.lit(2.0**-53)
    level = F.when(F.col("_log") == 0, F.lit(1.0) - shift).otherwise(F.floor(F.col("_log") / step + shift) - shift + 1)
    return F.ln(_gamma(3 * position + 2)) - step * level


def fingerprints(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """One row for each different value of ``keys``: the keys and ``samples``, an array of ints.

    Words are what white space separates; a null text counts as empty, and a text without
    words has one empty word, so all such texts agree with each other and with nothing else.
    Rows with equal keys are read as one text; other columns are ignored. When the rows lie
    hashed by some of the keys already, nothing is shuffled.
    """
    word = F.explode(F.split(F.btrim(text_of(), F.lit(" \t\n\r\x0b\f")), r"\s+"))
    terms = texts.select(*keys, word.alias("_word")).select(*keys, F.xxhash64("_word").alias("_term"))
    weights = terms.groupBy(*keys, "_term").agg(F.ln(F.count("*").cast("double")).alias("_log"))
    lowest = weights.groupBy(*keys).agg(*[F.min(_rank(i)).alias(f"_s{i}") for i in range(samples)])
    return lowest.select(*keys, F.array(*[F.xxhash64(f"_s{i}").bitwiseAND(F.lit(0xFFFF)).cast("int") for i in range(samples)]).alias("samples"))


def likeness(one: str, other: str) -> Column:
    """The share of positions at which two fingerprints agree."""
    equal = F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)
    return F.size(equal) / F.size(one)


def as_text(samples: str) -> Column:
    """A fingerprint as hexadecimal digits, four for each position."""
    return F.lower(F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x), 4, "0")), ""))


def neighbours(ids: DataFrame) -> DataFrame:
    """For doc_id and n_chars: next_id, previous_id and previous_chars in doc_id order, as on a ring.

    The ids are sorted over all partitions; only the first and last row of each partition
    meet in one place.
    """
    parts = saved(ids.orderBy("doc_id").withColumn("part", F.shiftright(F.monotonically_increasing_id(), 33)), "ordered-ids")
    whole = Window.orderBy("part")
    ends = parts.groupBy("part").agg(F.min("doc_id").alias("first"), F.max(F.struct("doc_id", "n_chars")).alias("last"))
    ring = ends.agg(F.min("first").alias("lowest"), F.max("last").alias("highest"))
    ends = ends.select("part", F.lead("first").over(whole).alias("after"), F.lag("last").over(whole).alias("before")).join(F.broadcast(ring))
    inside = Window.partitionBy("part").orderBy("doc_id")
    previous = F.coalesce(F.lag(F.struct("doc_id", "n_chars")).over(inside), "before", "highest")
    return (
        parts.join(F.broadcast(ends), "part")
        .select("doc_id", F.coalesce(F.lead("doc_id").over(inside), "after", "lowest").alias("next_id"), previous.alias("previous"))
        .select("doc_id", "next_id", F.col("previous.doc_id").alias("previous_id"), F.col("previous.n_chars").alias("previous_chars"))
    )


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """How far fingerprints follow an edit: each document against its edited text and the next document.

    The edited text has the last quarter of the characters replaced by the first as many of
    the next document in doc_id order (the first follows the last). Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.

    Rows that share a doc_id are one document, with the last of their texts in code point
    order. A null text counts as empty, and rows without a doc_id have no place in the order
    and are left out. A single document is its own next one; an empty table gives an empty
    result, and other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select("doc_id", text_of().alias("text")).repartition("doc_id")
    texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    links = neighbours(texts.select("doc_id", F.char_length("text").alias("n_chars")))
    placed = texts.join(links, "doc_id")
    quarter = F.floor(F.col("previous_chars") / 4).cast("int")
    heads = placed.select(F.col("previous_id").alias("doc_id"), F.substring("text", F.lit(1), quarter).alias("head"))
    kept = F.char_length("text") - F.floor(F.char_length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), kept), "head")
    both = placed.join(heads, "doc_id").select("doc_id", "next_id", "text", edited.alias("edited"))
    version = F.explode(F.map_from_arrays(F.array(F.lit(False), F.lit(True)), F.array("text", "edited"))).alias("changed", "text")
    samples = fingerprints(both.select("doc_id", version), ["doc_id", "changed"])
    facts = both.select("doc_id", "next_id", F.char_length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    printed = saved(samples.join(facts, "doc_id"), "fingerprints")
    own = printed.where(~F.col("changed")).select("doc_id", "next_id", "n_chars", F.col("samples").alias("own"))
    changed = printed.where("changed").select("doc_id", "edited_sha256", F.col("samples").alias("changed"))
    after = own.select(F.col("doc_id").alias("next_id"), F.col("own").alias("following"))
    return own.join(changed, "doc_id").join(after, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "following").alias("near_next"),
    )
