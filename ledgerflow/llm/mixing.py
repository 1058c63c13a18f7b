"""Mixing document sources to target weights by pivotal dependent rounding.

Every document of a source gets the same fractional number of copies, so that
the source's words would meet its target exactly. Whole parts are taken as they
are. The fractions are rounded in pairs: one document hands words to the other,
in a random direction that keeps the expected copies of both, until one of them
has a whole number. Documents of a source are dealt into small buckets, each is
rounded down to a single document with a fraction left, and those meet in the
next level's buckets, as in a reduction tree, until one per source is left.
The source's words therefore differ from the target by less than one document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ids import assign_ids
from ledgerflow.session import materialise

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)    # by source in code point order, repeating
SHARE = 1.5            # words of the mix against words of the input
MOST_COPIES = 2
BUCKET = 64            # documents rounded together


def source_targets(sources: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Words each source should give: source, source_size, target.

    ``sources`` has one row per source. Targets follow the weights; none exceeds
    ``most`` times its source's size, and what is cut off goes to the others by
    weight, until none is above. A source without words has target 0.
    """
    ranked = assign_ids(sources, [F.col("source").asc_nulls_last()], 0, "position")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("position") % len(weights) + 1).cast("int"))
    ranked = materialise(ranked.select("source", "source_size", weight.alias("weight"), (most * F.col("source_size")).alias("cap")))
    total, weight_sum = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    wanted, level, before = share * (total or 0), share * (total or 0) / (weight_sum or 1), None
    while level != before:  # words per weight; rises as more sources reach their cap
        before = level
        above = F.col("cap") < F.lit(level) * F.col("weight")
        capped, free = ranked.agg(F.sum(F.when(above, F.col("cap"))), F.sum(F.when(~above, F.col("weight")))).first()
        if free:
            level = max(level, (wanted - (capped or 0)) / free)
    return ranked.select("source", "source_size", F.least("cap", F.lit(level) * F.col("weight")).alias("target"))


def _draw(*keys: Column) -> Column:
    """A repeatable random number from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def _round_bucket(units: Column, seed: int) -> Column:
    """Pairs a bucket's units one after another: (id, words, part) of the one left open, and what the others became.

    Large documents go first, so that many small ones can still settle them.
    """
    units = F.sort_array(units, asc=False)

    def pair(state: Column, unit: Column) -> Column:
        a, b = state["open"], unit
        held_a, held_b = a["part"] * a["words"], b["part"] * b["words"]
        room_a, room_b = a["words"] - held_a, b["words"] - held_b
        to_b, to_a = F.least(held_a, room_b), F.least(held_b, room_a)

        def outcome(settled: Column, copies: int, left: Column, part: Column) -> Column:
            return F.struct(
                F.struct(left["words"].alias("words"), left["id"].alias("id"), part.alias("part")).alias("open"),
                F.concat(state["settled"], F.array(F.struct(settled["id"].alias("id"), F.lit(copies).alias("copies")))).alias("settled"))

        give = F.when(held_a <= room_b, outcome(a, 0, b, b["part"] + held_a / b["words"])).otherwise(
            outcome(b, 1, a, a["part"] - room_b / a["words"]))
        take = F.when(held_b <= room_a, outcome(b, 0, a, a["part"] + held_b / a["words"])).otherwise(
            outcome(a, 1, b, b["part"] - room_a / b["words"]))
        return F.when(_draw(a["id"], b["id"], F.lit(seed)) * (to_a + to_b) < to_a, give).otherwise(take)

    nothing = F.expr("cast(array() as array<struct<id: bigint, copies: int>>)")
    start = F.struct(F.element_at(units, 1).alias("open"), nothing.alias("settled"))
    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), start, pair)


def round_copies(units: DataFrame, bucket: int = BUCKET, seed: int = 0) -> DataFrame:
    """Rounds fractions to 0 or 1 within each source: id, copies.

    ``units`` has source, id (unique), words (above 0) and part (between 0 and 1).
    The sum of part x words of a source is kept up to half of one document.
    """
    numbers = units.groupBy(F.col("source").alias("of")).agg(F.ceil(F.count(F.lit(1)) / bucket).alias("buckets"))
    largest = numbers.agg(F.max("buckets")).first()[0]
    if largest is None:
        return units.select("id", F.lit(0).alias("copies"))
    level = units.join(numbers, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", F.pmod(F.xxhash64("id", F.lit(seed)), "buckets").alias("bucket"),
        F.struct(F.col("words").cast("double").alias("words"), "id", "part").alias("unit"))
    settled = []
    while True:
        seed += 1
        rounded = materialise(level.groupBy("source", "bucket").agg(F.collect_list("unit").alias("units"))
                              .select("source", "bucket", _round_bucket(F.col("units"), seed).alias("r")))
        settled.append(rounded.select(F.explode("r.settled").alias("s")).select("s.id", "s.copies"))
        level = rounded.select("source", F.floor(F.col("bucket") / bucket).alias("bucket"), F.col("r.open").alias("unit"))
        if largest <= 1:
            break
        largest = -(-largest // bucket)
    settled.append(level.select("unit.id", F.when(F.col("unit.part") >= 0.5, 1).otherwise(0).alias("copies")))
    return reduce(DataFrame.union, settled)


def _size(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 0) -> DataFrame:
    """How often each document enters the mix: doc_id, size, source_size, target, copies, taken.

    ``size`` counts the text's words (runs without ASCII white space), ``taken``
    the words the mix takes of it, repeats counted. Null is a source of its own.
    Documents without words get no copies. Rows equal in id, source and size are
    rounded together and taken alike. The same input gives the same mix.
    """
    sizes = materialise(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        _size(text_col).alias("size"))
        .withColumn("id", F.xxhash64("doc_id", "source", "size")))
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))).withColumnRenamed("source", "of")
    planned = materialise(sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "id", "source_size", "target",
        F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)).alias("share"))
        .withColumn("whole", F.floor("share")))
    units = (planned.where("share > whole").groupBy("source", "id")
             .agg(F.sum("size").alias("words"), F.first(F.col("share") - F.col("whole")).alias("part")))
    rounded = round_copies(units, seed=seed).withColumnRenamed("copies", "more")
    copies = F.col("whole") + F.coalesce("more", F.lit(0))
    return planned.join(rounded, "id", "left").select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its columns.

    Expects ``doc_id``, ``text`` and ``source``.
    """
    taken = mix_sources(docs).where("copies > 0").select(
        F.col("doc_id").alias("taken_id"), F.col("source").alias("taken_source"), F.col("size").alias("taken_size"), "copies").distinct()
    whole = docs.select("doc_id", "source", _size("text").alias("size"), F.struct("*").alias("row"))
    return (whole.join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id")) & F.col("source").eqNullSafe(F.col("taken_source"))
                       & (F.col("size") == F.col("taken_size")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*"))
