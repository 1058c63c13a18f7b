"""Personal data in texts: patterns, and the words that give them away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Each such value is an entity to protect. Removing it is not enough if a word,
such as a name, stands almost only in texts that hold it: whoever knows the word
finds the entity. How much a word reveals is estimated from the whole corpus: the
mutual information of word and entity, against the entity's own information.
A word right beside a value needs little evidence, any other word several
different texts, so the rare but ordinary words of a text stay. Revealing words
are reported as spans wherever they stand, and are generalised with the rest.

Positions are summed and texts cut in blocks, so time grows in proportion to a
text's length and matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialise

# A match begins where the last one ended, or at the start of a run of its characters, so long runs are read once.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a match to be possible; cheap to test.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+[0-9]"}
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
REVEALING = "term"      # kind of the spans that co-occurrence adds
ORDER = [*KINDS, REVEALING]

LEFT_OPEN = 0.7         # bits of an entity's information that a word which gives it away leaves open at most
LEFT_SHARE = 0.05       # and their share of that information, so a small corpus proves little
BESIDE = 3              # words on each side of a value that count as beside it
BESIDE_DOUBT = 0.35     # further texts without the entity that a word beside it is taken to stand in
DOUBT = 3.0             # the same for any other word
WORD = r"\p{L}+"
WORD_EDGE = r"[^\p{L}]+"
BROADCAST_BYTES = 32 << 20
BLOCK = 64              # matches summed at a time
CUT = 1024              # characters of a text's blocks
SPANS = "array<struct<start: int, place: int, end: int, kind: string, value: string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of whole numbers from 0 on; block by block, as every step copies what it has."""
    def fold(numbers: Column, start: Column) -> Column:
        def step(state: Column, x: Column) -> Column:
            at = combine(state["at"], x)
            return F.struct(at.alias("at"), F.concat(state["out"], F.array(at)).alias("out"))
        return F.aggregate(numbers, F.struct(start.alias("at"), F.expr("cast(array() as array<int>)").alias("out")), step, lambda s: s["out"])

    def joined(blocks: Column) -> Column:
        sums = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine))
        return _let(F.concat(F.array(F.lit(0)), fold(sums, F.lit(0))), lambda starts: F.flatten(
            F.transform(blocks, lambda block, i: fold(block, F.get(starts, i)))))

    return _let(values, lambda xs: _let(F.transform(
        F.sequence(F.lit(0), F.floor(F.size(xs) / BLOCK).cast("int")), lambda b: F.slice(xs, b * BLOCK + 1, F.lit(BLOCK))), joined))


def _accepted(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    return F.lit(True)


def spans_of(text: Column, pattern: str, kind: str) -> Column:
    """(start, kind's place, end, kind, value) of each match; positions in code points."""
    def spans(pairs: Column) -> Column:
        ends = _running(F.transform(pairs, lambda p: F.length(p["0"]) + F.length(p["1"])), lambda a, b: a + b)
        return F.zip_with(pairs, ends, lambda p, end: F.struct(
            (end - F.length(p["1"])).alias("start"), F.lit(ORDER.index(kind)).alias("place"), end.alias("end"),
            F.lit(kind).alias("kind"), p["1"].alias("value")))

    pairs = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    return _let(F.filter(pairs, lambda pair: pair["1"].isNotNull()), spans)


def outside(text: Column, spans: Column) -> Column:
    """(at, text) of what stands before each span and after the last one, empty where spans meet or overlap."""
    def cut(blocks: Column, at: Column, count: Column) -> Column:
        first, skip = F.floor(at / CUT).cast("int"), at % CUT
        held = F.slice(blocks, first + 1, F.ceil((skip + count) / CUT).cast("int"))
        return F.substring(F.array_join(held, ""), skip + 1, count)

    ends = F.concat(F.array(F.lit(0)), _running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b)))
    starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
    return _let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CUT}}}"), F.lit(0)), lambda blocks: F.zip_with(
        ends, starts, lambda end, start: F.struct(end.alias("at"), cut(blocks, end, F.greatest(start - end, F.lit(0))).alias("text"))))


def pattern_spans(text: Column) -> Column:
    """All accepted matches of a text, by start and then kind."""
    none = F.expr(f"cast(array() as {SPANS})")
    found = [F.when(text.rlike(NEEDED[kind]), F.filter(spans_of(text, pattern, kind), lambda s: _accepted(kind, s["value"])))
             .otherwise(none) for kind, pattern in KINDS.items()]
    return F.sort_array(F.concat(*found))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), WORD_EDGE), lambda w: w != "")


def _evidence(text: Column, spans: Column) -> Column:
    """words (all outside the spans) and beside: each span's entity with the words beside it."""
    def gather(parts: Column) -> Column:
        def near(span: Column, i: Column) -> Column:
            before, after = F.get(parts, i), F.get(parts, i + 1)
            last = F.slice(before, F.greatest(F.size(before) - BESIDE + 1, F.lit(1)), F.lit(BESIDE))
            return F.struct(F.lower(span["value"]).alias("entity"), F.concat(last, F.slice(after, 1, BESIDE)).alias("words"))
        return F.struct(F.array_distinct(F.flatten(parts)).alias("words"), F.transform(spans, near).alias("beside"))
    return _let(F.transform(outside(text, spans), lambda part: _words(part["text"])), gather)


def revealing_words(named: DataFrame, texts: DataFrame) -> DataFrame:
    """Words that give an entity away: word, elsewhere (whether texts without any entity may hold it).

    ``named`` has the hash, number of documents (n), words and beside of each
    distinct text that holds entities, ``texts`` the text of every document. Shares
    are of documents; how far a share is trusted depends on the different texts
    behind it, so copies prove nothing.
    """
    total = F.lit(float(max(texts.count(), 1)))
    held = named.select("hash", "n", F.explode("words").alias("word"))
    counted = texts.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word"), F.lit(1).alias("n_word"), F.lit(0).alias("n_held")).union(
        held.select("word", F.lit(0), "n")).groupBy("word").agg(F.sum("n_word").alias("n_word"), F.sum("n_held").alias("n_held"))
    # No entity shares more documents with a word than all entities do; this leaves out common words before pairs are made.
    possible = materialise(counted.where((F.col("n_word") > 0) & (F.col("n_held") >= 2 ** -LEFT_OPEN * F.col("n_word"))))

    mentions = materialise(named.select("hash", "n", F.explode(F.array_distinct("beside.entity")).alias("entity")))
    entities = mentions.groupBy("entity").agg(F.count(F.lit(1)).alias("named_in"), F.struct(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("hash")), F.bit_xor(F.xxhash64("hash", F.lit(1)))).alias("texts"))

    def revealed(pairs: DataFrame, doubt: float) -> DataFrame:
        trust = F.col("n_texts") / (F.col("n_texts") + doubt)
        information = F.log2(total / F.col("named_in"))
        shared = information + F.log2(F.col("n_both") / F.col("n_word") * trust)
        return pairs.where((information > 0) & (information - shared <= F.least(F.lit(LEFT_OPEN), LEFT_SHARE * information))).select(
            "word", "n_word", "n_held")

    counts = [F.sum("n").alias("n_both"), F.count(F.lit(1)).alias("n_texts")]
    beside = (named.select("hash", "n", F.explode("beside").alias("b")).select("hash", "n", "b.entity", F.explode("b.words").alias("word"))
              .distinct().groupBy("entity", "word").agg(*counts).join(possible, "word").join(entities, "entity"))
    # Entities of the same texts share all words, so a list of contacts counts as one entity here.
    often = entities.where(F.col("named_in") >= DOUBT / (2 ** LEFT_OPEN - 1))
    together = mentions.join(often, "entity").select("hash", "texts", "named_in").distinct()
    anywhere = (held.join(possible, "word").join(together, "hash").groupBy("texts", "word").agg(
        *counts, *[F.first(c).alias(c) for c in ("named_in", "n_word", "n_held")]))
    return revealed(beside, BESIDE_DOUBT).union(revealed(anywhere, DOUBT)).groupBy("word").agg(
        F.max(F.col("n_word") > F.col("n_held")).alias("elsewhere"))


def _broadcast_below(df: DataFrame, size: Column) -> DataFrame:
    """Marked for broadcast only if its values are known to take few bytes."""
    return F.broadcast(df) if (df.agg(F.sum(size + 32)).first()[0] or 0) <= BROADCAST_BYTES else df


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans of each document: doc_id, hash (of the text), spans (start, place, end, kind, value).

    Null and empty texts have none. Added words never overlap a pattern's span.
    Rows equal in id and text are counted apart and get the same spans. Texts may
    have any length and number of matches.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.xxhash64(text).alias("hash"), text.alias("text"))
    found = materialise(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("hash"), text.alias("text"))
                        .withColumn("base", pattern_spans(F.col("text")))
                        .withColumn("text", F.when(F.size("base") > 0, F.col("text"))))
    named = materialise(found.where("text is not null").groupBy("hash").agg(
        F.first("text").alias("text"), F.first("base").alias("base"), F.count(F.lit(1)).alias("n"))
        .select("*", _evidence(F.col("text"), F.col("base")).alias("e")).select("hash", "text", "base", "n", "e.*"))
    revealing = materialise(revealing_words(named, texts))

    spread = _broadcast_below(revealing.where("elsewhere").select("word"), F.octet_length("word"))
    others = materialise(texts.select("hash", F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).join(spread, "word")
                         .select("hash").distinct().join(named.select("hash"), "hash", "left_anti"))
    holding = named.select("hash", "text", "base").union(
        texts.join(_broadcast_below(others, F.lit(8)), "hash").groupBy("hash").agg(
            F.first("text").alias("text")).select("hash", "text", F.expr(f"cast(array() as {SPANS})")))
    words = F.flatten(F.transform(outside(F.col("text"), F.col("base")), lambda part: F.transform(
        spans_of(part["text"], WORD, REVEALING), lambda s: s.withField("start", s["start"] + part["at"]).withField("end", s["end"] + part["at"]))))
    added = (holding.select("hash", F.explode(words).alias("span")).withColumn("word", F.lower("span.value"))
             .join(revealing, "word", "left_semi").groupBy("hash").agg(F.collect_list("span").alias("added")))
    return found.join(added, "hash", "left").select("doc_id", "hash", F.when(F.col("added").isNull(), F.col("base")).otherwise(
        F.sort_array(F.concat("base", "added"))).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, a count per pattern, base_sha256 (hash of the patterns' spans) and spans, as kind:start:end."""
    found = find_personal_data(docs)
    base = F.filter("spans", lambda s: s["kind"] != REVEALING)
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def generalise(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one, named for the first."""
    def marked(known: Column) -> Column:
        def part_and_mark(part: Column, i: Column) -> Column:
            span = F.get(known, i)
            mark = F.when(span["start"] >= part["at"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
            return F.concat(part["text"], F.coalesce(mark, F.lit("")))
        return F.array_join(F.transform(outside(text, known), part_and_mark), "")
    return _let(spans, marked)


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data generalised; expects doc_id and text, keeps all columns. Null texts stay null."""
    found = find_personal_data(docs).where(F.size("spans") > 0).distinct()
    whole = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"), F.struct("*").alias("row"))
    joined = whole.withColumn("doc", F.struct("doc_id", "hash")).join(
        found.select(F.struct("doc_id", "hash").alias("doc"), "spans"), "doc", "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(generalise(F.col("row.text"), F.col("spans")))
    return joined.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
