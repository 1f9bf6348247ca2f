"""Personal data in text, and the words that give it away.

Four kinds of personal data are found by pattern: e-mail addresses, IP addresses, payment
cards (Luhn check) and phone numbers.  Removing them is not enough when a word, such as a
name, points at the same person.  How much a word discloses is measured over the whole
corpus: with n documents naming an entity, m documents holding a word and c documents with
both, out of N documents,

    disclosed share = log(c * N / (n * m)) / log(N / n)

is the part of the entity's information content that the word reveals (1: the word never
occurs without it).  Words above a threshold are sanitised wherever they stand, also far from
the entity and in documents that do not name it.  A word that only occurs in one document
which names somebody always counts as disclosing.

Entities named in exactly the same documents disclose the same words and are counted as one,
so a long list of addresses costs no more than a single one.

Defined cases: null text counts as empty; texts of any length are read whole, in time
proportional to their length; rows that repeat a document count once each; an empty table
gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtower.llm.tables import materialise, small_side

KINDS = ("email", "ip", "card", "phone", "term")
DISCLOSED_SHARE = 0.9

# Runs are taken whole, so a run that leads nowhere is read once, not once from each of its characters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
WORD = r"[\p{L}\p{N}]++"
UP_TO_255 = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

_SPAN = "struct<start:int,kind:int,end:int,value:string>"


#: Numbers that are added up before their sums join the others: a longer list would be copied once for each number.
_BLOCK = 100


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running_sums(numbers: Column) -> Column:
    """For each number of an array the sum up to it."""
    blocks = _named(numbers, lambda n: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(n) - 1) / _BLOCK).cast("int")), lambda i: F.slice(n, i * _BLOCK + 1, F.lit(_BLOCK))))
    add = lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n))
    start = F.struct(F.lit(0).alias("last"), F.array().cast("array<array<int>>").alias("sums"))
    return F.aggregate(blocks, start, lambda state, block: _named(F.aggregate(block, F.array(state["last"]), add), lambda sums: F.struct(
        F.element_at(sums, -1).alias("last"), F.concat(state["sums"], F.array(F.slice(sums, F.lit(2), F.lit(_BLOCK)))).alias("sums"))), lambda state: F.flatten(state["sums"]))


def _found(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost matches that don't overlap, with their positions: the text between matches gives the offsets."""

    def spans(values: Column) -> Column:
        ends = _running_sums(F.zip_with(F.split(text, pattern, -1), values, lambda gap, value: F.length(gap) + F.coalesce(F.length(value), F.lit(0))))
        return _named(ends, lambda end: F.transform(values, lambda value, i: F.struct(
            (F.get(end, i) - F.length(value)).alias("start"), F.lit(kind).alias("kind"), F.get(end, i).alias("end"), value.alias("value"))))

    return _named(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


# For each kind in turn: a quick test of the text, the pattern, and what a match must fulfil.
_BASE = (
    ("@", EMAIL, lambda v: F.lit(True)),
    (r"[0-9]\.[0-9]", IP, lambda v: v.rlike(rf"^{UP_TO_255}(?:\.{UP_TO_255}){{3}}$")),
    ("[0-9][ -]?[0-9]", CARD, lambda v: F.length(_digits(v)).between(14, 19) & F.call_function("luhn_check", _digits(v))),
    (r"\+[0-9]", PHONE, lambda v: F.length(_digits(v)).between(10, 15)),
)


def base_spans(text: Column) -> Column:
    """Personal data found by pattern: start, kind (index in KINDS), end (exclusive) and value, in order."""

    def of_kind(kind: int, test: str, pattern: str, valid: Callable[[Column], Column]) -> Column:
        spans = F.filter(_found(text, pattern, kind), lambda s: valid(s["value"]))
        return F.when(text.rlike(test), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))

    return F.array_sort(F.concat(*[of_kind(kind, *base) for kind, base in enumerate(_BASE)]))


def _masked(text: Column) -> Column:
    """``text`` with personal data replaced by as many blanks."""

    def without(text: Column, test: str, pattern: str, valid: Callable[[Column], Column]) -> Column:
        parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
        blank = lambda v: F.when(valid(v), F.repeat(F.lit(" "), F.length(v))).otherwise(v)
        pieces = F.transform(parts, lambda p: F.concat(p["gap"], F.coalesce(blank(p["value"]), F.lit(""))))
        return F.when(text.rlike(test), F.array_join(pieces, "")).otherwise(text)

    return reduce(lambda rest, base: _named(rest, lambda t: without(t, *base)), _BASE, text)


def personal_data(docs: DataFrame, share: float = DISCLOSED_SHARE) -> DataFrame:
    """Per row: doc_id, text_key, base (pattern spans) and terms (spans of disclosing words)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", F.xxhash64(text).alias("text_key"), base_spans(text).alias("base"), _masked(text).alias("masked"))
    found = materialise(found.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    disclosing = small_side(_disclosing(found, share), "disclosing-words")
    # Words carry their places, so that no text has to move to where its disclosing words are known.
    words = found.select("row", F.explode_outer(_found(F.col("masked"), WORD, 4)).alias("w")).select("row", "w.start", "w.kind", "w.end", F.lower("w.value").alias("term"))
    terms = words.join(disclosing, "term", "left_semi").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("terms"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return found.select("doc_id", "text_key", "base", "row").join(terms, "row", "left").select("doc_id", "text_key", "base", F.coalesce("terms", none).alias("terms"))


def _disclosing(found: DataFrame, share: float) -> DataFrame:
    """Words that disclose at least ``share`` of an entity."""
    total = float(found.count())
    entities = F.array_distinct(F.transform("base", lambda s: F.concat_ws(":", s["kind"].cast("string"), F.lower(s["value"]))))
    named = found.where(F.size("base") > 0)
    naming = materialise(named.select("row", F.explode(entities).alias("entity")), "entities")
    # Two hashes of its rows stand for the documents that name an entity.
    same = naming.groupBy("entity").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("row")).alias("a"), F.bit_xor(F.xxhash64(F.lit("b"), "row")).alias("b"))
    groups = naming.join(same.where(F.col("n") < total), "entity").groupBy("row").agg(F.collect_set(F.struct("a", "b", "n")).alias("groups"))

    words = F.array_distinct(F.transform(F.regexp_extract_all("masked", F.lit(WORD), F.lit(0)), F.lower))
    holding = found.select(F.explode(words).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("m"))
    # c / m must reach this, and c is n at most, so frequent words need no counting.
    least = F.pow(F.col("n") / total, F.lit(1 - share)) * (1 - 1e-12)
    rare = named.select("row", "masked").join(groups, "row").select("groups", F.explode(words).alias("term")).join(small_side(holding, "word-documents"), "term")
    pairs = rare.select("term", "m", F.explode("groups").alias("g")).select("term", "m", "g.*").where(F.col("n") >= least * F.col("m"))
    return pairs.groupBy("term", "m", "a", "b", "n").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") >= least * F.col("m")).select("term").distinct()


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and positions of personal data and disclosing words in the ``documents`` table."""
    found = personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    place = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    base = F.transform("base", place)
    number = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    counts = [number(k).alias(f"n_{KINDS[k]}") for k in range(4)]
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"),
                        _written(F.array_sort(F.concat(base, "terms"))).alias("spans"), F.size("terms").cast("long").alias("n_terms"))


def sanitised(docs: DataFrame, share: float = DISCLOSED_SHARE) -> DataFrame:
    """``docs`` with personal data and disclosing words replaced by their kind in brackets, such as [EMAIL]."""
    found = personal_data(docs, share).select(F.col("doc_id").alias("_of"), F.col("text_key").alias("_key"), F.array_sort(F.concat(
        F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))), "terms")).alias("_spans"))
    found = found.dropDuplicates(["_of", "_key"])
    labels = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    text = docs["text"]

    def step(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        after = F.concat(state["out"], between, F.element_at(labels, s["kind"] + 1))
        return F.when(s["start"] < state["at"], F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["out"].alias("out"))) \
            .otherwise(F.struct(s["end"].alias("at"), after.alias("out")))

    clean = F.aggregate(found["_spans"], F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1)))
    same = docs["doc_id"].eqNullSafe(found["_of"]) & (F.xxhash64(F.coalesce(text, F.lit(""))) == found["_key"])
    return docs.join(found, same, "left").select(*[clean.alias("text") if c == "text" else docs[c] for c in docs.columns])
