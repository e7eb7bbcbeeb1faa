"""Personal data in texts: fixed formats, and identifiers found by the words before them.

E-mail and IP addresses, payment card and phone numbers are found by their
format. They are the seeds of a bootstrapped search: the word that stands
before an identifier is a pattern, scored by how often what follows it is
known to be personal, and what follows good patterns is scored by them in turn.
After a few rounds, identifiers of no known format that stand where personal
data stands are reported as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.llm.tables import BLANKS, id_or_last, id_or_null, stored, text_key
from rasflow.sources.tables import read_table

#: The formats, in the order in which spans with the same start are listed. A match
#: starts where a run of its characters does: from later in the run it can't succeed either.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Texts without this can't hold a match.
NEEDED = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
#: A word with at least four digits may be an identifier.
IDENTIFIER = rf"(?<![^{BLANKS}])(?:[^{BLANKS}0-9]*+[0-9]){{4}}[^{BLANKS}]*+"
ROUNDS = 3
#: Least score of a pattern that brings in new identifiers, and least number of different known ones that it needs.
CONFIDENT = 0.8
SUPPORT = 5


#: Matches whose positions are summed up together.
TOGETHER = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(lengths: Column) -> Column:
    """The sum of all elements before each one, for few elements."""
    last = lambda sums: F.element_at(sums, -1)
    return F.aggregate(lengths, F.array(F.lit(0)), lambda sums, n: F.concat(sums, F.array(last(sums) + n)))


def _starts(lengths: Column) -> Column:
    """The sum of all elements before each one: within portions first, so that many take little more time than few."""
    portions = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / TOGETHER).cast("int"))
    portion = lambda i: F.slice(lengths, i * TOGETHER + 1, F.lit(TOGETHER))
    total = lambda part: F.aggregate(part, F.lit(0), lambda sum_, n: sum_ + n)
    ahead = lambda offsets: F.flatten(
        F.transform(
            portions,
            lambda i: F.slice(F.transform(_running(portion(i)), lambda n: n + F.get(offsets, i)), F.lit(1), F.size(portion(i))),
        )
    )
    return _with(_running(F.transform(portions, lambda i: total(portion(i)))), ahead)


def matches(text: Column, pattern: str) -> Column:
    """Array of ``value, start, end, before`` for the leftmost matches that don't overlap; positions count code points.

    The text is cut at the matches; the lengths of the pieces tell where each
    match stands. ``before`` is the word before it, in lower case, as far as it
    doesn't reach beyond the start of the match before.
    """
    none = F.array().cast("array<struct<value:string,start:int,end:int,before:string>>")

    def placed(pieces: Column) -> Column:
        starts = _with(F.transform(pieces, lambda x: F.length(x["gap"]) + F.length(x["value"])), _starts)
        return F.zip_with(
            pieces,
            starts,
            lambda x, start: F.struct(
                x["value"].alias("value"),
                (start + F.length(x["gap"])).alias("start"),
                (start + F.length(x["gap"]) + F.length(x["value"])).alias("end"),
                last_word(F.concat(x["previous"], x["gap"])).alias("before"),
            ),
        )

    def zipped(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
        previous = F.slice(F.concat(F.array(F.lit("")), values), F.lit(1), F.size(values))
        return F.arrays_zip(gaps.alias("gap"), values.alias("value"), previous.alias("previous"))

    found = lambda values: F.when(F.size(values) > 0, _with(zipped(values), placed)).otherwise(none)
    return _with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), found)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether up to 19 digits have a right check digit."""
    padded, total = F.lpad(digits, 20, "0"), F.lit(0)
    for i in range(20):
        digit = F.substring(padded, i + 1, 1).cast("int")
        total += digit if i % 2 else digit * 2 - F.when(digit > 4, 9).otherwise(0)
    return total % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """What a match of a format must fulfil besides."""
    if kind == "ip":
        small = lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "")
        return F.forall(F.split(value, r"\."), lambda x: (F.length(small(x)) <= 3) & (F.lpad(small(x), 3, "0") <= "255"))
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def last_word(text: Column) -> Column:
    """The last word of a text, in lower case; opening brackets and the like after it are passed over."""
    return F.lower(F.regexp_extract(text, rf"(?<![^{BLANKS}])([^{BLANKS}]++)(?:[{BLANKS}]++[^{BLANKS}\p{{L}}0-9]*+)?$", 1))


def format_spans(text: Column, kind: str) -> Column:
    """Array of ``start, place, kind, end, value, before`` of one format; ``place`` is the kind's place in the list."""
    place = list(FORMATS).index(kind)
    spans = F.transform(
        F.filter(matches(text, FORMATS[kind]), lambda x: is_valid(kind, x["value"])),
        lambda x: F.struct(
            x["start"].alias("start"),
            F.lit(place).alias("place"),
            F.lit(kind).alias("kind"),
            x["end"].alias("end"),
            x["value"].alias("value"),
            x["before"].alias("before"),
        ),
    )
    return F.when(text.rlike(NEEDED[kind]), spans).otherwise(F.array().cast(SPANS))


SPANS = "array<struct<start:int,place:int,kind:string,end:int,value:string,before:string>>"


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def identifiers(text: Column) -> Column:
    """Words that may be identifiers, with the word before each as ``before``."""
    found = F.transform(
        matches(text, IDENTIFIER),
        lambda x: F.struct(
            x["start"].alias("start"),
            x["end"].alias("end"),
            F.lower(x["value"]).alias("value"),
            x["before"].alias("before"),
        ),
    )
    empty = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    return F.when(text.rlike("[0-9]"), found).otherwise(empty)


def confident_patterns(mentions: DataFrame) -> DataFrame:
    """The words before which identifiers are personal: ``before, score``.

    ``mentions`` has ``before, value, known``. In each round a pattern's score is
    the mean of its values' scores, and a value that isn't known gets the mean
    of its patterns'.
    """
    graph = stored(
        mentions.filter("before != ''").groupBy("before", "value").agg(F.max(F.col("known").cast("int")).alias("known")),
        "pattern-graph",
    )
    values = graph.select("before", "value", "known", F.col("known").cast("double").alias("score"))
    for step in range(ROUNDS):
        patterns = values.groupBy("before").agg(
            F.sum("score").alias("sum"), F.count("*").alias("values"), F.sum("known").alias("support")
        )
        patterns = stored(patterns.select("before", (F.col("sum") / (F.col("values") + 1)).alias("score"), "support"), "patterns")
        if step < ROUNDS - 1:
            rated = graph.join(patterns, "before").groupBy("value").agg(F.avg("score").alias("score"))
            scored = graph.join(stored(rated, "pattern-values"), "value")
            values = scored.select("before", "value", "known", F.when(F.col("known") == 1, 1.0).otherwise(F.col("score")).alias("score"))
    return patterns.filter((F.col("score") >= CONFIDENT) & (F.col("support") >= SUPPORT)).select("before", "score")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs``.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``: the
    counts by format, the SHA-256 of the list of those spans, and the list of
    all spans as ``kind:start:end``, those found by context as kind ``id``. A
    null text counts as empty. Rows that repeat both id and text get the same
    result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(id_or_last(F.col("doc_id")).alias("id"), text_key(F.col("text")).alias("text_key"), text.alias("text"))
    spans = {kind: format_spans(F.col("text"), kind) for kind in FORMATS}
    found = texts.select("id", "text_key", *(c.alias(k) for k, c in spans.items()), identifiers(F.col("text")).alias("words"))
    found = stored(found, "personal-data").withColumn("base", F.array_sort(F.concat(*FORMATS)))
    overlaps = lambda x: F.exists("base", lambda b: (b["start"] < x["end"]) & (b["end"] > x["start"]))
    mention = lambda known: lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), F.lower(x["value"]).alias("value"), x["before"].alias("before"), F.lit(known).alias("known")
    )
    every = F.concat(F.transform("base", mention(True)), F.transform(F.filter("words", lambda x: ~overlaps(x)), mention(False)))
    mentions = stored(found.select("id", "text_key", F.inline(every)), "mentions")
    new = mentions.filter("NOT known").join(confident_patterns(mentions), "before")
    kind = F.struct(F.col("start"), F.lit(len(FORMATS)).alias("place"), F.lit("id").alias("kind"), F.col("end"), F.col("value"), F.col("before"))
    by_row = new.groupBy("id", "text_key").agg(F.array_sort(F.collect_set(kind)).alias("new"))
    every = F.array_sort(F.concat("base", F.coalesce("new", F.array().cast(SPANS))))
    return found.join(by_row, ["id", "text_key"], "left").select(
        id_or_null(F.col("id")).alias("doc_id"),
        *(F.size(k).cast("long").alias(f"n_{k}") for k in FORMATS),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(every).alias("spans"),
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the documents below ``root``."""
    return find_personal_data(read_table(spark, root, "documents"))
