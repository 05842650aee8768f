"""Personal data in texts: known forms, and further identifiers found through the
words that introduce them.

E-mail addresses, IP addresses, card and phone numbers have forms of their own.
They and long hexadecimal keys are the seeds of a search for other identifiers:
the two words before a seed are a pattern, and a pattern that mostly introduces
seeds is taken to introduce identifiers wherever it occurs.  What it finds counts
as known in the next round, when more patterns can qualify.

Everything runs as DataFrame expressions.  Patterns can't overlap a match with
the next try, so a text is read once per form however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "key")

#: Leftmost matches of each form.  Looking back keeps a failed run of characters
#: from being tried again from each of its characters.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold to be searched for a form at all.
HINTS = {
    "email": r"@",
    "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){15}",
    "phone": r"\+[0-9]",
}
_CODE = r"A-Za-z0-9._@/+-"
#: Strings that may be identifiers: at least six such characters, a digit included.
IDENTIFIER = rf"(?<![{_CODE}])(?=[A-Za-z._@/+-]*+[0-9])[{_CODE}]{{6,}}+"
SEED_KEY = r"^(?=.*[0-9])[0-9a-fA-F]{32,}$"

ROUNDS = 3
#: A pattern qualifies with so many different identifiers, and this share known.
LEAST_VALUES, LEAST_KNOWN = 3, 0.8


def _matches(text: Column, pattern: str) -> Column:
    """All matches as structs (start, end, value); positions in characters.  The
    text between the matches tells where they are."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("value"))
    return F.aggregate(pairs, start, step, lambda done: done["spans"])


def _luhn(digits: Column) -> Column:
    """Whether the digits' check sum, every second digit from the right doubled,
    is a multiple of ten."""
    figures = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    worth = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) < 3) | ((F.length(part(p)) == 3) & (part(p) <= "255")))
    if kind == "card":
        return F.length(digits).between(16, 19) & F.when(F.length(digits).between(16, 19), _luhn(digits))
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _known_forms(text: Column, kind: str) -> Column:
    spans = F.filter(_matches(text, FORMS[kind]), lambda m: _valid(kind, m["value"]))
    spans = F.transform(spans, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return F.when(text.rlike(HINTS[kind]), spans).otherwise(none)


def _introduction(text: Column, end: Column) -> Column:
    """The last two words of the first ``end`` characters; '' if there are fewer."""
    words = r"(?<!\S)(\S++\s++\S++)[\s\"'(\[]*$"
    near = F.substring(text, F.greatest(end - 59, F.lit(1)), F.least(end, F.lit(60)))
    # Where these characters don't hold both words whole, all before them are read.
    enough = (end <= 60) | near.rlike(r"\s" + words)
    return F.when(enough, F.regexp_extract(near, words, 1)).otherwise(F.regexp_extract(F.substring(text, F.lit(1), end), words, 1))


def _introduced(candidates: DataFrame) -> DataFrame:
    """The candidates that qualified patterns introduce, besides the seeds."""
    edges = candidates.groupBy("pattern", "value").agg(F.max("seed").alias("known")).checkpoint()
    for _ in range(ROUNDS):
        patterns = edges.groupBy("pattern").agg(F.count("*").alias("values"), F.count_if("known").alias("known_values"))
        trusted = (F.col("values") >= LEAST_VALUES) & (F.col("known_values") >= LEAST_KNOWN * F.col("values"))
        patterns = patterns.select("pattern", trusted.alias("trusted"))
        edges = edges.join(patterns, "pattern")
        # A value known under one pattern is known under all.
        values = edges.groupBy("value").agg(F.max(F.col("known") | F.col("trusted")).alias("known"))
        edges = edges.drop("known").join(values, "value").select("pattern", "value", "known", "trusted").checkpoint()
        final = edges.where("trusted").select("pattern").distinct()
        edges = edges.drop("trusted")
    return candidates.join(final, "pattern", "left_semi")


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, row, base, spans) per document: arrays of (kind, start, end) in
    characters, end exclusive, ordered by kind as in KINDS and by start.

    ``base`` holds the known forms, ``spans`` these and the identifiers found, kind
    "key", that overlap none of them.  ``row`` is a hash of id and text by which to
    join the documents.  Null and empty texts have no spans.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    base = F.concat(*[_known_forms(F.col("text"), kind) for kind in KINDS[:4]])
    maybe = F.when(F.col("text").rlike(IDENTIFIER), _matches(F.col("text"), IDENTIFIER))
    maybe = F.transform(maybe, lambda m: F.struct(F.lower(_introduction(F.col("text"), m["start"])).alias("pattern"), m["value"].alias("value"), m["start"].alias("start"), m["end"].alias("end")))
    found = docs.select("id", "row", base.alias("base"), maybe.alias("maybe")).checkpoint()

    inside = F.exists("base", lambda b: (b["start"] < F.col("m.end")) & (F.col("m.start") < b["end"]))
    candidates = found.where("maybe is not null").select("row", "base", F.explode("maybe").alias("m"))
    candidates = candidates.select("row", "m.*", inside.alias("inside"), (inside | F.col("m.value").rlike(SEED_KEY)).alias("seed"))
    new = _introduced(candidates.where("pattern != ''")).union(candidates.where(F.col("value").rlike(SEED_KEY)).select("pattern", "row", "value", "start", "end", "inside", "seed"))
    span = F.struct(F.lit("key").alias("kind"), "start", "end")
    new = new.where(~F.col("inside")).groupBy("row").agg(F.sort_array(F.collect_set(span)).alias("new"))
    spans = F.when(F.col("new").isNull(), F.col("base")).otherwise(F.concat("base", "new"))
    return found.join(new, "row", "left").select(F.col("id").alias(id_col), "row", "base", spans.alias("spans"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; where
    spans overlap, the first one counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        longer = F.struct(s["end"].alias("at"), F.concat(state["done"], kept, F.lit("<"), s["kind"], F.lit(">")).alias("done"))
        return F.when(s["start"] >= state["at"], longer).otherwise(state)

    return F.aggregate(ordered, start, step, lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text))))
