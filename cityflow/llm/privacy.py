"""Personal data in texts: patterns, and terms that reveal it by their company.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern. Information theory finds what else gives them away: a term that across
the corpus keeps standing in the same documents as a protected value carries
most of that value's information. A term t discloses a value e when PMI(e; t),
counted over whole documents, reaches a set share of the information content of
e; it is then removed wherever it stands in a document with that value.

One document is no evidence of company: every rare word in it would qualify. For
values that occur in one document only, the terms that disclose are those spelled
in the value, as names are in e-mail addresses; these need a smaller share.
Everything is SQL functions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.llm.workspace import Workspace, beside_others

_LOCAL = "[A-Za-z0-9._%+-]"
# Patterns equal in effect to greedy ones, but without going back: linear on any text.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9](?:[ ().-]*+[0-9])++",
}
# A text without this character holds none of the kind.
_NEEDED = {"email": "@", "phone": "+"}
_IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

_LETTER = r"[\p{L}\p{M}\p{N}]"
# Documents in which a term must meet a value before their company counts as evidence.
MIN_TOGETHER = 2
# Share of a value's information content from which a term discloses it, and the same for terms spelled in it.
DISCLOSURE = 0.9
SPELLED_DISCLOSURE = 0.5
# Terms in more than one of so many documents are sent to every executor: at most this times the words of a document.
FREQUENT = 1000

_SPAN = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def _located(text: Column, pattern: str | Column, kind: str, valid: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """Valid matches from left to right as (kind, start, end, value); code points, end exclusive.

    The pieces between matches give the positions: every start is the length of
    all that came before it. The growing list is copied for valid matches only,
    of which even a text full of numbers has few.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr(f"cast(array() as {_SPAN})").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.char_length(pair["between"])
        end = begin + F.char_length(pair["found"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["found"].alias("value"))
        more = F.when(valid(pair["found"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), more.alias("spans"))

    pairs = F.arrays_zip(found.alias("found"), F.slice(between, F.lit(1), F.size(found)).alias("between"))
    return F.aggregate(pairs, start, add, lambda state: state["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Check sum of card numbers: every second digit from the right counts double, less 9 above 9."""
    def worth(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    worths = F.transform(F.split(F.reverse(digits), "", -1), lambda d, i: F.when(d == "", 0).otherwise(worth(d, i)))
    return F.aggregate(worths, F.lit(0), lambda a, b: a + b) % 10 == 0


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$"),
    "card": lambda v: F.when(F.length(_digits(v)).between(16, 19), _luhn(_digits(v))).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(8, 15),
}


def pattern_spans(text: Column) -> dict[str, Column]:
    """Valid spans by kind, each from left to right."""
    nothing, spans = F.expr(f"cast(array() as {_SPAN})"), {}
    for kind, pattern in PATTERNS.items():
        present = F.instr(text, _NEEDED[kind]) > 0 if kind in _NEEDED else text.rlike(pattern)
        spans[kind] = F.when(present, _located(text, pattern, kind, _VALID[kind])).otherwise(nothing)
    return spans


def _words(text: Column) -> Column:
    """Distinct lower-case terms of a text."""
    words = F.split(F.lower(text), _LETTER.replace("[", "[^", 1) + "+")
    return F.array_distinct(F.filter(words, lambda w: F.char_length(w).between(3, 40)))


def _most_documents(total: int, n_value: Column, share: float) -> Column:
    """Documents a term may stand in and still disclose a value that it always accompanies."""
    return F.pow(n_value, F.lit(share)) * float(total) ** (1 - share)


def _disclosing(found: DataFrame, work: Workspace) -> DataFrame:
    """Pairs (_row, term): the terms that disclose a protected value of the row.

    Equal texts with values count as one document, so copies are no evidence.
    """
    holds, words = F.size("base") > 0, _words(F.col("text"))
    entity = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["value"].alias("value")))
    holders = work.save(found.filter(holds).select(
        F.xxhash64("text").alias("copy"), words.alias("words"), F.array_distinct(entity).alias("entities"))
        .dropDuplicates(["copy"]), "holders")
    others = found.filter(~holds)
    total = holders.count() + others.count()
    seen = holders.select(F.lit(True).alias("holds"), F.explode("words").alias("term")).unionByName(
        others.select(F.lit(False).alias("holds"), F.explode(words).alias("term")))
    terms = work.save(seen.groupBy("term").agg(F.count("*").alias("n_term"), F.max("holds").alias("holds")).filter(
        "holds and n_term > 1").drop("holds"), "terms")
    values = holders.select("copy", F.explode("entities").alias("entity"))
    # Values in exactly the same documents have the same company and count as one set.
    entities = work.save(values.groupBy("entity").agg(
        F.count("*").alias("n_value"), F.bit_xor(F.xxhash64("copy")).alias("set")).filter(
        F.col("n_value") < total), "entities")

    sets = values.join(entities.filter(F.col("n_value") >= MIN_TOGETHER), "entity").groupBy("copy").agg(
        F.collect_set(F.struct("set", "n_value")).alias("sets"), F.max("n_value").alias("most"))
    frequent = terms.filter(F.col("n_term") > total / FREQUENT).withColumnRenamed("n_term", "n_frequent")
    rare = terms.filter(F.col("n_term") <= total / FREQUENT)
    near = holders.select("copy", "words").join(sets, "copy").select(
        "copy", "sets", "most", F.explode("words").alias("term"))
    near = near.join(F.broadcast(frequent), "term", "left").filter(
        F.col("n_frequent").isNull() | (F.col("n_frequent") <= _most_documents(total, F.col("most"), DISCLOSURE)))
    company = near.join(rare, "term", "left").withColumn("n_term", F.coalesce("n_frequent", "n_term")).filter(
        "n_term is not null").select("copy", "term", "n_term", F.explode("sets").alias("s")).select(
        "copy", "term", "n_term", "s.*")
    company = work.save(company.filter(
        F.col("n_term") <= _most_documents(total, F.col("n_value"), DISCLOSURE)), "company")
    pmi = F.log2(F.lit(float(total)) * F.col("together") / (F.col("n_value") * F.col("n_term")))
    pairs = company.groupBy("set", "n_value", "term", "n_term").agg(F.count("*").alias("together")).filter(
        (F.col("together") >= MIN_TOGETHER) & (pmi >= DISCLOSURE * F.log2(F.lit(float(total)) / F.col("n_value"))))
    by_company = company.join(pairs.select("set", "n_value", "term"), ["set", "n_value", "term"], "left_semi")

    name = F.regexp_replace(F.substring_index("entity.value", "@", 1), r"[^\p{L}\p{M}]+", " ")
    spelled = entities.filter("entity.kind = 'email'").select("entity", "n_value", F.explode(_words(name)).alias("term"))
    spelled = spelled.join(terms, "term", "left").filter(
        F.coalesce("n_term", F.lit(1)) <= _most_documents(total, F.col("n_value"), SPELLED_DISCLOSURE))
    disclosing = by_company.select("copy", "term").unionByName(
        values.join(spelled.select("entity", "term"), "entity").select("copy", "term")).distinct()
    return found.filter(holds).select("_row", F.xxhash64("text").alias("copy")).join(disclosing, "copy").select("_row", "term")


def _revealing(text: Column, base: Column, terms: Column) -> Column:
    """Spans of the given terms outside the pattern spans."""
    pattern = F.concat(F.lit(f"(?iu)(?<!{_LETTER})(?:"), F.array_join(terms, "|"), F.lit(f")(?!{_LETTER})"))
    outside = F.filter(_located(text, pattern, "term"), lambda t: ~F.exists(
        base, lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return F.transform(outside, lambda t: t.withField("value", F.lower(t["value"])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Adds n_email, n_ip, n_card, n_phone, base (pattern spans by kind and place) and revealing (term spans).

    docs has a column text, null counting as empty; its other columns stay.
    Spans are (kind, start, end, value) in code points, end exclusive.
    """
    return beside_others(docs, ["text"], _find_personal_data)


def _find_personal_data(docs: DataFrame) -> DataFrame:
    kept = [c for c in docs.columns if c != "text"]
    work = Workspace(docs.sparkSession, "privacy")
    text = docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    spans = pattern_spans(F.col("text"))
    found = text.select("*", *[s.alias(f"_{k}") for k, s in spans.items()])
    found = found.select("*", F.concat(*[f"_{k}" for k in spans]).alias("base"))
    found = work.save(found.select(
        F.monotonically_increasing_id().alias("_row"), *[F.col(f"`{c}`") for c in docs.columns],
        *[F.size(f"_{k}").cast("long").alias(f"n_{k}") for k in spans], "base"), "found")

    terms = _disclosing(found, work).groupBy("_row").agg(F.array_sort(F.collect_set("term")).alias("_terms"))
    revealing = F.when(F.col("_terms").isNotNull(), _revealing(F.col("text"), F.col("base"), F.col("_terms")))
    nothing = F.expr(f"cast(array() as {_SPAN})")
    return found.join(terms, "_row", "left").select(
        *[F.col(f"`{c}`") for c in docs.columns if c in kept or c == "text"], *[f"n_{k}" for k in spans], "base",
        F.coalesce(revealing, nothing).alias("revealing"))


def spans_text(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def without_personal_data(text: Column, base: Column, revealing: Column) -> Column:
    """The text with pattern spans replaced by <kind> and revealing terms removed."""
    ordered = F.array_sort(F.transform(F.concat(base, revealing), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        label = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("<"), span["kind"], F.lit(">")))
        fresh = F.concat(state["out"], between, label)
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], fresh).otherwise(state["out"]).alias("out"))

    rest = F.aggregate(ordered, start, step, lambda s: F.concat(s["out"], F.substring(
        text, (s["at"] + 1).cast("int"), F.char_length(text))))
    return F.when(F.size(ordered) > 0, rest).otherwise(text)
