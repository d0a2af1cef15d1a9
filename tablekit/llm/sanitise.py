"""Personal data in texts, and the words that give it away, as spans to generalise.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their form.
Other words of their texts can tell who is meant as well: a term reveals a protected value if
knowing the term makes the value far likelier. Both are counted over the whole corpus, and the
gain in information, log2(P(value | term) / P(value)), is set against all there is to learn
about the value, -log2 P(value). Terms beyond the threshold are generalised too, wherever they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.graph import saved
from tablekit.operators.joins import broadcast_if_bounded

# Kinds in the order in which spans that begin together are listed.
KINDS = ("email", "ip", "card", "phone", "term")
# Possessive repeats keep Java's matcher from recursing and from trying every start of a long run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_OPEN, _CLOSE = "\u0001", "\u0002"
_WORD_BREAK = r"[^\p{L}\p{N}]+"
_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _luhn(digits: Column) -> Column:
    backwards = F.reverse(digits)

    def part(i: Column) -> Column:
        doubled = F.substring(backwards, i, F.lit(1)).cast("int") * (1 + (i - 1) % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), part), F.lit(0), lambda a, b: a + b) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _found(text: Column, kind: str, pattern: Column | None = None) -> Column:
    """Leftmost matches that do not overlap, as spans in code points.

    Matches are put between two control characters; the lengths between these are the
    places. Such characters in the text itself are first replaced by another one.
    """
    clean = F.translate(text, _OPEN + _CLOSE, "\u0003\u0003")
    marked = F.regexp_replace(clean, F.lit(PATTERNS[kind]) if pattern is None else pattern, F.lit(f"{_OPEN}$0{_CLOSE}"))
    parts = F.split(marked, _OPEN)
    none = F.array().cast(_SPANS)

    def add(state: Column, part: Column) -> Column:
        value = F.substring_index(part, _CLOSE, 1)
        end = (state["at"] + F.length(value)).cast("int")
        span = F.struct(state["at"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        value.alias("value"))
        return F.struct((state["at"] + F.length(part) - 1).cast("int").alias("at"),
                        F.concat(state["spans"], F.array(span)).cast(_SPANS).alias("spans"))

    start = F.struct(F.length(F.element_at(parts, 1)).alias("at"), none.alias("spans"))
    spans = F.aggregate(F.slice(parts, F.lit(2), F.size(parts)), start, add, lambda s: s["spans"])
    return F.when(F.instr(marked, _OPEN) > 0, F.filter(spans, lambda s: _holds(kind, s["value"]))).otherwise(none)


def _words(text: Column) -> Column:
    """The different words of a text, lower-cased."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), _WORD_BREAK)), "")


def _outside(text: Column, spans: Column) -> Column:
    """The text with a space in place of every span."""
    def step(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["end"]).cast("int").alias("at"),
                        F.concat(state["out"], F.array(kept)).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(spans, start, step, lambda s: F.concat_ws(
        " ", s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def revealing_terms(texts: DataFrame, found: DataFrame, threshold: float = 0.9, min_texts: int = 3) -> DataFrame:
    """The terms that disclose at least ``threshold`` of a protected value in their texts.

    ``texts`` has text_id and text; ``found`` has a row per different text with protected values: values
    and words, each once. A term has to occur with the value in ``min_texts`` different texts.
    """
    values = found.select(F.explode("values").alias("value")).groupBy("value").agg(F.count("*").alias("with_value"))
    values = saved(values.where(F.col("with_value") >= min_texts), "values")
    pairs = (found.select(F.explode("values").alias("value"), "words").join(broadcast_if_bounded(values), "value")
             .select("value", "with_value", F.explode("words").alias("term"))
             .groupBy("value", "with_value", "term").agg(F.count("*").alias("both")).where(F.col("both") >= min_texts))
    pairs = saved(pairs, "term-pairs")
    different = texts.dropDuplicates(["text_id"])
    total = different.count()
    known = (different.select(F.explode(_words(F.col("text"))).alias("term"))
             .join(broadcast_if_bounded(pairs.select("term").distinct()), "term").groupBy("term").agg(F.count("*").alias("with_term")))
    gain = F.log2(F.col("both") * total / (F.col("with_value") * F.col("with_term")))
    return pairs.join(known, "term").where(gain >= threshold * F.log2(total / F.col("with_value"))).select("term").distinct()


def personal_spans(documents: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(doc_id, text_id, spans) per row of ``documents`` (doc_id, text).

    ``spans`` lists struct(start, kind, end, value) by start, in code points, the end
    exclusive; ``kind`` is a place in ``KINDS``. Revealing terms are marked in all texts, also those
    without the value they reveal, but never inside spans of other kinds. A missing text has no
    spans; repeated rows and missing doc_ids are kept as they are. ``text_id`` is the same for
    equal texts only. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.xxhash64(text, F.length(text)).alias("text_id"), text.alias("text"))
    kinds = [k for k in KINDS if k in PATTERNS]
    base = texts.select("*", *[_found(F.col("text"), k).alias(k) for k in kinds])
    spans = F.when(sum((F.size(k) for k in kinds), F.lit(0)) > 0, F.array_sort(F.concat(*kinds))).otherwise(
        F.array().cast(_SPANS))
    base = base.select("doc_id", "text_id", "text", spans.alias("spans"))
    words = F.when(F.size("spans") > 0, _words(_outside(F.col("text"), F.col("spans"))))
    base = saved(base.select("doc_id", "text_id", "spans", words.alias("words")), "spans")

    found = base.where(F.size("spans") > 0).dropDuplicates(["text_id"]).select(
        F.array_distinct(F.transform("spans", lambda s: s["value"])).alias("values"), "words")
    terms = saved(revealing_terms(texts, found, threshold), "revealing")
    marked = saved(texts.select("text_id", F.explode(_words(F.col("text"))).alias("term")).join(broadcast_if_bounded(terms), "term")
                   .groupBy("text_id").agg(F.collect_set("term").alias("terms")), "terms")
    # Terms are letters and digits only, so they need no escaping in a pattern.
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    more = (texts.join(broadcast_if_bounded(marked), "text_id").dropDuplicates(["text_id"])
            .select("text_id", _found(F.col("text"), "term", pattern).alias("more")))
    own = F.filter("more", lambda m: ~F.exists("spans", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    return base.join(more, "text_id", "left").select(
        "doc_id", "text_id", F.when(F.size("more") > 0, F.array_sort(F.concat("spans", own)))
        .otherwise(F.col("spans")).alias("spans"))


def sanitised(documents: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``documents`` with every span of its text replaced by its kind in brackets.

    Rows and columns stay as they are; a missing text stays missing. Of spans that overlap
    the first is replaced, with what the next ones add to it.
    """
    spans = personal_spans(documents, threshold).where(F.size("spans") > 0).dropDuplicates(["text_id"])
    spans = saved(spans.select("text_id", "spans"), "spans")
    whole = F.coalesce("text", F.lit(""))
    # All columns in one, so that none can clash with those added.
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64(whole, F.length(whole)).alias("text_id"))
    text = F.col("row")["text"]
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def step(state: Column, span: Column) -> Column:
        begin = F.greatest(state["at"], span["start"])
        kept = F.substring(text, state["at"] + 1, begin - state["at"])
        name = F.when(span["start"] >= state["at"], F.element_at(names, span["kind"] + 1)).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).cast("int").alias("at"),
                        F.concat(state["out"], F.array(kept, name)).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = F.aggregate("spans", start, step, lambda s: F.concat(
        F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return rows.join(broadcast_if_bounded(spans), "text_id", "left").select(*[
        F.when(F.col("spans").isNull(), text).otherwise(rest).alias(c) if c == "text" else F.col("row")[c].alias(c)
        for c in documents.columns])


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
