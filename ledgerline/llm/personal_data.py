"""Personal data: addresses and numbers by pattern, and terms that give them away.

Replacing an e-mail address hides nothing if a name beside it always comes with
that address. Corpus co-occurrence tells how much a term reveals: its pointwise
mutual information with a protected value, as a share of all there is to know about
that value. Terms above one threshold are generalised, above a higher one removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.bit_filter import BitTable
from ledgerline.llm.storage import join_groups, stored

KINDS = ("email", "ip", "card", "phone")
# Possessive parts and the conditions in front change no match. They keep long runs of letters or digits linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"[\p{L}][\p{L}\p{N}]{2,}+"
LIKELY = r"@|[0-9]\.[0-9]|[0-9][\x20().-]*[0-9]"
SPANS = "array<struct<kind:string,start:int,end:int,found:string>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(found: Column) -> Column:
    """Whether the digits' checksum holds: every second one from the right counts double, less 9 from 10 on."""
    digits = F.reverse(_digits(found))
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + F.element_at(
        F.array(*[F.lit(v) for v in (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]),
        F.substr(digits, i, F.lit(1)).cast("int") + F.when(i % 2 == 0, 11).otherwise(1)))
    return total % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(_digits(found)).between(13, 19), _luhn(found)).otherwise(False)
    return F.length(_digits(found)).between(9, 15) if kind == "phone" else F.lit(True)


def find_spans(text: Column, pattern: str, name: str) -> Column:
    """All matches, leftmost first, as structs of ``kind``, ``start``, ``end`` (code points, end exclusive) and ``found``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    empty = F.array().cast(SPANS)
    steps = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda b, f: F.struct(F.length(b).alias("skip"), f.alias("found")))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["skip"]
        end = start + F.length(step["found"])
        span = F.struct(F.lit(name).alias("kind"), start.alias("start"), end.alias("end"), step["found"].alias("found"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def _valid_spans(text: Column, kind: str) -> Column:
    return F.filter(find_spans(text, PATTERNS[kind], kind), lambda s: _valid(kind, s["found"]))


def protected_spans(text: Column) -> Column:
    """The valid matches of all kinds, in the order of ``KINDS`` and then by start."""
    return F.concat(*[_valid_spans(text, kind) for kind in KINDS])


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def as_text(spans: Column) -> Column:
    """``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _terms_outside(line: Column, inside: Column) -> Column:
    """The words of a line that are not part of a protected value."""
    def apart(term: Column) -> Column:
        return ~F.exists(inside, lambda s: (term["start"] < s["end"]) & (s["start"] < term["end"]))

    return F.filter(find_spans(line, TERM, "term"), apart)


def revealing_terms(docs: DataFrame, id_col: str, text_col: str, generalise_at: float = 0.6, remove_at: float = 0.9,
                    support: int = 3) -> DataFrame:
    """Per row id with such terms: ``terms``, spans of kind ``term`` or ``removed``.

    The contexts are lines. A term counts for a protected value if it stands in at least
    ``support`` different lines with it; its disclosure is log(p(both) / p(term) p(value)) /
    -log p(value), with the term's frequency taken over all lines of all texts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(F.explode(F.split(text, "\n")).alias("line"))
    likely = docs.where(text.rlike(LIKELY)).select(F.col(id_col).alias("_id"), F.explode(find_spans(text, r"[^\n]++", "line")).alias("l"))
    holding = (likely.where(F.col("l.found").rlike(LIKELY))
               .select("_id", F.col("l.start").alias("before"), F.col("l.found").alias("line"), protected_spans(F.col("l.found")).alias("inside"))
               .where(F.size("inside") > 0)
               .select("_id", "before", F.xxhash64("line").alias("place"), _terms_outside(F.col("line"), F.col("inside")).alias("terms"),
                       F.array_distinct(F.transform("inside", lambda s: s["found"])).alias("values")))
    holding = stored(holding, "holding")
    met = (holding.select("values", "place", F.array_distinct(F.transform("terms", lambda s: F.lower(s["found"]))).alias("terms")).distinct()
           .select("place", F.explode("values").alias("value"), "terms").select("place", "value", F.explode("terms").alias("term")))
    together = stored(met.groupBy("term", "value").agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= support), "together")
    if together.isEmpty():
        return holding.select("_id", F.array().cast(SPANS).alias("terms")).limit(0)
    wanted = BitTable(together.select("term").distinct())
    words = F.array_distinct(F.regexp_extract_all(F.lower("line"), F.lit(TERM), F.lit(0)))
    seen = wanted.mark(lines.select(F.explode(words).alias("term")), "wanted", "term").where("wanted").groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    total = lines.count()
    valued = holding.select("place", F.explode("values").alias("value")).distinct().groupBy("value").agg(F.count(F.lit(1)).alias("n_value"))
    known = -F.log(F.col("n_value") / F.lit(total))
    told = F.log(F.col("both") * F.lit(float(total)) / (F.col("n_term") * F.col("n_value")))
    telling = (together.join(seen, "term").join(valued, "value").withColumn("disclosure", told / F.greatest(known, F.lit(1e-9)))
               .where(F.col("disclosure") >= generalise_at)
               .select("term", "value", F.when(F.col("disclosure") >= remove_at, "removed").otherwise("term").alias("kind")))
    placed = (holding.select("_id", "before", "values", F.explode("terms").alias("s"))
              .select("_id", F.explode("values").alias("value"), F.lower("s.found").alias("term"), F.col("s.found").alias("found"),
                      (F.col("before") + F.col("s.start")).alias("start"), (F.col("before") + F.col("s.end")).alias("end")))
    marked = join_groups(placed.withColumn("pair", F.struct("term", "value")), telling.select(F.struct("term", "value").alias("pair"), "kind"), "pair")
    spans = marked.groupBy("_id", "start", "end").agg(F.min("kind").alias("kind"), F.first("found").alias("found"))
    return spans.groupBy("_id").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end", "found"))).alias("terms"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets, or by nothing if it is ``removed``. Of overlapping spans the first wins."""
    def add(done: Column, span: Column) -> Column:
        label = F.when(span["kind"] == "removed", "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        kept = F.substr(text, done["at"] + 1, span["start"] - done["at"])
        after = F.struct(span["end"].alias("at"), F.concat(done["out"], kept, label).alias("out"))
        return F.when(span["start"] >= done["at"], after).otherwise(done)

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(by_start, start, add, lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1, F.length(text))))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", generalise_at: float = 0.6,
                       remove_at: float = 0.9, support: int = 3) -> DataFrame:
    """Per row of ``docs``: id, ``text``, and the arrays ``protected`` and ``terms``; ``redact`` applies them.

    Null counts as empty text. Rows that repeat an id share the terms found under it; a null id has none.
    """
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    terms = stored(revealing_terms(texts, id_col, "text", generalise_at, remove_at, support), "terms")
    found = BitTable(terms.select("_id")).mark(texts, "_some", id_col).withColumn("protected", protected_spans(F.col("text")))
    none = F.array().cast(SPANS)
    # Only texts that may have terms are shuffled to meet them.
    return (found.where("NOT _some").drop("_some").withColumn("terms", none)
            .unionByName(found.where("_some").drop("_some").join(terms.withColumnRenamed("_id", id_col), id_col, "left")
                         .withColumn("terms", F.coalesce("terms", none))))
