"""Find personal data in texts, and the terms that give it away.

Four kinds of spans are found by pattern: e-mail addresses, IP addresses, payment card
numbers and phone numbers. Masking them may not suffice: a name or place that the corpus
keeps mentioning beside a certain phone number still tells whose number was masked. How
much a term reveals is measured over the whole corpus: the information that term and
entity share in the lines they appear in, log(p(term, entity) / (p(term) p(entity))), as a
share of all information about the entity, -log p(entity). From ``GENERALISE`` on a term
is replaced by the tag '[general]', the same for all terms since no classes of terms are
known here, and from ``REMOVE`` on it is removed, in the documents that mention
the entity; other documents stay as they are. A pair counts only if chance would hardly
bring the two together as often as they are seen, copies of a line included: a word that
stands once beside a number says nothing, a signature under thousands of mails does.

Everything runs as DataFrame expressions. Positions are in characters, end exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmetrics.llm.common import saved

#: Starts only where a run of local-part characters starts (or a match has just ended) and
#: never backs off, which finds the same matches in time proportional to the text.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a pattern to be worth trying.
HINTS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
GENERALISE, REMOVE = 0.8, 0.95
#: How many pairs of term and entity may pass by chance, over all pairs of those seen twice
#: or more. What is seen once can never be told from chance.
CHANCE = 0.05
#: Matches whose lengths are summed up together.
GROUP = 64
SPANS = "array<struct<kind: string, start: int, end: int, found: string>>"
TERM = r"\p{L}+"


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def pattern_spans(text: Column, pattern: Column) -> Column:
    """``start, end, found`` of each match, from the lengths of matches and the gaps between.

    Lengths are summed up in groups of ``GROUP``, and then inside each group, which takes
    nearly constant time for each match however many a text has."""
    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))
    total = lambda numbers: F.aggregate(numbers, F.lit(0), lambda a, b: a + b)
    group = lambda numbers, i: F.slice(numbers, i * GROUP + 1, F.lit(GROUP))

    def starts(lengths: Column) -> Column:
        """Where each match's gap starts."""
        groups = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / GROUP).cast("int")), lambda i: total(group(lengths, i)))
        before = F.aggregate(groups, F.array(F.lit(0)), lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n))
        inside = lambda i, place: total(F.slice(lengths, i * GROUP + 1, place % GROUP))
        start = lambda place, before: F.get(before, F.floor(place / GROUP).cast("int")) + inside(F.floor(place / GROUP).cast("int"), place)
        return _once(before, lambda b: F.transform(lengths, lambda _, place: start(place, b)))

    def spans(p: Column) -> Column:
        lengths = F.transform(p["found"], lambda m, i: F.length(F.get(p["gaps"], i)) + F.length(m))
        place = lambda at: F.transform(p["found"], lambda m, i: F.struct(
            (F.get(at, i) + F.length(F.get(p["gaps"], i))).alias("start"),
            (F.get(at, i) + F.length(F.get(p["gaps"], i)) + F.length(m)).alias("end"), m.alias("found")))
        return _once(_once(lengths, starts), place)

    return _once(parts, spans)


def entity_spans(text: Column) -> Column:
    """All valid spans of the four kinds, by kind as listed, then by place."""
    return F.concat(*[_kind_spans(text, kind) for kind in PATTERNS])


def _kind_spans(text: Column, kind: str) -> Column:
    valid = F.filter(pattern_spans(text, F.lit(PATTERNS[kind])), lambda s: _valid(kind, s["found"]))
    return F.when(text.rlike(HINTS[kind]), F.transform(valid, lambda s: _named(kind, s))).otherwise(F.array().cast(SPANS))


def _named(kind: str, span: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), *[span[c].alias(c) for c in ("start", "end", "found")])


def entity_name(span: Column) -> Column:
    """One name for all spellings of an entity: lower case, numbers without separators."""
    plain = F.when(span["kind"].isin("card", "phone"), F.regexp_replace(span["found"], "[^0-9]", "")).otherwise(F.lower(span["found"]))
    return F.concat(span["kind"], F.lit(":"), plain)


def _terms(line: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(line), F.lit(TERM), F.lit(0)))


def _surprise(both: Column, with_term: Column, with_entity: Column, total: float) -> Column:
    """-log of a bound (Chernoff's) on the probability that a term and an entity, spread over
    ``total`` lines independently, share at least ``both`` of them."""
    expected = with_term * with_entity / F.lit(total)
    return F.when(both > expected, both * (F.log(both / expected) - 1) + expected).otherwise(0.0)


def revealing_terms(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``entity, term, share``: terms that reveal at least ``GENERALISE`` of an entity.

    ``found`` has the ``text`` of documents with entities; the terms' own frequencies come
    from all lines of all ``docs``. Every copy of a line counts."""
    lines = found.select(F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.withColumn("spans", entity_spans(F.col("line"))).where(F.size("spans") > 0)
    masked = F.regexp_replace("line", "|".join(f"(?:{p})" for p in PATTERNS.values()), " ")
    named = saved(lines.select(F.xxhash64("line").alias("line"), F.array_distinct(F.transform("spans", entity_name)).alias("entities"), _terms(masked).alias("terms")), "entity-lines")
    by_line = named.groupBy("line", "entities", "terms").agg(F.count(F.lit(1)).alias("n"))
    by_entity = by_line.select(F.explode("entities").alias("entity"), "terms", "n")
    entities = saved(by_entity.groupBy("entity").agg(F.sum("n").alias("with_entity")).where("with_entity > 1"), "entities")
    everywhere = docs.select(F.explode(F.split("text", "\n")).alias("line"))
    terms = everywhere.select(F.explode(F.concat(F.array(F.lit("")), _terms(F.col("line")))).alias("term"))
    counts = saved(terms.groupBy("term").agg(F.count(F.lit(1)).alias("with_term")).where("with_term > 1"), "terms")
    total = float(counts.where("term = ''").agg(F.max("with_term")).collect()[0][0] or 1)
    needed = math.log(max(entities.count() * counts.count(), 1) / CHANCE)
    # No term can pass with an entity that would not pass with a term found in just its lines.
    n = F.col("with_entity")
    often = entities.where(_surprise(n, n, n, total) >= needed)
    pairs = by_entity.join(often, "entity").select("entity", "with_entity", F.explode("terms").alias("term"), "n")
    pairs = saved(pairs.groupBy("entity", "with_entity", "term").agg(F.sum("n").alias("both")), "entity-terms")
    shared = F.log(F.col("both") * F.lit(total) / (F.col("with_term") * F.col("with_entity")))
    share = shared / F.log(F.lit(total + 1) / F.col("with_entity"))
    steady = _surprise(F.col("both"), F.col("with_term"), F.col("with_entity"), total) >= needed
    return pairs.join(counts, "term").where(steady).select("entity", "term", share.alias("share")).where(F.col("share") >= GENERALISE)


def personal_data(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``text`` (null: empty) and ``spans``
    (``kind, start, end, found``), by kind as listed, then by place.

    After the four base kinds come 'general' and 'remove': terms that reveal an entity of
    the document. A text without any of the four kinds has no spans."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("base", entity_spans(F.col("text")))
    some = F.size("base") > 0
    rows = saved(rows.select("row", "doc_id", "base", F.when(some, F.col("text")).alias("text")), "personal-data")
    found = rows.where(F.col("text").isNotNull())
    reveals = revealing_terms(found, docs)
    reveals = saved(reveals.groupBy("entity").agg(F.collect_list(F.struct("term", "share")).alias("terms")), "revealing-terms")
    mentions = found.select("row", F.explode(F.array_distinct(F.transform("base", entity_name))).alias("entity"))
    told = mentions.join(reveals, "entity").select("row", F.explode("terms").alias("t"))
    told = told.groupBy("row", "t.term").agg(F.max("t.share").alias("share")).groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(F.col("share") < REMOVE, F.col("term")))).alias("general"),
        F.array_sort(F.collect_list(F.when(F.col("share") >= REMOVE, F.col("term")))).alias("remove"),
    )
    return rows.join(saved(told, "terms-of-documents"), "row", "left").select("doc_id", "text", F.concat("base", *[_term_spans(k) for k in ("general", "remove")]).alias("spans"))


def _term_spans(kind: str) -> Column:
    """Where the terms of a column stand as whole words, outside the base spans."""
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(kind, "|"), F.lit(r")(?!\p{L})"))
    free = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    placed = F.transform(F.filter(pattern_spans(F.col("text"), pattern), free), lambda s: _named(kind, s))
    return F.when(F.size(kind) > 0, placed).otherwise(F.array().cast(SPANS))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitise(found: DataFrame) -> DataFrame:
    """``doc_id, text`` of the rows of ``personal_data`` that have spans, with each span
    replaced by its kind in brackets and removed terms left out."""
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(so_far: Column, s: Column) -> Column:
        kept = F.substring(F.col("text"), so_far["at"] + 1, F.greatest(s["start"] - so_far["at"], F.lit(0)))
        mark = F.when((s["kind"] == "remove") | (s["start"] < so_far["at"]), "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), F.array_append(so_far["parts"], F.concat(kept, mark)).alias("parts"))

    tail = lambda x: F.concat(F.array_join(x["parts"], ""), F.substring(F.col("text"), x["at"] + 1, F.length("text")))
    return found.where(F.size("spans") > 0).select("doc_id", F.aggregate(ordered, begin, cut, tail).alias("text"))
