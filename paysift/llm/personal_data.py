"""Personal data in texts: fixed forms as seeds, then identifiers that stand where seeds do.

Four kinds have a fixed form: email addresses, IP addresses, payment cards and phone
numbers with a country code. They seed a bootstrap: the words in front of them become
patterns, a pattern is trusted as far as what follows it is of one kind, and trusted
patterns name the kind of identifiers that no fixed form covers ("Tel: 555 0123"). Those
count as seeds in the next turn, until a turn finds none.

Everything runs in Spark's own expressions. Texts are read once; the turns work on the
table of distinct (words in front, identifier) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.session import materialize

KINDS = ("email", "ip", "card", "phone")

# Each form starts at the border of a run (or where the last match ended) and never gives
# back what it took, so a run of millions of letters or digits is read once.
_RUN = "A-Za-z0-9._%+-"
FORMS = {
    "email": rf"(?:(?<![{_RUN}])|\G)[{_RUN}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Anything with a digit or an @: groups of digits, else a run of characters that identifiers use.
_IDENTIFIER = "A-Za-z0-9@._%+:/#-"
_ANY = (rf"(?:(?<![{_IDENTIFIER}])|\G)(?:[0-9](?:[ ().-]{{0,2}}[0-9])++(?![A-Za-z@_%+])"
        rf"|(?=[A-Za-z._%+:/#-]*+[0-9@])[{_IDENTIFIER}]++)")
_OTHER = "other"
_EDGES = "._%+:/#-"
#: What a text must hold for a form to be worth a search.
_SIGNS = {"email": "@", "ip": ".", "phone": "+"}
_MARK = "\x01"

#: Characters in front of an identifier from which its patterns are taken.
CONTEXT = 64
#: An identifier without a fixed form has an @ or at least this many digits.
LEAST_DIGITS = 5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    back = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(back, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _holds(kind: Column, value: Column) -> Column:
    """Whether a match of a form is a real one."""
    part, digits = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])", F.length(_digits(value))
    return (F.when(kind == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", F.when(digits.between(16, 19), _luhn(_digits(value))).otherwise(False))
            .when(kind == "phone", digits.between(8, 15))
            .otherwise(True))


def find_identifiers(documents: DataFrame) -> DataFrame:
    """All identifiers of ``documents`` (doc_id, text): doc_id, digest, kind, start, end, value, near.

    ``kind`` is a kind with a fixed form, or ``other`` for identifiers that overlap none of those.
    Offsets count code points, ``end`` exclusive. ``digest`` tells rows of one doc_id apart. ``near`` is
    what stands in front. Rows that are repeated count once.
    """
    forms = F.array(*(F.struct(F.lit(kind).alias("kind"), F.lit(form).alias("form"), F.lit(_SIGNS.get(kind, "")).alias("sign"))
                      for kind, form in (*FORMS.items(), (_OTHER, _ANY))))
    each = (documents.where(F.col("text").rlike("[0-9@]")).select("doc_id", "text", F.xxhash64("text").alias("digest"), F.inline(forms))
            .where(F.contains("text", F.col("sign"))))
    # With a mark on both sides of each match, every other part of the text is a match.
    marked = F.regexp_replace(F.replace("text", F.lit(_MARK), F.lit("\x02")), F.col("form"), F.lit(f"{_MARK}$0{_MARK}"))
    part_before = lambda i: F.get("parts", i - 1)
    matches = F.filter(F.transform("parts", lambda part, i: F.struct(
        i.alias("i"), F.length(part_before(i)).cast("long").alias("skipped"), F.right(part_before(i), F.lit(CONTEXT)).alias("near"),
        part.alias("value"))), lambda m: m["i"] % 2 == 1)
    found = (each.select("doc_id", "digest", "kind", F.split(marked, _MARK, -1).alias("parts"))
             .select("doc_id", "digest", "kind", F.inline_outer(matches))
             .where("value is not null").dropDuplicates(["doc_id", "digest", "kind", "i"]))
    # A match ends behind all that was skipped and matched up to it.
    so_far = Window.partitionBy("doc_id", "digest", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    placed = found.withColumn("end", F.sum(F.col("skipped") + F.length("value")).over(so_far)).where(_holds(F.col("kind"), F.col("value")))
    other, bare = F.col("kind") == _OTHER, F.ltrim("value", F.lit(_EDGES))
    placed = placed.select(
        "doc_id", "digest", "kind", "near",
        (F.col("end") - F.length(F.when(other, bare).otherwise(F.col("value")))).alias("start"),
        (F.col("end") - F.when(other, F.length("value") - F.length(F.rtrim("value", F.lit(_EDGES)))).otherwise(0)).alias("end"),
        F.when(other, F.btrim("value", F.lit(_EDGES))).otherwise(F.col("value")).alias("value")).where("start < end")
    # Fixed forms come first where both start at one place, so a look back and a look ahead see every overlap.
    in_text, earlier = Window.partitionBy("doc_id", "digest"), (Window.unboundedPreceding, -1)
    before = in_text.orderBy("start", other.cast("int")).rowsBetween(*earlier)
    after = in_text.orderBy(F.desc("start"), other.cast("int").desc()).rowsBetween(*earlier)
    marked = (placed.withColumn("reached", F.max(F.when(~other, F.col("end"))).over(before))
              .withColumn("next", F.min(F.when(~other, F.col("start"))).over(after)))
    free = (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.coalesce("next", F.col("end")) >= F.col("end"))
    return marked.where(~other | free).drop("reached", "next")


def learn_identifiers(found: DataFrame, least_seeds: int = 5, least_trust: float = 0.5, least_score: float = 0.9) -> DataFrame:
    """``value`` and ``kind`` of identifiers without a fixed form that stand where known ones do.

    A pattern is the last word, or the last two, in front of an identifier. Its trust in a kind is
    the share of that kind among the known identifiers behind it; numbers too short for an
    identifier count as known and of no kind, unknown identifiers don't count. It needs ``least_seeds``
    different ones of the kind, so copies of a text teach nothing. An identifier's score is the
    chance that not all of its trusted patterns are wrong. The kind with the best score wins, the first of ``KINDS`` on ties.
    """
    words = F.split(F.lower(F.trim(F.regexp_replace("near", r"\s+", " "))), " ")
    patterns = F.array(F.element_at(words, -1), F.array_join(F.slice(words, -2, 2), " "))
    long = F.col("value").contains("@") | (F.length(_digits(F.col("value"))) >= LEAST_DIGITS)
    pairs = (found.withColumn("kind", F.when(F.col("kind") != _OTHER, F.col("kind")).when(~long, "none"))
             .select("kind", "value", F.explode(F.when(F.size(words) > 1, patterns).otherwise(F.slice(patterns, 1, 1))).alias("pattern"))
             .where("pattern <> ''").distinct())
    pairs = materialize(pairs, "identifier-patterns")
    known, unknown = pairs.where("kind is not null"), pairs.where("kind is null").drop("kind")
    learned = None
    while True:
        # Counts of one kind meet per pattern: five numbers, however many identifiers follow it.
        counts = known.groupBy("pattern", "kind").count().groupBy("pattern").agg(
            F.sum("count").alias("all"), F.collect_list(F.struct("kind", "count")).alias("kinds"))
        trusted = (counts.select("pattern", "all", F.inline("kinds"))
                   .where((F.col("kind") != "none") & (F.col("count") >= least_seeds) & (F.col("count") >= least_trust * F.col("all")))
                   .select("pattern", "kind", (F.col("count") / F.col("all")).alias("trust")))
        doubt = F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9))))
        scored = (unknown.join(trusted, "pattern").groupBy("value", "kind").agg((1 - F.exp(doubt)).alias("score"))
                  .where(F.col("score") >= least_score)
                  .groupBy("value").agg(F.max(F.struct("score", -F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")), "kind")).alias("best"))
                  .select("value", "best.kind"))
        new = materialize(scored, "identifiers")
        learned = new if learned is None else learned.union(new)
        if new.isEmpty():
            return learned
        known = materialize(known.unionByName(unknown.join(new, "value").select("kind", "value", "pattern")), "identifier-patterns")
        unknown = unknown.join(new, "value", "left_anti")


def personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of every row of ``documents``: doc_id and ``spans``, an array of (kind, start, end, value, fixed).

    Spans are sorted by kind, in the order of ``KINDS``, then by place. ``fixed`` tells those with a fixed form
    from those that their context gave away. NULL and empty texts have none. Rows with the same doc_id are
    judged by their own texts; a repeated row comes again. Further columns don't matter and are left out.
    """
    documents = documents.select("doc_id", "text")
    found = materialize(find_identifiers(documents), "identifiers")
    learned = learn_identifiers(found)
    fixed = found.where(F.col("kind") != _OTHER).withColumn("fixed", F.lit(True))
    more = found.where(F.col("kind") == _OTHER).drop("kind").join(learned, "value").withColumn("fixed", F.lit(False))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = (fixed.unionByName(more).groupBy("doc_id", "digest")
             .agg(F.sort_array(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind", "value", "fixed"))).alias("spans"))
             .select(F.col("doc_id").alias("_doc"), F.col("digest").alias("_digest"), F.transform("spans", lambda s: F.struct(
                 s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), s["fixed"].alias("fixed"))).alias("spans")))
    rows = documents.select("doc_id", F.xxhash64("text").alias("digest"))
    return rows.join(spans, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("digest") == F.col("_digest")), "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))
