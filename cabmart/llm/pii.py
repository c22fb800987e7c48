"""Personal data in text: fixed formats, and further identifiers found by the contexts they share.

Everything here is a DataFrame or SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmart.llm.common import stored, text_or_empty

# Formats by kind, in the order of results. Look-behinds and possessive loops only
# keep long runs of such characters from being tried again at each position.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(FORMATS)
# What may be an identifier of another format: a word with a digit or an at sign.
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@](?:\S*[0-9A-Za-z])?"
ROUNDS = 4  # scoring rounds over the graph of contexts and values
CONFIDENCE = 0.8  # of a context, to find unseen identifiers by it
SEEDS = 3  # different known values that a context needs at least


def located(text: Column, pattern: str) -> Column:
    """Each match as a struct of ``start``, ``end`` (code points, end exclusive), ``value`` and ``before``.

    ``before`` is the end of the text between the previous match and this one.
    """
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    steps = F.transform(F.arrays_zip(gaps.alias("gap"), values.alias("value")), lambda x: F.struct(
        F.length(x["gap"]).alias("skip"), F.length(x["value"]).alias("size"), x["value"].alias("value"),
        F.right(x["gap"], F.lit(60)).alias("before")))
    empty = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    state = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("at"), empty.alias("found")),
        lambda s, x: F.when(x["value"].isNull(), s).otherwise(F.struct(
            (s["at"] + x["skip"] + x["size"]).alias("at"),
            F.array_append(s["found"], F.struct(
                (s["at"] + x["skip"]).alias("start"), (s["at"] + x["skip"] + x["size"]).alias("end"),
                x["value"].alias("value"), x["before"].alias("before"))).alias("found"))),
    )
    return F.when(text.rlike(pattern), state["found"]).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


# What a match of a format has to fulfil besides.
VALID = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m["value"], r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False))),
    "card": lambda m: F.length(_digits(m["value"])).between(16, 19) & F.call_function("luhn_check", _digits(m["value"])),
    "phone": lambda m: F.length(_digits(m["value"])).between(8, 15),
}


def _context(before: Column) -> Column:
    """The last two words before a value, in lower case; null where there are fewer."""
    words = F.regexp_extract(F.lower(before), r"(?<!\S)(\S+)\s+(\S+)\s*$", 0)
    return F.nullif(F.regexp_replace(F.trim(words), r"\s+", " "), F.lit(""))


def _with_context(matches: Column, kind: Column) -> Column:
    return F.transform(matches, lambda m: F.struct(
        kind.alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"),
        _context(m["before"]).alias("context")))


def _discovered(mentions: DataFrame) -> DataFrame:
    """Score contexts and values against each other; return the confident (kind, context, value) triples.

    ``mentions`` has ``kind`` (null if unknown), ``context`` and ``value``. Known
    values start with score 1, others with 0. A context's confidence in a kind is
    the mean score of the values it stands before; a value's score is that of its
    best context. Each context and value is one row in its aggregate however often
    it occurs.
    """
    edges = stored(mentions.where("context is not null").groupBy("context", "value").agg(F.max("kind").alias("known")), "contexts")
    seeds = edges.where("known is not null").groupBy("context", F.col("known").alias("kind")).agg(F.count("*").alias("seeds"))
    graph = edges.join(seeds.where(F.col("seeds") >= SEEDS), "context")
    graph = stored(graph.withColumn("score", (F.col("known").eqNullSafe(F.col("kind"))).cast("double")), "pattern-graph")
    for _ in range(ROUNDS):
        patterns = graph.groupBy("context", "kind").agg(F.avg("score").alias("confidence"))
        scored = graph.drop("confidence").join(patterns, ["context", "kind"])
        best = scored.groupBy("value", "kind").agg(F.max("confidence").alias("best"))
        graph = scored.join(best, ["value", "kind"]).withColumn(
            "score", F.when(F.col("known").isNull(), F.col("best")).otherwise(F.col("score"))).drop("best")
        graph = stored(graph, "pattern-graph")
    sure = graph.where(F.col("known").isNull() & (F.col("confidence") >= CONFIDENCE))
    return sure.groupBy("context", "value").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))


def _search(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Each row's ``columns`` as the struct ``doc``, with its ``base`` and ``spans``."""
    text = F.col("text")
    found = docs.select(F.struct(*columns).alias("doc"), text_or_empty().alias("text"))
    for kind, pattern in FORMATS.items():
        found = found.withColumn(kind, F.filter(located(text, pattern), VALID[kind]))
    known = F.concat(*[_with_context(F.col(kind), F.lit(i)) for i, kind in enumerate(KINDS)])
    found = found.withColumn("known", known).withColumn("maybe", located(text, IDENTIFIER))
    other = F.filter("maybe", lambda m: (F.length(F.regexp_replace(m["value"], "[^0-9@]", "")) >= 4) & ~F.exists(
        "known", lambda k: (k["start"] < m["end"]) & (k["end"] > m["start"])))
    other = _with_context(other, F.lit(None).cast("int"))
    found = stored(found.select("doc", "known", other.alias("other")).withColumn("row", F.monotonically_increasing_id()), "spans")

    known = found.select(F.explode("known").alias("m")).select("m.kind", "m.context", "m.value")
    other = found.select("row", F.explode("other").alias("m")).select("row", "m.*")
    sure = _discovered(known.union(other.select("kind", "context", "value")))
    added = other.drop("kind").join(sure, ["context", "value"]).groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))

    base = F.transform("known", lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    nothing = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return found.join(added, "row", "left").select(
        "doc",
        _named(base).alias("base"),
        _named(F.array_sort(F.concat(base, F.coalesce("added", nothing)))).alias("spans"),
    )


def find_pii(docs: DataFrame) -> DataFrame:
    """Find personal data in each whole text.

    Reads ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``, ``base``
    (spans of the four fixed formats) and ``spans`` (those and the discovered ones),
    both arrays of ``(kind, start, end)`` in order of kind, then start. Positions
    count code points; ``end`` is exclusive.

    Spans of the fixed formats are the seeds. The two words before them are
    patterns, which are scored against all values they stand before, known or not;
    patterns of high confidence then mark identifiers that no format describes.
    Null and empty texts have no spans. Rows that repeat a doc_id are searched each
    by itself. An empty table gives an empty result.
    """
    return _search(docs, ["doc_id"]).select("doc.doc_id", "base", "spans")


def redact(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with personal data in ``text`` replaced by its kind in brackets.

    ``n_chars``, where there is such a column, becomes the new length. Null texts stay null.
    """
    found = _search(docs, docs.columns)
    found = found.select("doc.*", redacted(F.col("doc.text"), F.col("spans")).alias("_redacted"))
    new = {"text": F.col("_redacted"), "n_chars": F.length("_redacted").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return found.select(*[new.get(c, F.col(c)).alias(c) for c in docs.columns])


def _named(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.transform(spans, lambda m: F.struct(names[m["kind"]].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def count_of(spans: str, kind: str) -> Column:
    """How many of the spans are of this kind."""
    return F.size(F.filter(spans, lambda m: m["kind"] == kind)).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind"))))
    state = F.aggregate(
        ordered,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda s, m: F.when(m["start"] < s["at"], F.struct(F.greatest(s["at"], m["end"]).alias("at"), s["out"].alias("out"))).otherwise(
            F.struct(m["end"].alias("at"), F.concat(s["out"], F.substring(text, s["at"] + 1, m["start"] - s["at"]),
                                                    F.lit("["), m["kind"], F.lit("]")).alias("out"))),
    )
    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.transform(F.array(state), rest)[0]).otherwise(text)
