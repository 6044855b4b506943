"""Find personal data in texts, with DataFrame functions only.

Strict patterns with checks find e-mail and IP addresses, card and phone
numbers. Loose generators propose further spans, which may overlap. Gradient-
boosted trees learn from what the strict patterns accept how personal data is written
and what stands before it, and from dates, amounts and codes what isn't. They
accept those other spans that score above a threshold calibrated to a given precision.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelp.llm.components import stored

# Where a run of characters can't match from its start, it can't from its middle: the
# look-behinds skip those tries, and the possessive groups need no stack.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
AT, DOT = r"[(\[]at[)\]]", r"[(\[]dot[)\]]"
LOOSE = {
    "address": rf"(?<![^\s@])[^\s@]{{1,64}}+(?:@| ?{AT} ?)[^\s@]+?(?:(?:\.| ?{DOT} ?)[A-Za-z][A-Za-z0-9-]+)++",
    "number": r"[+(]?[0-9](?:[ ().:/-]{0,2}[0-9]){6,}+",
}
HINT = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+[0-9]", "address": r"@|[(\[]at[)\]]", "number": "[0-9]"}
KINDS = [*STRICT, *LOOSE]
PRECISION = 0.95
CONTEXT = 24


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits, with every second from the right doubled, sum to a multiple of ten."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, n - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10 == 0


def _accepted(kind: Column, text: Column) -> Column:
    """The checks of the strict patterns."""
    digits = _digits(text)
    small = F.forall(F.split(text, r"\."), lambda x: (F.length(F.regexp_replace(x, "^0+", "")) <= 3) & (
        F.substring(F.concat(F.lit("000"), x), -3, 3) <= "255"))
    return (F.when(kind == "email", True).when(kind == "ip", small)
            .when(kind == "card", F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(8, 15)).otherwise(False))


def find_spans(docs: DataFrame) -> DataFrame:
    """doc (a number for each row), doc_id, kind, start, end, found, before, after, accepted.

    Gives every match of the patterns, in code points, with the text around it;
    a row without a match gives one with a null kind.
    """
    parts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("doc", F.monotonically_increasing_id())
    for kind, pattern in (STRICT | LOOSE).items():
        has = F.col("text").rlike(HINT[kind])
        parts = parts.withColumn(f"{kind}_found", F.when(has, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))).withColumn(
            f"{kind}_rest", F.when(has, F.split("text", pattern, -1)))

    def matches(k: int, kind: str) -> Column:
        rest = F.col(f"{kind}_rest")
        return F.coalesce(F.transform(f"{kind}_found", lambda found, i: F.struct(
            F.lit(k).alias("kind"), i.alias("i"), F.length(F.get(rest, i)).alias("gap"), found.alias("found"),
            F.right(F.get(rest, i), F.lit(CONTEXT)).alias("before"), F.left(F.get(rest, i + 1), F.lit(CONTEXT)).alias("after"))),
            F.expr("array()"))

    spans = parts.select("doc", "doc_id", F.explode_outer(F.concat(*(matches(k, x) for k, x in enumerate(KINDS)))).alias("m")).select(
        "doc", "doc_id", "m.*")
    so_far = Window.partitionBy("doc", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("found")).over(so_far)
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    return spans.withColumn("end", end).select(
        "doc", "doc_id", F.when(F.col("kind").isNotNull(), kind).alias("kind"), (F.col("end") - F.length("found")).alias("start"), "end",
        "found", "before", "after").withColumn("accepted", F.coalesce(_accepted(F.col("kind"), F.col("found")), F.lit(False)))


def _features() -> dict[str, Column]:
    """How a span is written, without the marks that strict patterns need, and what stands before it.

    The country code goes, and a spelled-out "(at)" or "(dot)" counts as the
    sign, so that loose spans look like the strict ones they are compared with.
    """
    found = F.regexp_replace(F.regexp_replace(F.regexp_replace("found", r"^\+[0-9]{1,3}[ -]?(?=[0-9(])", ""), f" ?{AT} ?", "@"), f" ?{DOT} ?", ".")
    before = F.lower("before")
    count = {name: F.length(F.regexp_replace(found, f"[^{characters}]", "")) for name, characters in {
        "digits": "0-9", "letters": "A-Za-z", "spaces": " ", "dots": ".", "dashes": r"\-", "brackets": r"()\[\]", "slashes": "/:"}.items()}
    return count | {
        "length": F.length(found), "groups": F.size(F.split(found, "[^0-9A-Za-z]+")),
        "sign_before": before.rlike("[=:\"'#/_]\\s?$").cast("int"),
        "named": before.rlike("(?:phone|tel|call|mail|contact|fax|mobile|address)\\W{0,3}$").cast("int")}


def _left_to_checks() -> Column:
    """Numbers written like a card or an IP address: the strict checks have decided on them."""
    return (F.length(_digits(F.col("found"))) >= 16) & (F.col("kind") == "number") | F.col("found").rlike(r"^[0-9]+(?:\.[0-9]+){3}$")


def _impersonal() -> Column:
    """Dates, times, amounts, versions, and digits inside longer codes."""
    found, before, after = F.col("found"), F.lower("before"), F.col("after")
    return (F.col("kind") == "number") & (
        found.rlike(r"^(?:[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2[0-9]{4})(?![0-9])|[0-9]:[0-9]{2}")
        | before.rlike(r"(?:[$€£]|\b(?:usd|eur|gbp)) ?$") | after.rlike(r"^(?:[.,][0-9]{2}\b)? ?(?:[$€£%]|(?:USD|EUR|GBP)\b)")
        | before.rlike(r"\bv(?:ersion)?\.? ?$") | before.rlike(r"[\p{L}_]$") | after.rlike(r"^[\p{L}_]"))


def examples(rows: DataFrame) -> DataFrame:
    """half, label, the features and n: how many different labelled spans are written that way.

    Spans differ in far fewer ways by their features than by their letters, so all of them fit
    into a table that trees can learn from."""
    different = rows.where("label is not null").dropDuplicates(["content"])
    groups = [F.pmod(F.xxhash64("content"), F.lit(2)).alias("half"), "label", *_features()]
    return different.groupBy(*groups).agg(F.count("*").alias("n")).sort("half", "label", *_features())


def choose_loose(spans: DataFrame, precision: float = PRECISION) -> DataFrame:
    """The loose spans to redact besides the strict ones: doc, kind, start, end.

    Loose spans that touch an accepted strict one are examples of personal data,
    and dates, amounts, versions and parts of codes are examples of other things.
    All remaining ones are unknown: the trees decide on them. Half of all
    different examples fits the trees, the other half sets the least score from
    which on at least ``precision`` are personal data, both sorts having equal weight. Without examples of both sorts nothing is added.
    """
    loose = spans.where(F.col("kind").isin(*LOOSE))
    strict = spans.where("accepted").select("doc", F.col("start").alias("s"), F.col("end").alias("e"))
    touched = loose.join(strict, "doc").where("start < e and s < end").select("doc", "kind", "start").distinct().withColumn(
        "touched", F.lit(True))
    label = F.when(F.col("touched"), 1.0).when(_impersonal(), 0.0)
    rows = stored(loose.join(touched, ["doc", "kind", "start"], "left").where(~_left_to_checks()).select(
        "doc", "kind", "start", "end", label.alias("label"), F.xxhash64("before", "found", "after").alias("content"),
        *(c.alias(n) for n, c in _features().items())), "loose_spans")
    known = stored(examples(rows), "examples")
    size = {(r.half, r.label): r.size for r in known.groupBy("half", "label").agg(F.sum("n").alias("size")).collect()}
    if len(size) < 4:
        return rows.select("doc", "kind", "start", "end").where("false")
    assembler = VectorAssembler(inputCols=list(_features()), outputCol="features")
    weight = F.when(F.col("label") == 1, 1 / size[0, 1.0]).otherwise(1 / size[0, 0.0]) * (size[0, 0.0] + size[0, 1.0]) * F.col("n")
    trees = GBTClassifier(maxIter=8, maxDepth=4, seed=1, weightCol="weight").fit(
        assembler.transform(known.where("half = 0").withColumn("weight", weight)).select("features", "label", "weight"))

    def scored(df: DataFrame) -> DataFrame:
        return trees.transform(assembler.transform(df)).withColumn("score", F.round(vector_to_array("probability")[1], 2))

    best, wrong, right = 1.0, 0.0, 0.0
    for score, n, good in scored(known.where("half = 1")).groupBy("score").agg(
            F.sum("n"), F.sum(F.col("label") * F.col("n"))).orderBy(F.desc("score")).collect():
        wrong, right = wrong + (n - good) / size[1, 0.0], right + good / size[1, 1.0]
        if score >= 0.5 and right >= precision * (right + wrong):
            best = score
    return scored(rows.where("label is null")).where(F.col("score") >= best).select("doc", "kind", "start", "end")


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans for each row of ``docs``.

    ``spans`` lists kind:start:end, in code points with the end left out, by
    kind (email, ip, card, phone, then address and number, which the trees have
    added) and start. The counts and ``base_sha256``, a hash of the same list,
    cover the first four kinds. Null and empty texts have no spans. Repeated
    rows and rows without a doc_id are treated like others, and other columns
    are ignored.
    """
    spans = stored(find_spans(docs), "spans")
    chosen = choose_loose(spans).select("doc", F.lit(None).cast(spans.schema["doc_id"].dataType).alias("doc_id"), "kind", "start", "end")
    every = spans.select("doc", "doc_id", *(F.when(F.col("accepted"), F.col(c)).alias(c) for c in ("kind", "start", "end"))).union(chosen)
    rank = reduce(lambda out, k: out.when(F.col("kind") == KINDS[k], k), range(1, len(KINDS)), F.when(F.col("kind") == KINDS[0], 0))
    item = F.when(F.col("kind").isNotNull(), F.struct(rank.alias("rank"), "start", F.concat_ws(":", "kind", "start", "end").alias("text")))
    found = every.groupBy("doc").agg(F.max("doc_id").alias("doc_id"), F.array_sort(F.collect_list(item)).alias("items"))

    def joined(items: Column) -> Column:
        return F.array_join(F.transform(items, lambda x: x["text"]), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("items", lambda x: x["rank"] == rank)).cast("bigint")

    base = F.filter("items", lambda x: x["rank"] < len(STRICT))
    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(STRICT)]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("items")).alias("spans"))
