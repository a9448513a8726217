"""Secrets in documents, found through a trigram index.

Most rules contain fixed text: whoever matches ``AKIA[A-Z0-9]+`` contains
``aki`` and ``kia``.  So each rule's regular expression gives a Boolean query
over trigrams.  An inverted index of those trigrams is built over the
lower-cased texts, its postings are intersected by document, and only a rule's
candidates are searched with its expression.  A rule without such a trigram
searches every text.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from re import _constants as parts_of
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents


class Rule(NamedTuple):
    """A match counts if its group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


KEYWORD = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
#: The rest of a key block: up to the END line or, without one, as far as lines of base64 text go.
KEY_BODY = (
    r"(?:[^-]*+(?:-{1,4}+[^-]++){0,20}+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    r"|(?:\s*+(?:Proc-Type|DEK-Info):[^\n]*+)*+(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{16,}+)++(?:\r?\n[A-Za-z0-9+/]{1,15}+={0,2}+(?![^\r\n]))?+)?+"
)

RULES = (
    Rule("assign", KEYWORD + r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{5,}\.eyJ[A-Za-z0-9_-]{5,}\.[A-Za-z0-9_-]{5,}"),
    Rule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----" + KEY_BODY),
)
BASE_KINDS = ("assign", "access", "hex")
MASK = "[secret]"

Query = frozenset[frozenset[str]]  # any of these sets, all trigrams of a set
ALL_TEXTS: Query = frozenset([frozenset()])


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of a regular expression holds."""

    def both(a: Query, b: Query) -> Query:
        return frozenset(x | y for x in a for y in b)

    def read(sequence) -> Query:
        found, run = ALL_TEXTS, ""
        for part, value in [*sequence, (None, None)]:
            if part is parts_of.LITERAL:
                run += chr(value).lower()
                continue
            found = both(found, frozenset([frozenset(run[i : i + 3] for i in range(len(run) - 2))]))
            run = ""
            if part is parts_of.SUBPATTERN:
                found = both(found, read(value[-1]))
            elif part is parts_of.BRANCH:
                found = both(found, frozenset().union(*(read(x) for x in value[1])))
            elif part is parts_of.MAX_REPEAT and value[0] > 0:
                found = both(found, read(value[2]))
        return found

    query = read(_parser.parse(pattern))
    return ALL_TEXTS if frozenset() in query else query


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``candidate_id, kinds``: for each ``doc_id`` the rules whose trigram query its texts satisfy.

    Rules that search every text are not listed.  Rows that share a ``doc_id``
    share an entry, which may then name more rules than each needs.
    """
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern)) != ALL_TEXTS}
    grams = sorted({gram for query in queries.values() for every in query for gram in every})
    lower = docs.where("text is not null").select("doc_id", F.lower("text").alias("lower"))
    held = F.array_compact(F.array(*(F.when(F.contains("lower", F.lit(g)), F.lit(g)) for g in grams)))
    postings = lower.select("doc_id", F.explode(held).alias("gram"))
    met = postings.groupBy(F.col("doc_id").alias("candidate_id")).agg(F.collect_set("gram").alias("grams"))

    def satisfied(query: Query) -> Column:
        ways = [F.size(F.array_except(F.array(*map(F.lit, sorted(every))), "grams")) == 0 for every in sorted(query, key=sorted)]
        return F.array_contains(F.array(*ways), True)

    kinds = F.array_compact(F.array(*(F.when(satisfied(query), F.lit(kind)) for kind, query in queries.items())))
    return met.select("candidate_id", kinds.alias("kinds")).where("size(kinds) > 0")


def searched(rule: Rule, when_found: Column, otherwise: Column) -> Column:
    """``when_found`` for the rule's candidates."""
    return when_found if trigram_query(rule.pattern) == ALL_TEXTS else F.when(F.array_contains("kinds", rule.kind), when_found).otherwise(otherwise)


def spans_of(rule: Rule, number: int) -> Column:
    """Start, rule number and end of each match, from the lengths of the matches and of what lies between them."""
    none = F.expr("cast(array() as array<struct<start:int,rule:int,end:int>>)")
    pattern = F.lit(rule.pattern)
    matches, groups = F.regexp_extract_all("text", pattern, F.lit(0)), F.regexp_extract_all("text", pattern, F.lit(rule.group))
    sizes = F.transform(
        F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"), matches.alias("match"), groups.alias("group")),
        lambda x: F.struct(F.length(x.gap).alias("gap"), F.length(x.match).alias("match"), F.length(x.group).alias("group")),
    )
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin, end = done.at + x.gap, done.at + x.gap + F.coalesce(x.match, F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(number).alias("rule"), end.alias("end"))
        spans = F.when(x.group >= rule.least, F.concat(done.spans, F.array(span))).otherwise(done.spans)
        return F.struct(end.alias("at"), spans.alias("spans"))

    found = F.when(F.regexp_like("text", pattern), F.aggregate(sizes, start, step).spans).otherwise(none)
    return searched(rule, found, none)


def with_candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    own = candidates(docs, rules)
    return docs.join(own, docs.doc_id.eqNullSafe(own.candidate_id), "left").drop("candidate_id")


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``.

    ``spans`` holds structs of start and end (code points, end exclusive) and
    the rule's number, in this order of start and rule.  Matches of one rule
    don't overlap.  Missing and empty texts have none.
    """
    rows = with_candidates(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), rules)
    return rows.select("doc_id", F.array_sort(F.concat(*(spans_of(rule, i) for i, rule in enumerate(rules)))).alias("spans"))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with each secret replaced by ``MASK``; a column ``n_chars`` is set to the new length."""
    columns = docs.columns
    rows = with_candidates(docs.drop("kinds", "candidate_id"), rules)
    for rule in sorted(rules, key=lambda x: x.kind != "private_key"):  # whole keys first: other rules may match parts of them
        pattern = rule.pattern if rule.group == 0 else rule.pattern.removesuffix("+)") + f"{{{rule.least},}})"
        mask = MASK if rule.group == 0 else "$1=" + MASK
        rows = rows.withColumn("text", searched(rule, F.regexp_replace("text", pattern, mask), F.col("text")))
    if "n_chars" in columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(columns)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(documents(spark, base_dir))
    names = F.array(*(F.lit(rule.kind) for rule in RULES))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x.rule), x.start, x.end)), ",")

    def count_of(number: int) -> Column:
        return F.size(F.filter("spans", lambda x: x.rule == number)).cast("long")

    counts = [count_of(i).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)]
    base = F.filter("spans", lambda x: x.rule < len(BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
