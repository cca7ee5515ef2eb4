"""Find personal data in texts, in DataFrame functions only.

Fixed patterns with their own checks find e-mail addresses, IP addresses, card
numbers and phone numbers. Beside them, high-recall generators propose further
spans, which may overlap. Boosted trees judge each proposal by its format and
its context; they learn from proposals that meet a checked span and those that
fail a check (a wrong check digit, an impossible address, a date, a part of a
longer code), on a bounded sample of documents. All others, such as phone
numbers without a country code, are left for the trees to judge. A threshold for each kind, set where
the trees are right often enough on documents that they did not see, selects
the spans to add. Checked spans always stay.
"""

from __future__ import annotations

from dataclasses import dataclass
import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.stages import keep

KINDS = ("email", "ip", "card", "phone")
# A match starts at the beginning of its run of letters or digits, or where the last match ended (\G).
# Possessive loops keep very long runs from being tried again and again.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for its pattern to be worth trying.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}
OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"
#: Proposals: wide runs of digits and separators, tight ones, and spelled-out addresses.
PROPOSALS = {
    "wide": r"[+(]?[0-9](?:[().\x20/-]{0,3}[0-9]){6,}+",
    "tight": r"[0-9](?:[.-]?[0-9]){6,}+",
    "spelled": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{2,64}+\x20?(?:\(at\)|\[at\]|@)\x20?[A-Za-z0-9-]{2,63}+(?:\x20?(?:\(dot\)|\[dot\]|\.)\x20?[A-Za-z0-9-]{2,63}+)++",
}
PROPOSAL_SIGN = r"[0-9](?:[().\x20/-]{0,3}[0-9]){6}|@|\(at\)|\[at\]"
CUES = r"(?i)(?:phone|tel|call|fax|mobil|card|visa|konto|cuenta|carte|mail|contact|addr|server|host|\bip\b)"
FEATURES = ("digits", "length", "dots", "hyphens", "spaces", "brackets", "longest", "letters", "cue", "letter_before", "letter_after", "spelled", "proven")
DAY, MONTH, YEAR = "(?:0?[1-9]|[12][0-9]|3[01])", "(?:0?[1-9]|1[0-2])", "(?:19|20)[0-9]{2}"
#: Dates, also with a time or a second date after them.
DATES = rf"^(?:{YEAR}([./\x20-]?){MONTH}\1{DAY}|{DAY}([./\x20-]){MONTH}\2{YEAR})(?![0-9]$)"


def hits(text: Column, pattern: str) -> Column:
    """Matches of a pattern as ``start, end, hit``: code points, end exclusive."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    none = F.lit(None).cast("array<struct<start:int,end:int,hit:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        new = F.array(F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("hit")))
        return F.struct(end.alias("at"), F.when(part["hit"].isNull(), state["found"]).otherwise(F.concat(state["found"], new)).alias("found"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.coalesce(none, F.array().cast("array<struct<start:int,end:int,hit:string>>")).alias("found")),
                       step, lambda state: state["found"])


def luhn(digits: Column) -> Column:
    """True if the check digit of a card number is right."""
    back = F.split(F.reverse(digits), "")
    worth = F.transform(back, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(worth, F.lit(0), lambda a, b: a + b) % 10 == 0


def valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return hit.rlike(OCTETS)
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def add_checked(df: DataFrame, text: str = "text", spans: str = "checked") -> DataFrame:
    """Add the array ``spans`` of ``kind, start, end``: by kind as in KINDS, then start. Null texts have none."""
    none = F.array().cast("array<struct<start:int,end:int,hit:string>>")

    def of_kind(kind: str) -> Column:
        sign = F.col(text).contains(SIGNS[kind]) if kind == "email" else F.col(text).rlike(SIGNS[kind])
        kept = F.filter(F.when(sign, hits(F.col(text), PATTERNS[kind])).otherwise(none), lambda s: valid(kind, s["hit"]))
        return F.transform(kept, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return df.withColumn(spans, F.concat(*map(of_kind, KINDS)))


def add_proposals(df: DataFrame, text: str, checked: str, proposals: str) -> DataFrame:
    """Add the array ``proposals``: ``kind, start, end``, the FEATURES, ``met`` (it overlaps a checked span) and ``fails`` (it fails a check)."""
    count = lambda hit, chars: F.length(hit) - F.length(F.regexp_replace(hit, chars, ""))

    def judge(s: Column, name: str) -> Column:
        hit, before = s["hit"], F.substring(F.col(text), F.greatest(s["start"] - 19, F.lit(1)), F.least(s["start"], F.lit(20)))
        digits, dots = count(hit, "[0-9]"), count(hit, r"\.")
        kind = F.lit("email") if name == "spelled" else F.when(digits >= 13, "card").when((dots == 3) & (digits <= 12), "ip").otherwise("phone")
        number = F.regexp_replace(hit, "[^0-9]", "")
        proven = F.when((kind == "card") & (digits <= 19), luhn(number)).when(kind == "ip", hit.rlike(OCTETS)).otherwise(F.lit(False))
        in_code = before.rlike("[A-Za-z_]$") | F.substring(F.col(text), s["end"] + 1, F.lit(1)).rlike("[A-Za-z_]")
        fails = F.lit(False) if name == "spelled" else in_code | hit.rlike(DATES) | F.when(kind == "phone", digits < 8).when(
            kind == "card", (digits > 15) & ~proven).otherwise(~proven)
        values = {
            "digits": digits, "length": F.length(hit), "dots": dots, "hyphens": count(hit, "-"), "spaces": count(hit, r"\x20"),
            "brackets": count(hit, "[()]"), "longest": F.array_max(F.transform(F.split(hit, "[^0-9]+"), lambda g: F.length(g))),
            "letters": count(hit, "[A-Za-z]"), "cue": before.rlike(CUES), "letter_before": before.rlike("[A-Za-z]$"),
            "letter_after": F.substring(F.col(text), s["end"] + 1, F.lit(1)).rlike("[A-Za-z]"), "spelled": F.lit(name == "spelled"), "proven": proven,
        }
        met = F.exists(F.col(checked), lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"]))
        return F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end"), met.alias("met"), fails.alias("fails"),
                        *[F.coalesce(values[f].cast("double"), F.lit(0.0)).alias(f) for f in FEATURES])

    judged = lambda name: F.transform(hits(F.col(text), PROPOSALS[name]), lambda s: judge(s, name))
    every = F.concat(*map(judged, PROPOSALS))
    return df.withColumn(proposals, F.when(F.col(text).rlike(PROPOSAL_SIGN), every))


@dataclass
class Judge:
    """Boosted trees as nested conditions, and the least probability for each kind (absent: never)."""

    trees: list[tuple[float, object]]
    thresholds: dict[str, float]

    def probability(self, proposal: Column) -> Column:
        def value(node: object) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, limit, low, high = node
            return F.when(proposal[FEATURES[feature]] <= limit, value(low)).otherwise(value(high))

        margin = sum((weight * value(tree) for weight, tree in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    def selects(self, proposal: Column) -> Column:
        limit = F.lit(2.0)
        for kind, least in self.thresholds.items():
            limit = F.when(proposal["kind"] == kind, F.lit(least)).otherwise(limit)
        return self.probability(proposal) >= limit


def read_trees(description: str) -> list[tuple[float, object]]:
    """The trees of a fitted model from its description: (weight, nested (feature, limit, low, high) or value)."""
    lines = iter(line.strip() for line in description.splitlines()[1:] if line.strip())

    def node() -> object:
        line = next(lines)
        if line.startswith("Predict:"):
            return float(line.split()[-1])
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        next(lines)  # Else
        return int(feature), float(limit), low, node()

    out = []
    for line in lines:
        out.append((float(re.match(r"Tree \d+ \(weight (\S+)\):", line)[1]), node()))
    return out


def fit(df: DataFrame, text: str = "text", sample: int = 20_000, precision: float = 0.95) -> Judge:
    """Fit trees on about ``sample`` documents at most, chosen by a hash of their text.

    All other documents set the thresholds: for each kind the least probability
    from which on ``precision`` of the proposals that meet a checked span or fail
    a check are of the first sort. Without examples of both outcomes nothing is
    ever added.
    """
    share = min(2 / 3, sample / max(1, df.count()))  # a third at least is left for the thresholds
    fitted = F.pmod(F.xxhash64(text), F.lit(1 << 20)) < int(share * (1 << 20))

    def labelled(docs: DataFrame) -> DataFrame:
        found = add_proposals(add_checked(docs.select(text), text, "checked"), text, "checked", "proposals")
        return found.select(F.explode("proposals").alias("p")).where("p.met OR p.fails").withColumn("label", F.col("p.met").cast("double"))

    rows = keep(labelled(df.where(fitted)).select("p.*", "label")).coalesce(2)  # a small table by now
    if rows.select("label").distinct().count() < 2:
        return Judge([], {})
    shaped = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    trees = read_trees(GBTClassifier(maxIter=10, maxDepth=3, seed=7).fit(shaped).toDebugString)
    judged = labelled(df.where(~fitted)).select("p.kind", "label", F.floor(Judge(trees, {}).probability(F.col("p")) * 50).alias("step"))
    right: dict[str, list[tuple[int, float, int]]] = {}
    for kind, step, met, n in judged.groupBy("kind", "step").agg(F.sum("label"), F.count("*")).collect():
        right.setdefault(kind, []).append((step, met, n))
    thresholds = {}
    for kind, steps in right.items():
        met = n = 0
        for step, some, all_ in sorted(steps, reverse=True):
            met, n = met + some, n + all_
            if n >= 10 and met >= precision * n:
                thresholds[kind] = step / 50
    return Judge(trees, thresholds)


def find(df: DataFrame, judge: Judge, text: str = "text") -> DataFrame:
    """Add ``checked`` and ``spans`` (checked and added): arrays of ``kind, start, end``.

    Places are code points, ends exclusive. Of added spans that overlap, the
    one that starts first stays, the longest on ties. Null and empty texts have
    no spans. Columns of these names are replaced.
    """
    df = add_checked(df, text, "checked")
    place = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind)
    if judge.thresholds:
        df = add_proposals(df, text, "checked", "__proposals")
        new = F.filter(F.col("__proposals"), lambda p: ~p["met"] & ~p["fails"] & judge.selects(p))
        df = df.withColumn("__new", F.array_sort(F.transform(new, lambda p: F.struct(p["start"].alias("start"), (-p["end"]).alias("back"), p["kind"].alias("kind")))))
        empty = F.array().cast("array<struct<kind:string,start:int,end:int>>")
        apart = F.aggregate("__new", empty, lambda found, p: F.when(
            (F.size(found) > 0) & (F.coalesce(F.try_element_at(found, F.lit(-1))["end"], F.lit(0)) > p["start"]), found).otherwise(
            F.concat(found, F.array(F.struct(p["kind"].alias("kind"), p["start"].alias("start"), (-p["back"]).alias("end"))))))
        added = F.coalesce(apart, empty)
        every = F.concat("checked", added)
    else:
        every = F.col("checked")
    ordered = F.array_sort(F.transform(every, lambda s: F.struct(place(s["kind"]).alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return df.withColumn("spans", F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))).drop("__proposals", "__new")
