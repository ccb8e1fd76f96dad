"""Personal data in texts, found by patterns and by a classifier trained on votes.

Base spans are e-mail addresses, IP addresses, card and phone numbers that pass
their checks. Further candidates (numbers that fail a check, long keys) are
voted on by simple labelers: their form, a gazetteer of cue words before them,
an assignment or quote around them, and the variety of their characters.
Expectation-maximisation estimates how far each labeler can be trusted, and the
resulting soft labels train the final span classifier.

Everything row-sized is Spark SQL; only tables bounded by the number of vote
patterns and feature values reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewise.session import materialize, new_output_dir, read_table

LOCAL = "A-Za-z0-9._%+-"
# Possessive forms of the plain patterns, starting only where a run starts or
# the last match ended: the same matches without quadratic retries.
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{24,}+",
}
KINDS = list(PATTERNS)
BASE_KINDS = KINDS[:4]
# Words that announce personal or secret data, and words that announce harmless numbers.
CUES = "account address api auth bearer call card contact email fax host iban ip key login mail mobile passwd password phone secret server tel token user visa"
HARMLESS = "chapter checksum commit doi figure hash isbn md5 page section sha sha1 sha256 table version"
LABELERS = ("form", "gazetteer", "context", "variety")
ROUNDS = 25
ACCEPT = 0.9
PREVIOUS_WORDS = 256
# Elements of an array that are folded at once.
BLOCK = 256


def _hits(text: Column, kind: str, length: Callable[[Column], Column] = F.length) -> Column:
    """The kind's matches with the ``length`` of text before each and its surroundings."""
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    pieces = F.split(text, PATTERNS[kind], -1)
    hit = lambda value, i: F.struct(
        F.lit(kind).alias("kind"),
        i.alias("place"),
        length(F.get(pieces, i)).alias("gap"),
        F.length(value).alias("size"),
        value.alias("value"),
        F.right(F.get(pieces, i), F.lit(32)).alias("before"),
    )
    return F.when(F.size(found) > 0, F.transform(found, hit))


def _luhn(digits: Column) -> Column:
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(each, F.lit(0), lambda a, d: a + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def is_base(hit: Column) -> Column:
    """Whether a match passes the check of its kind."""
    digits = F.regexp_replace(hit["value"], "[^0-9]", "")
    n = F.length(digits)
    fits = F.forall(F.split(hit["value"], r"\."), lambda p: F.coalesce(p.try_cast("int"), F.lit(999)) <= 255)
    return (
        F.when(hit["kind"] == "email", True)
        .when(hit["kind"] == "ip", fits)
        .when(hit["kind"] == "card", F.when(n.between(14, 19), _luhn(digits)).otherwise(False))
        .when(hit["kind"] == "phone", n.between(10, 15))
        .otherwise(False)
    )


def _previous_word(hit: Column) -> Column:
    return F.regexp_extract(F.lower(hit["before"]), r"([a-z0-9]+)[^a-z0-9]*$", 1)


def votes(hit: Column) -> Column:
    """Each labeler's vote on a match, in the order of LABELERS: 1 personal, -1 not, 0 none."""
    letters = F.length(F.regexp_replace(hit["value"], "[^A-Za-z]", ""))
    digits = F.length(F.regexp_replace(hit["value"], "[^0-9]", ""))
    mixed = F.when((letters >= 4) & (digits >= 4), 1).otherwise(-1)
    cue = _previous_word(hit)
    variety = F.size(F.array_distinct(F.split(F.lower(hit["value"]), "")))
    return F.array(
        F.when(hit["kind"] == "secret", mixed).when(is_base(hit), 1).otherwise(-1),
        F.when(cue.isin(CUES.split()), 1).when(cue.isin(HARMLESS.split()), -1).otherwise(0),
        F.when(hit["before"].rlike(r"[=:]\s*[\"']?$"), 1).otherwise(0),
        F.when(variety >= 8, 1).when(variety <= 4, -1).otherwise(0),
    )


def features(hit: Column) -> Column:
    """The classifier's features of a match, each one of a bounded set of values."""
    digits = F.length(F.regexp_replace(hit["value"], "[^0-9]", ""))
    return F.array(
        F.concat(F.lit("kind "), hit["kind"], F.when(is_base(hit), " checked").otherwise("")),
        F.concat(F.lit("size "), F.least(F.floor(hit["size"] / 4), F.lit(16)).cast("string")),
        F.concat(F.lit("digits "), F.floor(8 * digits / hit["size"]).cast("string")),
        F.concat(F.lit("sign "), F.regexp_extract(hit["before"], r"([=:\"'(/#]?)\s*$", 1)),
        F.concat(F.lit("word "), F.pmod(F.xxhash64(_previous_word(hit)), F.lit(PREVIOUS_WORDS)).cast("string")),
    )


def label_patterns(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Probability that a match with each pattern of votes is personal data.

    Starts from the sign of the summed votes and alternates between estimating
    how often each labeler casts each vote on either class and re-labelling.
    """
    label = {p: 1 / (1 + math.exp(-sum(p))) for p in counts}
    total = sum(counts.values())
    for _ in range(ROUNDS):
        cast: dict = defaultdict(lambda: 0.5)
        size = [1.0, 1.0]
        for pattern, n in counts.items():
            for side, weight in enumerate((n * (1 - label[pattern]), n * label[pattern])):
                size[side] += weight
                for labeler, vote in enumerate(pattern):
                    cast[labeler, vote, side] += weight
        for pattern in counts:
            odds = math.log(size[1] / size[0])
            for labeler, vote in enumerate(pattern):
                odds += math.log(cast[labeler, vote, 1] / (size[1] + 0.5)) - math.log(cast[labeler, vote, 0] / (size[0] + 0.5))
            label[pattern] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return label if total else {}


def _literal_map(values: dict[str, float]) -> Column:
    return F.create_map(*(F.lit(x) for pair in ({"": 0.0} | values).items() for x in pair))


def train(hits: DataFrame) -> dict[str, float]:
    """Log-odds weight of each feature value, from ``hits`` (hit) labelled by vote."""
    hit = F.col("hit")
    patterns = hits.groupBy(votes(hit).alias("votes"), features(hit).alias("features")).count()
    # At most 3 ** len(LABELERS) patterns.
    counts = {tuple(r["votes"]): r["n"] for r in patterns.groupBy("votes").agg(F.sum("count").alias("n")).collect()}
    labels = label_patterns(counts)
    label = _literal_map({",".join(map(str, p)): v for p, v in labels.items()})
    personal = F.element_at(label, F.array_join(F.col("votes").cast("array<string>"), ","))
    # At most one row per feature value: a few hundred.
    sums = patterns.select(F.explode("features").alias("feature"), personal.alias("p"), "count").groupBy("feature").agg(
        F.sum(F.col("count") * F.col("p")).alias("yes"), F.sum(F.col("count") * (1 - F.col("p"))).alias("no")
    )
    rows = sums.collect()
    yes, no = (sum(labels[p] * n for p, n in counts.items()), sum((1 - labels[p]) * n for p, n in counts.items()))
    prior = math.log((yes + 1) / (no + 1))
    weights = {r["feature"]: math.log((r["yes"] + 0.5) / (yes + 1)) - math.log((r["no"] + 0.5) / (no + 1)) for r in rows}
    return weights | {"prior": prior}


def accepted(hit: Column, weights: Column) -> Column:
    """Whether a match counts as personal data: it passes its check or the classifier says so."""
    odds = F.aggregate(features(hit), F.element_at(weights, F.lit("prior")), lambda a, f: a + F.coalesce(F.try_element_at(weights, f), F.lit(0.0)))
    return is_base(hit) | (odds >= math.log(ACCEPT / (1 - ACCEPT)))


def _with_hits(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = F.flatten(F.array_compact(F.array(*(_hits(text, kind) for kind in KINDS))))
    return materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), found.alias("hits")),
        new_output_dir(docs.sparkSession, "personal-data"),
    )


def personal_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the array ``spans`` of its personal data.

    A span has start and end (code points, end exclusive), kind, rank (the
    kind's place in KINDS) and base, true when it passes its kind's check;
    spans are ordered by start, then kind. Spans that only the classifier adds
    never overlap a base span. NULL and empty texts have none. Repeated rows
    are searched each; other columns are ignored.
    """
    found = _with_hits(docs)
    hits = found.select("row", F.explode("hits").alias("hit"))
    weights = _literal_map(train(hits))
    reached = F.sum(F.col("hit.gap") + F.col("hit.size")).over(Window.partitionBy("row", "hit.kind").orderBy("hit.place"))
    placed = hits.withColumn("end", reached).where(accepted(F.col("hit"), weights))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("hit.kind")).cast("int")
    span = F.struct(
        (F.col("end") - F.col("hit.size")).alias("start"), rank.alias("rank"), F.col("end"), F.col("hit.kind").alias("kind"), is_base(F.col("hit")).alias("base")
    )
    # The spans of one document, bounded by its length.
    spans = placed.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    base = F.filter("spans", lambda s: s["base"])
    clear = lambda s: s["base"] | ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    spans = spans.withColumn("spans", F.filter("spans", clear))
    return found.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _before_each(values: Column, fold: Callable[[Column, Column], Column]) -> Column:
    """For each element the fold, from 0, of all elements before it.

    Whole blocks are folded once, so that long arrays take no quadratic time.
    """
    folded = lambda part: F.aggregate(part, F.lit(0), fold)
    part = lambda v, block, size: F.slice(v, block * BLOCK + 1, size)
    blocks = lambda v: F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / BLOCK).cast("int")), lambda b: folded(part(v, b, F.lit(BLOCK))))

    def before(v: Column, whole: Column, i: Column) -> Column:
        block = F.floor(i / BLOCK).cast("int")
        return folded(F.concat(F.slice(whole, F.lit(1), block), part(v, block, i % BLOCK)))

    return _with(values, lambda v: _with(blocks(v), lambda whole: F.transform(v, lambda _, i: before(v, whole, i))))


def _accepted_bytes(text: Column, kind: str, weights: Column) -> Column:
    """Start, negative size, end (in bytes) and kind of the kind's matches that count as personal data."""

    def spans(hits: Column) -> Column:
        starts = _before_each(F.transform(hits, lambda h: h["gap"] + h["size"]), lambda a, b: a + b)
        span = lambda start, h: F.struct(
            start.alias("start"), (-h["size"]).alias("shorter"), (start + h["size"]).alias("end"), h["kind"].alias("kind")
        )
        placed = lambda at: F.transform(hits, lambda h, i: F.when(accepted(h, weights), span(F.get(at, i) + h["gap"], h)))
        return F.array_compact(_with(starts, placed))

    return _with(_hits(text, kind, F.octet_length), lambda hits: F.when(hits.isNotNull(), spans(hits)))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind, as in ``<email>``.

    Each kind is searched on its own, so that no match hides one of another
    kind. Overlapping matches are masked as one, named after the first and longest.
    All other columns and NULL texts stay as they are.
    """
    weights = _literal_map(train(_with_hits(docs).select(F.explode("hits").alias("hit"))))
    text = F.col("text")

    def masked(spans: Column, data: Column) -> Column:
        ends = F.transform(spans, lambda s: s["end"])
        shown = lambda s, done: F.when(
            s["start"] >= done, F.concat(F.substring(data, done + 1, s["start"] - done).cast("string"), F.lit("<"), s["kind"], F.lit(">"))
        ).otherwise("")
        pieces = _with(_before_each(ends, lambda a, b: F.greatest(a, b)), lambda done: F.transform(spans, lambda s, i: shown(s, F.get(done, i))))
        rest = F.substring(data, F.array_max(ends) + 1, F.octet_length(data)).cast("string")
        return F.concat(F.array_join(pieces, ""), rest)

    found = F.array_sort(F.flatten(F.array_compact(F.array(*(_accepted_bytes(text, kind, weights) for kind in KINDS)))))
    result = _with(found, lambda spans: F.when(F.size(spans) > 0, _with(text.cast("binary"), lambda data: masked(spans, data))))
    return docs.withColumn("text", F.coalesce(result, text))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, positions and a checksum of the personal data in all documents."""
    found = personal_spans(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(F.encode(listed(base), "UTF-8"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
