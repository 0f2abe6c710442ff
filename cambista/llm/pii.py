"""Personal data in texts: fixed formats, and further spans chosen by boosted trees.

Wide patterns propose spans that may overlap: everything shaped like an address with an
at sign, and every longer group of digits. Those that coincide with a valid fixed format
teach the trees how personal data looks by its format and its surroundings, and so do
those of formats that words such as "phone" or "mail" often announce, as with national
phone numbers. A share of the texts is held out to find the score that reaches the wanted
precision. Proposals above it that overlap no fixed format are added.

Patterns mark their matches inside the text, and splitting at the marks gives lengths
from which positions follow. All of it runs as SQL expressions and joins of short rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambista.llm.boosting import boost, calibrated
from cambista.llm.storage import staged

KINDS = ("email", "ip", "card", "phone", "address", "number")
#: Possessive repetition keeps long runs from piling up on the matcher's stack. A local part
#: or number starts where its run of characters starts or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "address": r"(?:\G|(?<![^\s@<>,;:()\[\]]))[^\s@<>,;:()\[\]]++(?:@|\x20?[\[(]at[\])]\x20?)[^\s@<>,;:()\[\]]++",
    "number": r"[+(]?[0-9](?:[\x20().+/-]{0,2}[0-9]){6,}+",
}
PRECISION = 0.95
ANNOUNCED = 0.2  # share of a format's proposals after an announcing word that makes all of them personal data
MARK, INSTEAD = "\u0001", "\u0002"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
KEYS = ["doc_id", "text_hash"]
FEATURES = ["digits", "at", "dots", "gaps", "plus", "letters", "ends", "named", "joined"]


def _pieces(text: Column, kind: str) -> Column:
    """The text cut at the matches of a kind: every second piece is a match."""
    marked = F.regexp_replace(F.translate(text, MARK, INSTEAD), PATTERNS[kind], f"{MARK}$0{MARK}")
    possible = F.contains(text, F.lit("@")) | F.contains(text, F.lit("at")) if kind == "address" else \
        F.contains(text, F.lit("@")) if kind == "email" else text.rlike("[0-9]")
    return F.when(possible, F.split(marked, MARK))


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    n = F.length(digits)
    return (F.when(kind == "email", True)
            .when(kind == "ip", match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            .when(kind == "card", n.between(13, 19) & F.when(n <= 19, _luhn(digits)))
            .when(kind == "phone", n.between(9, 15)).otherwise(False))


def _features(match: Column, before: Column, after: Column) -> dict[str, Column]:
    """Format and surroundings of a proposal as small whole numbers, by the names in ``FEATURES``."""
    digits = F.length(F.regexp_replace(match, "[^0-9]", ""))
    count = lambda chars: F.length(match) - F.length(F.translate(match, chars, ""))
    yes = lambda condition: condition.cast("int")
    return {"digits": F.least(digits, F.lit(20)), "at": F.least(count("@"), F.lit(2)), "dots": F.least(count("."), F.lit(4)),
            "gaps": F.least(count(" -()/"), F.lit(5)), "plus": yes(match.startswith("+")),
            "letters": yes(match.rlike("[A-Za-z]")), "ends": yes(match.rlike(r"\.[A-Za-z]{2,}$")),
            "named": yes(F.lower(before).rlike(r"(mail|phone|tel|call|fax|card|visa|contact|ssn|account)\W*$")),
            "joined": yes(before.rlike(r"[\w$#.-]$")) + yes(after.rlike(r"^[\w%$]"))}


def proposals(docs: DataFrame) -> DataFrame:
    """All matches: ``doc_id, text_hash, kind, start, end, valid`` and their features."""
    cut = F.array(*(F.struct(F.lit(k).alias("kind"), _pieces(F.col("text"), k).alias("pieces")) for k in PATTERNS))
    found = (docs.select("doc_id", "text_hash", F.explode(cut).alias("cut")).where("size(cut.pieces) > 1")
             .select(*KEYS, "cut.kind", F.posexplode(F.transform("cut.pieces", lambda piece, i: F.struct(
                 F.length(piece).alias("length"), F.when(i % 2 == 1, piece).alias("match"),
                 F.when(i % 2 == 0, F.right(piece, F.lit(12))).alias("before"), F.when(i % 2 == 0, F.left(piece, F.lit(2))).alias("after"))))
                     .alias("at", "piece")).distinct())
    order = Window.partitionBy(*KEYS, "kind").orderBy("at")
    found = found.select(*KEYS, "kind", "piece.match", "piece.length", F.lag("piece.before").over(order).alias("before"),
                         F.lead("piece.after").over(order).alias("after"), F.sum("piece.length").over(order).alias("end")).where("match is not null")
    features = _features(F.col("match"), F.col("before"), F.col("after"))
    return found.select(*KEYS, "kind", (F.col("end") - F.col("length")).alias("start"), "end",
                        _valid(F.col("kind"), F.col("match")).alias("valid"), *(v.alias(k) for k, v in features.items()))


def _personal(cells: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the proposals of each cell that overlap no fixed format count as personal data.

    ``other`` has their number by cell. They do after an announcing word, and everywhere
    if their format is announced often.
    """
    named = cells[:, FEATURES.index("named")] > 0
    formats = np.unique(np.delete(cells, FEATURES.index("named"), axis=1), axis=0, return_inverse=True)[1].reshape(-1)
    return named | (np.bincount(formats, other * named) >= ANNOUNCED * np.maximum(np.bincount(formats, other), 1))[formats]


def _added(found: DataFrame, precision: float) -> DataFrame:
    """Proposals without a fixed format in them that the trees choose."""
    fixed = F.col("kind").isin(*KINDS[:4])
    order = Window.partitionBy(*KEYS).orderBy("start", F.col("valid").desc(), "end", "kind")
    reach = F.max(F.when(F.col("valid"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    following = F.min(F.when(F.col("valid"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    wide = (found.where(F.col("valid") | ~fixed).withColumn("known", F.coalesce(reach > F.col("start"), F.lit(False)) |
                                                            F.coalesce(following < F.col("end"), F.lit(False))).where(~fixed))
    wide = staged(wide, "proposals")
    kept = F.pmod(F.xxhash64("text_hash"), F.lit(4)) == 0
    counts = [F.count_if(known & fold).alias(name) for name, known, fold in (
        ("yes", F.col("known"), ~kept), ("no", ~F.col("known"), ~kept), ("held_yes", F.col("known"), kept), ("held_no", ~F.col("known"), kept))]
    rows = wide.groupBy(*FEATURES).agg(*counts).collect()
    table = np.array([[r[c] for c in (*FEATURES, "yes", "no", "held_yes", "held_no")] for r in rows], float).reshape(-1, len(FEATURES) + 4)
    if not len(table):
        return wide.drop("known")
    cells, (yes, no, held_yes, held_no) = table[:, :len(FEATURES)], table[:, len(FEATURES):].T
    personal = _personal(cells, no + held_no)
    yes, no = yes + no * personal, no * ~personal
    held_yes, held_no = held_yes + held_no * personal, held_no * ~personal
    trees = boost(cells, yes, no)
    least = calibrated(trees, cells, held_yes, held_no, precision)
    score = sum((t.apply(lambda i: F.col(FEATURES[i])) for t in trees), F.lit(0.0))
    return wide.where(~F.col("known") & (score >= F.lit(least) - 1e-9)).drop("known")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"doc_id": F.col("doc_id").cast("long"), "text_hash": F.xxhash64("text")})


def _spans(docs: DataFrame, precision: float) -> DataFrame:
    found = staged(proposals(_keyed(docs.select("doc_id", "text"))), "matches")
    return found.where("valid").select(*KEYS, "kind", "start", "end").union(_added(found, precision).select(*KEYS, "kind", "start", "end"))


def personal_data(docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """Return ``(doc_id, spans)``, one row per input row.

    Input: ``doc_id`` and ``text``; other columns are ignored whatever their names.
    ``spans`` is an array of ``(kind, start, end)`` in code points, end exclusive, in the
    order of ``KINDS`` and then by start. ``email``, ``ip``, ``card`` and ``phone`` are
    valid fixed formats; ``address`` and ``number`` are spans that the trees added.

    Null and empty texts have no spans. Repeated rows stay repeated, with equal spans,
    and so do rows without ``doc_id``. An empty table gives an empty table.
    """
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("rank")
    by_text = (_spans(docs, precision).groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct(rank, "start", "end", "kind"))).alias("found"))
               .select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"),
                       F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans")))
    rows = _keyed(docs.select("doc_id", "text")).select(*KEYS)
    return (rows.join(by_text, rows["doc_id"].eqNullSafe(by_text["id"]) & (rows["text_hash"] == by_text["hash"]), "left")
            .select("doc_id", F.coalesce("spans", F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")).alias("spans")))


def redact(docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """Return ``docs`` with every span replaced by its kind in brackets, as in ``[EMAIL]``.

    Columns stay as they are, except that ``n_chars``, if there is one, counts the new
    text. Overlapping spans are replaced once, by the kind of the first. Texts without
    spans, null and empty ones included, stay unchanged.
    """
    order = Window.partitionBy(*KEYS).orderBy("start", F.col("end").desc(), "kind")
    spans = (_spans(docs, precision).withColumn("reach", F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("new", (F.coalesce("reach", F.lit(0)) <= F.col("start")).cast("int")).withColumn("group", F.sum("new").over(order))
             .groupBy(*KEYS, "group").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", F.struct("start", -F.col("end"), "kind")).alias("kind"))
             .withColumn("gone", F.coalesce(F.lag("end").over(Window.partitionBy(*KEYS).orderBy("start")), F.lit(0)))
             .groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct("start", "end", "gone", "kind"))).alias("_cuts"))
             .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "_cuts"))
    text = F.col("text")
    piece = lambda cut: F.concat(F.substring(text, cut["gone"].cast("int") + 1, (cut["start"] - cut["gone"]).cast("int")),
                                 F.lit("["), F.upper(cut["kind"]), F.lit("]"))
    rest = F.substring(text, F.element_at("_cuts", -1)["end"].cast("int") + 1, F.length(text))
    new = F.when(F.col("_cuts").isNull(), text).otherwise(F.concat(F.array_join(F.transform("_cuts", piece), ""), rest))
    joined = docs.join(spans, docs["doc_id"].cast("long").eqNullSafe(spans["_id"]) & (F.xxhash64(docs["text"]) == spans["_hash"]), "left")
    out = joined.withColumn("text", new).select(*docs.columns)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
