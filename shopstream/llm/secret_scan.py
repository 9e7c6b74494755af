"""Scan of texts for credentials: known shapes, and strings too random to be words.

Known shapes are assignments to secret-like names, cloud access keys and long hexadecimal
runs.  Beyond those, a window slides over every long string that holds a digit; the
Shannon entropy of its characters is kept up to date from the counts of the character
that enters and the one that leaves.  A string is reported if a window is as random as
random keys of its character class are, unless an allow-list pattern explains it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS, ACCESS_CHARS = r"AKIA[A-Z0-9]+", 20
HEX, HEX_CHARS = r"[0-9a-f]+", 24
ASSIGN_CHARS = 6

WINDOW = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{{{WINDOW},}}+"
# Character classes by pattern, narrowest first, and the bits a character at which a window counts as random.
CLASSES = ((r"[0-9]+", 99.0), (r"[0-9A-Fa-f]+", 3.2), (r"[A-Za-z0-9+/=_-]+", 3.9))
# UUIDs, dotted or dashed numbers and dates, and stated examples.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^[0-9_=/+-]+$",
    r"(?i)example|placeholder|x{6,}",
)
# Names and numbers joined by single dashes, underscores and the like have none of these places.
JOINT, NOT_JOINED = r"[-_/=+]", r"[A-Za-z][0-9]|[0-9][A-Za-z]|[-_/=+]{2}|^[-_/=+]|[-_/=+]$"


def _spans(text: Column, pattern: str, kind: int, found: Column, passes: Column) -> Column:
    """Start, kind and end of the matches of ``pattern`` that pass, in code points."""
    empty = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
    between = F.split(text, pattern, -1)
    steps = F.arrays_zip(F.transform(between, F.length).alias("gap"), F.transform(found, F.length).alias("size"), passes.alias("ok"))
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), (begin + step["size"]).alias("end"))
        return F.struct((begin + F.coalesce(step["size"], F.lit(0))).alias("at"),
                        F.when(step["ok"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.when(F.exists(passes, lambda ok: ok), F.aggregate(steps, start, add, lambda state: state["spans"])).otherwise(empty)


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """Greatest Shannon entropy, in bits a character, of any ``window`` characters in a row.

    Entropy is log2(window) minus the mean of c * log2(c) over the window's counts c, and
    only two counts change when the window moves on by a character.
    """
    weigh = lambda c: F.when(c > 1, c * F.log2(c)).otherwise(0.0)
    count = lambda part, char: (F.length(part) - F.length(F.replace(part, char, F.lit("")))).cast("double")

    def move(state: Column, enters: Column) -> Column:
        # ``held`` is the window so far, so a step takes the same time however long the string is.
        full = F.length(state["held"]) == window
        leaves, kept = F.left(state["held"], F.lit(1)), F.when(full, F.substring(state["held"], 2, window)).otherwise(state["held"])
        more, less = count(kept, enters), F.when(full, count(kept, leaves)).otherwise(-1.0)
        total = state["sum"] + weigh(more + 1) - weigh(more) - F.when(less >= 0, weigh(less + 1) - weigh(less)).otherwise(0.0)
        whole = F.length(kept) == window - 1
        return F.struct(total.alias("sum"), F.when(whole, F.least(state["least"], total)).otherwise(state["least"]).alias("least"),
                        F.concat(kept, enters).alias("held"))

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least"), F.lit("").alias("held"))
    letters = F.array_remove(F.split(string, ""), "")
    return F.aggregate(letters, start, move, lambda s: F.log2(F.lit(float(window))) - s["least"] / window)


def _random(string: Column) -> Column:
    limit = F.coalesce(*(F.when(string.rlike(f"^{chars}$"), bits) for chars, bits in CLASSES))
    plain = string.rlike(r"^[^0-9]*$") | (string.rlike(JOINT) & ~string.rlike(NOT_JOINED))
    for pattern in ALLOWED:
        plain = plain | string.rlike(pattern)
    return F.when(plain, False).otherwise(window_entropy(string) >= limit)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets in each text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns per row
    ``doc_id``, ``base`` (spans of the known shapes) and ``spans`` (those and the random
    strings outside them), each an array of ``start``, ``kind`` (a place in ``KINDS``) and
    ``end`` (exclusive) in code points, by start and then kind.  Matches of one kind do not
    overlap.  A null or empty text has none; repeated rows are scanned each by itself.
    """
    text = F.coalesce("text", F.lit(""))
    matches = docs.select(
        "doc_id", text.alias("text"),
        F.when(text.rlike(ASSIGN), F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(0))).otherwise(F.array()).alias("assign"),
        F.regexp_extract_all(text, F.lit(rf"{ACCESS[:-1]}{{{ACCESS_CHARS - 4},}}"), F.lit(0)).alias("access"),
        F.regexp_extract_all(text, F.lit(rf"{HEX[:-1]}{{{HEX_CHARS},}}"), F.lit(0)).alias("hex"),
        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("long"),
    )
    value = F.when(F.size("assign") > 0, F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2))).otherwise(F.array())
    every = lambda found: F.transform(found, lambda _: F.lit(True))
    spans = matches.select(
        "doc_id",
        _spans(F.col("text"), ASSIGN, 0, F.col("assign"), F.transform(value, lambda x: F.length(x) >= ASSIGN_CHARS)).alias("assign"),
        _spans(F.col("text"), rf"{ACCESS[:-1]}{{{ACCESS_CHARS - 4},}}", 1, F.col("access"), every(F.col("access"))).alias("access"),
        _spans(F.col("text"), rf"{HEX[:-1]}{{{HEX_CHARS},}}", 2, F.col("hex"), every(F.col("hex"))).alias("hex"),
        F.col("text"), F.col("long"), F.transform("long", _random).alias("random"),
    ).withColumn("base", F.array_sort(F.concat("assign", "access", "hex"))).withColumn(
        "random", _spans(F.col("text"), CANDIDATE, 3, F.col("long"), F.col("random")))
    outside = F.filter("random", lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    return spans.select("doc_id", "base", F.array_sort(F.concat("base", outside)).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    name = lambda kind: F.element_at(F.array(*map(F.lit, KINDS)), kind + 1)
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", name(x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")
