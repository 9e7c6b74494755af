"""Quality rules on text statistics, the last of them a robust multivariate outlier test.

Documents that pass the plain limits are compared with others of their language and
source.  The minimum covariance determinant gives a centre and a covariance that bad
documents cannot pull away: starting from the documents nearest the medians, the three
quarters nearest the last estimate give the next one, which never raises the
determinant.  Documents too far from the centre by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored
from shopstream.session import DEFAULT_BROADCAST_ROWS, bounded_broadcast

LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
GROUP_ROWS = 200
CORE_SHARE = 0.75
STEPS = 3
#: Covariance of the nearest 75 % of a normal distribution of four dimensions is too small by this factor.
CONSISTENCY = 1.485
#: Squared distance that one normal vector of four dimensions in a million exceeds.
FARTHEST = 33.4
#: Spread that each transformed statistic is taken to have at least.  Repeated words reach 3.93 at most
#: under the plain limit, so their floor has to stay below 0.68 for them to reject a document alone.
FLOORS = (0.05, 0.5, 0.5, 0.6)
FEATURES = ("x0", "x1", "x2", "x3")
SPACE = r"[\x20\x09-\x0D]+"


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts that the rules use, in one pass over whole texts.

    Repeated words are found by sorting the hashes of all three-word windows with their
    places in the low bits: equal neighbours are windows that occur twice.
    """
    words = F.filter(F.split(F.coalesce("text", F.lit("")), SPACE), lambda x: x != "")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"), words.alias("words"), lines.alias("lines"))
    n = F.size("words")
    places = F.call_function("shiftleft", F.lit(1).cast("long"), F.ceil(F.log2(n + 1)).cast("int")) - 1
    sized = split.withColumn("places", places)
    window = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).bitwiseAND(F.bitwise_not("places")).bitwiseOR(i.cast("long"))
    windows = F.when(n >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), window)))
    hashed = sized.withColumn("windows", windows)
    same = lambda x, y: F.coalesce(x.bitwiseXOR(y).bitwiseAND(F.bitwise_not("places")) == 0, F.lit(False))
    twice = F.filter("windows", lambda x, i: same(x, F.get("windows", i + 1)) | same(x, F.when(i > 0, F.get("windows", F.greatest(i - 1, F.lit(0))))))
    starts = hashed.withColumn("starts", F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(F.col("places")))))
    covered = F.aggregate(F.transform("starts", lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("starts", i + 1) - x, F.lit(3).cast("long")))),
                          F.lit(0).cast("long"), lambda a, x: a + x)
    return starts.select(
        "doc_id", "lang", "source", n.cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"))


def _vectors(rows: DataFrame) -> DataFrame:
    """The transformed statistics of each row: word length, repeated lines, and shares of symbols and repeated words, on a log scale."""
    share = lambda part: F.log1p(100 * F.col(part) / F.col("n_words"))
    return rows.select("*", F.log(F.col("word_chars") / F.col("n_words")).alias("x0"), share("n_symbols").alias("x1"),
                       F.log1p("n_dup_lines").alias("x2"), share("n_repeat_words").alias("x3"))


def _distance(centre: str = "m") -> Column:
    """Squared Mahalanobis distance, by forward substitution with the Cholesky factor in columns ``lij``."""
    solved: list[Column] = []
    for i, x in enumerate(FEATURES):
        rest = reduce(lambda a, j: a - F.col(f"l{i}{j}") * solved[j], range(i), F.col(x) - F.col(f"{centre}{i}"))
        solved.append(rest / F.col(f"l{i}{i}"))
    return reduce(lambda a, y: a + y * y, solved, F.lit(0.0))


def _estimates(core: DataFrame) -> DataFrame:
    """Each group's centre and the Cholesky factor of its covariance, from sums over its core rows."""
    d = range(len(FEATURES))
    sums = core.groupBy("scope").agg(F.count("*").alias("n"), *(F.avg(FEATURES[i]).alias(f"m{i}") for i in d),
                                     *(F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}{j}") for i in d for j in range(i + 1)))
    for i in d:
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") * CONSISTENCY + (F.lit(FLOORS[i] ** 2) if i == j else F.lit(0.0))
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            sums = sums.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return stored(sums.select("scope", *(f"m{i}" for i in d), *(f"l{i}{j}" for i in d for j in range(i + 1))))


def _nearest(rows: DataFrame, distance: Column, small: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ``CORE_SHARE`` of each group's rows with the least distance; ``small`` readies a table of one row per group for joins."""
    measured = rows.select("scope", *FEATURES, distance.alias("distance"))
    limits = measured.groupBy("scope").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
    return measured.join(small(limits), "scope").where("distance <= limit")


def reject_outliers(docs: DataFrame) -> DataFrame:
    """Statistics of each document and whether it is kept.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored.
    Returns per row ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too few words, or over half of them in repeated
    windows), ``distance`` (squared; null if base_failed) and ``kept``.  Groups of fewer
    than ``GROUP_ROWS`` documents are judged by all documents of their language, and small
    languages by the whole table.  Null languages and sources are groups of their own, and a null text has
    no words.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    rows = stored(text_statistics(docs).withColumn("base_failed", failed))
    good = _vectors(rows.where(~F.col("base_failed")))
    pairs = rows.where(~F.col("base_failed")).groupBy("lang", "source").agg(F.count("*").alias("n"))
    langs = pairs.groupBy("lang").agg(F.sum("n").alias("of_lang"))
    text = lambda *names: F.to_json(F.struct(*names), {"ignoreNullFields": "false"})
    own, of_lang = text("p.lang", "p.source"), text("p.lang")
    scopes = stored(pairs.alias("p").join(langs.alias("l"), F.expr("p.lang <=> l.lang")).select(
        F.col("p.lang").alias("in_lang"), F.col("p.source").alias("in_source"), own.alias("own"), of_lang.alias("of_lang"),
        F.when(F.col("n") >= GROUP_ROWS, own).when(F.col("of_lang") >= GROUP_ROWS, of_lang).otherwise("").alias("scope")))
    # A document counts in every scope that holds it and judges any document, not only in the one that judges it.
    judging = scopes.select("scope").distinct()
    holding = scopes.select("in_lang", "in_source", F.explode(F.array("own", "of_lang", F.lit(""))).alias("held")).join(
        judging, F.col("held") == F.col("scope"), "left_semi").groupBy("in_lang", "in_source").agg(F.collect_list("held").alias("holding"))
    found = scopes.alias("s").join(holding.alias("h"), F.expr("s.in_lang <=> h.in_lang and s.in_source <=> h.in_source")).select("s.in_lang", "s.in_source", "s.scope", "h.holding")
    good = good.join(bounded_broadcast(stored(found)), F.col("lang").eqNullSafe(F.col("in_lang")) & F.col("source").eqNullSafe(F.col("in_source"))).drop("in_lang", "in_source")
    members = stored(good.select(F.explode("holding").alias("scope"), *FEATURES))

    medians = stored(members.groupBy("scope").agg(*(F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(FEATURES))))
    small = F.broadcast if medians.count() <= DEFAULT_BROADCAST_ROWS else lambda x: x
    scaled = reduce(lambda a, i: a + F.pow((F.col(FEATURES[i]) - F.col(f"m{i}")) / FLOORS[i], 2), range(len(FEATURES)), F.lit(0.0))
    estimates = _estimates(_nearest(members.join(small(medians), "scope"), scaled, small))
    for _ in range(STEPS):
        estimates = _estimates(_nearest(members.join(small(estimates), "scope"), _distance(), small))

    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = good.join(small(estimates), "scope").select(*columns, _distance().alias("distance"))
    return judged.withColumn("kept", F.col("distance") <= FARTHEST).union(
        rows.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))
