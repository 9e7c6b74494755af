"""Removal of repeated lines, exact or within a few edits, by a segment-partition join.

A line within ``EDITS`` edits of another leaves one of the other's ``EDITS + 1`` equal
segments untouched.  So each line is indexed by its segments, and probes the segments
of lines of its own length and of slightly shorter ones with those of its substrings
that can still align.  Only lines that meet under some key are compared, by an edit
distance that keeps a diagonal band of the table in the bits of one integer.

A line goes if an equal or near line came earlier.  That asks whether there is one, so
no list of pairs is made, and only the text of lines that met another is looked up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.storage import stored
from shopstream.session import bounded_broadcast

EDITS = 2
SHORTEST = 20


def _then(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def differing_parts(a: Column, b: Column, margin: int = EDITS + 1) -> Column:
    """``a`` and ``b`` as arrays of characters, without their common start and end but for ``margin`` characters.

    The edit distance stays the same.  Lengths in common are found by halving.
    """
    least = F.least(F.length(a), F.length(b))
    halves = F.transform(F.sequence(F.floor(F.log2(least)).cast("int"), F.lit(0), F.lit(-1)), lambda k: F.call_function("shiftleft", F.lit(1), k))

    def common(most: Column, part: Callable[[Column, Column], Column]) -> Column:
        longer = lambda n, more: F.when((n + more <= most) & (part(a, n + more) == part(b, n + more)), n + more).otherwise(n)
        return F.aggregate(halves, F.lit(0), longer)

    def cut(start: Column, end: Column) -> Column:
        begin, rest = F.greatest(start - margin, F.lit(0)), F.greatest(end - margin, F.lit(0))
        chars = lambda x: F.filter(F.split(F.substring(x, begin + 1, F.length(x) - begin - rest), ""), lambda c: c != "")
        return F.struct(chars(a).alias("a"), chars(b).alias("b"))

    return _then(common(least, lambda x, n: F.substring(x, F.lit(1), n)), lambda start: _then(common(least - start, lambda x, n: F.right(x, n)), lambda end: cut(start, end)))


def neighbour_parity(line: Column) -> Column:
    """For each of 256 groups of neighbouring characters, whether an odd number of them is in ``line``: four longs of bits.

    One edit replaces two neighbourhoods by two others at most, so it flips up to four bits.
    """
    chars = F.split(line, "")
    groups = F.zip_with(chars, F.slice(chars, 2, F.size(chars)), lambda x, y: F.pmod(F.xxhash64(x, y), F.lit(256)).cast("int"))
    flip = lambda group: F.call_function("shiftleft", F.lit(1).cast("long"), group % 64)
    part = lambda found, k: F.aggregate(found, F.lit(0).cast("long"), lambda bits, g: F.when(F.floor(g / 64) == k, bits.bitwiseXOR(flip(g))).otherwise(bits))
    return _then(groups, lambda found: F.array(*(part(found, k) for k in range(4))))


def flipped(a: Column, b: Column) -> Column:
    """In how many bits two results of :func:`neighbour_parity` differ."""
    return sum((F.bit_count(F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))) for k in range(4)), F.lit(0))


def within_edits(a: Column, b: Column, most: int = EDITS) -> Column:
    """Whether two arrays of characters are at most ``most`` edits apart (0 to 25; both longer than it).

    One pass over ``b``.  A bit of the state stands for a place of ``a`` near the diagonal:
    ``up`` marks where the edit table rises by one from the place before, ``down`` where it
    falls.  ``edits`` follows the band's lower edge, and then the table's last row.  Once it
    is so high that the end can't come back to ``most``, the state stays as it is.
    """
    width = 2 * most + 2
    number = lambda x: F.lit(x).cast("long")
    full, top = number((1 << width) - 1), number(1 << (width - 1))
    m, n = F.size(a), F.size(b)

    def column(state: Column, i: Column) -> Column:
        up, down = state["up"], state["down"]
        lowest = i + most + 1 - width
        equal = number(0)
        for k in range(width):
            equal = equal + F.when(F.get(a, F.when(lowest + k >= 0, lowest + k)) == F.get(b, i), number(1 << k)).otherwise(number(0))
        return F.struct(up.alias("up"), down.alias("down"), state["edits"].alias("edits"), equal.alias("equal"), i.alias("i"))

    def flat(s: Column) -> Column:  # the places whose diagonal neighbour has the same distance
        return (s["equal"].bitwiseAND(s["up"]) + s["up"]).bitwiseXOR(s["up"]).bitwiseOR(s["equal"]).bitwiseOR(s["down"]).bitwiseAND(full)

    def with_flat(s: Column) -> Column:
        return F.struct(s["up"].alias("up"), s["down"].alias("down"), s["edits"].alias("edits"), s["i"].alias("i"), flat(s).alias("flat"))

    def with_rows(s: Column) -> Column:
        more = s["down"].bitwiseOR(s["flat"].bitwiseOR(s["up"]).bitwiseXOR(full))
        return F.struct(s["edits"].alias("edits"), s["i"].alias("i"), s["flat"].alias("flat"), more.alias("more"), s["flat"].bitwiseAND(s["up"]).alias("less"))

    def ended(s: Column) -> Column:
        on_edge = s["i"] < m - most
        at = F.call_function("shiftright", number(1 << (width - 2)), F.greatest(s["i"] - (m - most), F.lit(0)))
        one = lambda bits, mask: F.when(bits.bitwiseAND(mask) != 0, 1).otherwise(0)
        edits = s["edits"] + F.when(on_edge, 1 - one(s["flat"], top)).otherwise(one(s["more"], at) - one(s["less"], at))
        moved = F.shiftright(s["flat"], 1)
        return F.struct(s["less"].bitwiseOR(moved.bitwiseOR(s["more"]).bitwiseXOR(full)).alias("up"), moved.bitwiseAND(s["more"]).alias("down"), edits.alias("edits"))

    step = lambda state, i: F.when(state["edits"] > 4 * most, state).otherwise(_then(_then(_then(column(state, i), with_flat), with_rows), ended))
    start = F.struct(number(((1 << (most + 1)) - 1) << (width - most - 1)).alias("up"), number(0).alias("down"), F.lit(most).alias("edits"))
    edits = F.aggregate(F.sequence(F.lit(0), n - 1), start, step, lambda s: s["edits"])
    return F.when(F.abs(m - n) > most, False).otherwise(edits <= most)


def segment_keys(line: Column, edits: int = EDITS) -> Column:
    """Keys of which two lines within ``edits`` edits share one: segments, and substrings that align with one."""
    size = F.length(line)
    keys = []
    for shorter in range(edits + 1):
        length = size - shorter
        for i in range(edits + 1):
            begin, end = (F.floor(length * j / (edits + 1)).cast("int") for j in (i, i + 1))
            # Edits before the segment move it by i at most, those after it by edits - i.
            for move in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                keys.append(F.xxhash64(length, F.lit(i), F.substring(line, begin + move + 1, end - begin)))
    return F.array(*keys)


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that aren't blank: ``doc_id``, ``doc`` (a hash of the row), ``place`` and ``line``."""
    split = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return split.where(F.trim("line") != "")


#: Two hashes of a line, which together tell all lines apart.
_HASHES = {"h1": F.xxhash64, "h2": F.hash}
_HERE = ("doc_id", "doc", "place")


def _near_lines(lines: DataFrame) -> DataFrame:
    """Hashes of lines that an earlier, different line is within ``EDITS`` edits of."""
    lines = lines.where(F.length(F.trim("line")) >= SHORTEST)
    # Each line makes keys once, however many documents have it.
    keyed = lines.select("line").distinct().select(F.xxhash64("line").alias("id"), F.explode(segment_keys(F.col("line"))).alias("key"))
    same_key = Window.partitionBy("key")
    met = stored(keyed.withColumn("low", F.min("id").over(same_key)).withColumn("high", F.max("id").over(same_key)).where(
        "low < high").select("key", "id").distinct())
    texts = lines.withColumn("id", F.xxhash64("line")).join(bounded_broadcast(met.select("id").distinct()), "id", "left_semi")
    texts = texts.groupBy("id", "line").agg(F.min(F.struct(*_HERE)).alias("first"))
    held = stored(met.join(texts.withColumn("size", F.length("line")).withColumn("parity", neighbour_parity(F.col("line"))), "id"))
    x, y = F.col("x.line"), F.col("y.line")
    alike = (F.abs(F.col("x.size") - F.col("y.size")) <= EDITS) & (flipped(F.col("x.parity"), F.col("y.parity")) <= 4 * EDITS)
    near = F.when(alike, _then(differing_parts(x, y), lambda s: within_edits(s["a"], s["b"])))
    earlier = (F.col("x.key") == F.col("y.key")) & (F.col("y.first") < F.col("x.first")) & near
    return held.alias("x").join(held.alias("y"), earlier, "left_semi").select(*(f("line").alias(f"near_{h}") for h, f in _HASHES.items())).distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per document with lines to remove: ``of_id``, ``of_doc``, their ``places`` from 0, and how many are only ``near``."""
    lines = _lines(docs)
    hashed = lines.select(*_HERE, *(f("line").alias(h) for h, f in _HASHES.items()))
    first = hashed.groupBy(*_HASHES).agg(F.min(F.struct(*_HERE)).alias("first"), F.count(F.lit(1)).alias("times"))
    near = stored(_near_lines(lines))
    known = first.join(bounded_broadcast(near), (F.col("h1") == F.col("near_h1")) & (F.col("h2") == F.col("near_h2")), "left")
    is_first, is_near = F.col("first") == F.struct(*_HERE), F.col("near_h1").isNotNull()
    gone = hashed.join(known.where((F.col("times") > 1) | is_near), [*_HASHES]).where(is_near | ~is_first)
    return gone.groupBy(F.col("doc_id").alias("of_id"), F.col("doc").alias("of_doc")).agg(
        F.collect_set("place").alias("places"), F.count_distinct(F.when(is_near & is_first, F.col("place"))).alias("near"))


def _cleaned(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` replaced, and ``__lines``, ``__removed`` and ``__near`` added."""
    gone = repeated_lines(docs.select("doc_id", "text")).select(*(F.col(c).alias(f"__{c}") for c in ("of_id", "of_doc", "places", "near")))
    joined = docs.withColumn("__doc", F.xxhash64("doc_id", "text")).join(
        gone, F.col("doc_id").eqNullSafe(F.col("__of_id")) & (F.col("__doc") == F.col("__of_doc")), "left")
    split = joined.withColumn("__all", F.split("text", "\n"))
    stay = split.withColumn("__stay", F.when(F.col("__places").isNotNull(), F.array_except(F.sequence(F.lit(0), F.size("__all") - 1), F.col("__places"))))
    text = F.when(F.col("__places").isNull(), F.col("text")).otherwise(F.array_join(F.transform("__stay", lambda i: F.get("__all", i)), "\n"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return stay.select(*(text.alias(c) if c == "text" else F.col(c) for c in docs.columns), count(F.size("__all")).alias("__lines"),
                       count(F.size("__places")).alias("__removed"), count(F.col("__near")).alias("__near"))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Each text without the lines that repeat an earlier one.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns per row
    ``doc_id``, ``text`` without those lines, ``n_lines`` (before), ``n_removed`` and
    ``n_near`` (those of them with no exact copy before).  Lines of under ``SHORTEST``
    characters go only if an equal one came before, and blank lines stay.  Earlier means a smaller ``doc_id`` (null first), or a place
    nearer the start of one text.  Rows that repeat both id and text keep the same lines;
    a null text stays null.
    """
    return _cleaned(docs.select("doc_id", "text")).select(
        "doc_id", "text", F.col("__lines").alias("n_lines"), F.col("__removed").alias("n_removed"), F.col("__near").alias("n_near"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with its own columns and cleaned texts, less the rows that have no other lines left."""
    return _cleaned(docs).where((F.col("__removed") == 0) | (F.trim("text") != "")).select(*docs.columns)
