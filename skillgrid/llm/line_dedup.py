"""Removing lines that repeat, or nearly repeat, anywhere in the corpus.

Lines that are the same in lower case are equal. Others are compared by their
words, letters only, so numbers and punctuation make no difference: they are
near when an edit distance over whole words says that at least four fifths of
the longer line is the same. Lines are compared when they share a run of words
that was picked by hash, which near lines almost always do. In scripts that put no
spaces between words, every letter counts as a word. Lines of fewer than
MIN_WORDS words, such as rows of numbers, are only ever equal, never near. Of
every group of equal and near lines, the first in the corpus stays: the one with
the smallest doc_id, and there the earliest.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.llm.common import stored
from skillgrid.llm.components import connected_components

#: Lines that reach none of these (headings, brackets, signatures) are left alone:
#: words, letters and digits, characters of scripts without spaces.
MIN_WORDS = 5
MIN_CHARACTERS = 20
MIN_UNSPACED = 10
#: Runs of three words picked from a line, each by another hash.
RUNS = 10
#: Bits that a line's sketch keeps of each run, and runs that must agree there before lines are compared.
SKETCH_BITS = 6
ALIKE_RUNS = 4
#: Lines of a run that more lines share are dealt out by their length before they are compared.
CROWD = 1000
#: Bits that tell which words a line has.
BAG_BITS = 56
#: Near lines differ in one of so many words at most.
WORDS_PER_EDIT = 5
#: Near lines up to this number are sent to every task; more are joined by a shuffle.
BROADCAST_LINES = 2_000_000

#: What lies between words once a line is in lower case.
_BETWEEN_WORDS = r"[^a-z\p{L}]+"
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3041-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_LONG_ENOUGH = "|".join([
    rf"^[^a-z\p{{L}}]*+(?:[a-z\p{{L}}]++[^a-z\p{{L}}]++){{{MIN_WORDS - 1}}}[a-z\p{{L}}]",
    rf"^(?:[^a-z\p{{L}}\p{{N}}]*+[a-z\p{{L}}\p{{N}}]){{{MIN_CHARACTERS}}}",
    rf"^(?:[^{_UNSPACED}]*+[{_UNSPACED}]){{{MIN_UNSPACED}}}"])


def _all_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line (from 0), said (in lower case) and key of every line."""
    lines = F.posexplode(F.split(F.lower("text"), "\n")).alias("line", "said")
    return docs.where(F.col("doc_id").isNotNull()).select("doc_id", lines).withColumn("key", F.xxhash64("said"))


def _lines(docs: DataFrame) -> DataFrame:
    """Those of all lines that are long enough."""
    return _all_lines(docs).where(F.col("said").rlike(_LONG_ENOUGH))


def _words(said: Column) -> Column:
    # Only texts with letters of several bytes need the search for scripts without spaces.
    unspaced = (F.octet_length(said) > F.char_length(said)) & said.rlike(r"[\u0E00-\x{3FFFF}]")
    apart = F.when(unspaced, F.regexp_replace(said, f"([{_UNSPACED}])", " $1 ")).otherwise(said)
    return F.array_remove(F.split(apart, _BETWEEN_WORDS), "")


def line_runs(docs: DataFrame) -> DataFrame:
    """key, runs, sketch and bag of every distinct line with MIN_WORDS words or more.

    Each of the RUNS runs starts at the word whose hash is closest to a mark of
    its own, and takes in the two words after it; the first words follow the
    last. A changed word only matters to a run that holds it or would start at it.
    The sketch holds SKETCH_BITS of the hash of each run's first word, and above
    them the length class of the line: those of near lines differ by one at most.
    The bag has a bit for each word of the line, out of BAG_BITS, and above them the number of words, up to 255.
    """
    upper, lower = F.lit(-1 << 32), F.lit((1 << 32) - 1)
    step = _lines(docs).select("key", _words(F.col("said")).alias("words"))
    # A filter would split the line once more.
    step = step.select("key", "words", F.posexplode(F.when(F.size("words") >= MIN_WORDS, F.col("words"))).alias("at", "word"))
    later = [F.get("words", F.pmod(F.col("at") + i, F.size("words"))) for i in (1, 2)]
    packed = F.xxhash64("word").bitwiseAND(upper).bitwiseOR(F.xxhash64("word", *later).bitwiseAND(lower))
    step = step.select("key", "at", packed.alias("start"), F.expr(f"shiftleft(1L, CAST(pmod(xxhash64(word), {BAG_BITS}) AS INT))").alias("bit"))
    picked = step.groupBy("key").agg(
        F.max("at").alias("at"), F.bit_or("bit").alias("bag"), *[F.min(F.col("start").bitwiseXOR(F.lit(_mark(i)))).alias(f"r{i}") for i in range(RUNS)])
    # A class spans a little more than the quarter by which the longer of two near lines may exceed the other.
    length = F.shiftleft(F.floor(F.log(F.col("at") + 1.0) / math.log(1.26)), SKETCH_BITS * RUNS)
    some = [F.shiftleft(F.shiftright(f"r{i}", 32).bitwiseAND(F.lit((1 << SKETCH_BITS) - 1)), SKETCH_BITS * i) for i in range(RUNS)]
    return picked.select("key", F.array(*[F.xxhash64(f"r{i}", F.lit(i)) for i in range(RUNS)]).alias("runs"),
                         reduce(Column.bitwiseOR, some, length).alias("sketch"),
                         F.shiftleft(F.least(F.col("at") + 1, F.lit(255)).cast("bigint"), BAG_BITS).bitwiseOR(F.col("bag")).alias("bag"))


def _differing(a: Column, b: Column) -> Column:
    """The lowest bit of each run of the sketch, set where the first words of two sketches differ."""
    apart = a.bitwiseXOR(b)
    any_bit = reduce(Column.bitwiseOR, [F.shiftright(apart, i) for i in range(SKETCH_BITS)])
    return any_bit.bitwiseAND(F.lit(sum(1 << SKETCH_BITS * i for i in range(RUNS))))


def _alike(a: Column, b: Column) -> Column:
    """Whether two sketches agree on the first words of ALIKE_RUNS runs, and their length classes are next to each other."""
    return ((_length(a) - _length(b) + 1).bitwiseAND(F.lit(15)) <= 2) & (F.bit_count(_differing(a, b)) <= RUNS - ALIKE_RUNS)


def _may_be_near(a: Column, b: Column) -> Column:
    """Whether two bags differ by no more than near lines can: an edit takes one word away and adds one at most."""
    words = F.greatest(F.shiftrightunsigned(a, BAG_BITS), F.shiftrightunsigned(b, BAG_BITS))
    apart = F.bit_count(a.bitwiseXOR(b).bitwiseAND(F.lit((1 << BAG_BITS) - 1)))
    return (words == 255) | (apart <= 2 * F.floor(words / WORDS_PER_EDIT))


def _mark(number: int) -> int:
    """Marks that are spread evenly over the upper 32 bits of a signed bigint."""
    return ((number * 0x9E3779B9) % (1 << 32) - (1 << 31)) << 32


def _as_letters(words: Column) -> Column:
    """A text with one character per word, so that edits of it are edits of whole words."""
    # Five hex digits each. With fewer characters, different words would often get the same one.
    codes = F.transform(words, lambda w: F.hex(F.pmod(F.xxhash64(w), F.lit(0xF0000)) + 0x10000))
    return F.decode(F.unhex(F.concat(F.lit("000"), F.array_join(codes, "000"))), "UTF-32")


def _said(docs: DataFrame, named: DataFrame) -> DataFrame:
    """key, said (with one character per word) and n, the number of words, of the lines whose keys are `named`."""
    named = stored(named.distinct())
    if named.count() <= BROADCAST_LINES:
        named = F.broadcast(named)
    said = _all_lines(docs).join(named, "key", "left_semi").select("key", _words(F.col("said")).alias("words"))
    return stored(said.select("key", _as_letters(F.col("words")).alias("said"), F.size("words").alias("n")).dropDuplicates(["key"]))


def _few_edits(a: str, b: str) -> Column:
    """Whether the texts a.said and b.said of a.n and b.n words are near."""
    edits = F.floor(F.greatest(f"{a}.n", f"{b}.n") / WORDS_PER_EDIT).cast("int")
    # With a limit, the work grows with the length times the limit; beyond it the distance is -1.
    return (F.abs(F.col(f"{a}.n") - F.col(f"{b}.n")) <= edits) & (
        F.call_function("levenshtein", F.col(f"{a}.said"), F.col(f"{b}.said"), edits) >= 0)


def _near(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs a, b of keys whose lines are near."""
    pairs = stored(pairs)
    said = _said(docs, pairs.select("a").union(pairs.select("b")).withColumnRenamed("a", "key"))
    one, other = said.alias("one"), said.alias("other")
    return pairs.join(one, F.col("a") == F.col("one.key")).join(
        other, (F.col("b") == F.col("other.key")) & _few_edits("one", "other")).select("a", "b")


def near_lines(docs: DataFrame) -> DataFrame:
    """Links a, b between the keys of lines, which connect all near lines that share a run and are alike in their sketches.

    The lines that share a run are sorted by their sketches, so that those that
    share more stand together. Each first meets the first of them and the one
    before it, which connects most near lines at the cost of two meetings each.
    Then all others that are not connected yet meet too.
    """
    runs = line_runs(docs).select("key", "sketch", "bag", F.posexplode("runs").alias("number", "run"))
    # The last four bits of a run say which of a line's runs it is.
    runs = runs.select("key", "sketch", "bag", F.col("run").bitwiseAND(F.lit(-16)).bitwiseOR(F.col("number").cast("bigint")).alias("run"))
    sharing = Window.partitionBy("run").orderBy("sketch", "key")
    line = F.struct("key", "sketch", "bag")
    met = runs.select("run", "key", "sketch", "bag", F.first(line).over(sharing).alias("first"), F.lag(line).over(sharing).alias("last"),
                      F.count("key").over(sharing.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"))
    met = met.where("n > 1").select("run", "key", "sketch", "bag", "n", *[F.when(
        (F.col(f"{other}.key") != F.col("key")) & _alike(F.col("sketch"), F.col(f"{other}.sketch"))
        & _may_be_near(F.col("bag"), F.col(f"{other}.bag")), F.col(f"{other}.key")).alias(other)
        for other in ("first", "last")])
    # Of three lines, each has met both others.
    met = stored(met.where("n > 3 OR first IS NOT NULL OR last IS NOT NULL"))
    pairs = met.select("key", F.explode(F.array("first", "last")).alias("other")).where("other IS NOT NULL")
    pairs = pairs.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct()
    groups = connected_components(_near(docs, pairs))
    rest = _unconnected(docs, met.where("n > 3").select("run", "key", "sketch", "bag", "n"), groups)
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(rest)


def _unconnected(docs: DataFrame, lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Links a, b between near lines (run, key, sketch, bag, n) that share a run and are alike, but belong to different groups.

    A passage that many lines quote makes every two of them alike, so pairs are
    never written out before their texts are compared. First only the lines
    with any such partner are found. They get their texts, and the join that
    brings them together compares these itself. A pair meets in the first of
    the runs it shares. The lines of the largest group don't meet each other,
    however many they are.
    """
    lines = lines.join(groups, F.col("key") == F.col("node"), "left").select(
        "run", "key", "sketch", "bag", "n", F.coalesce("component", "key").alias("component"),
        *[F.max(F.when(_number("run") == i, F.col("run"))).over(Window.partitionBy("key")).alias(f"r{i}") for i in range(RUNS)])
    # In a crowded run a line meets those of its own length class and of the next.
    classes = F.array(*[F.struct(F.lit(i == 1).alias("next"), F.xxhash64("run", (_length("sketch") + i).bitwiseAND(F.lit(15))).alias("place")) for i in (0, 1)])
    dealt = F.when(F.col("n") > CROWD, classes).otherwise(F.array(F.struct(F.lit(False).alias("next"), F.col("run").alias("place"))))
    lines = lines.select("*", F.inline(dealt)).drop("n")
    lines = lines.withColumn("large", F.col("component") == F.mode("component", True).over(Window.partitionBy("place")))
    small, large = lines.where("NOT large"), lines.where("large")
    met = stored(small.alias("a").join(lines.alias("b"), _meet("a", "b"), "left_semi").union(
        large.alias("a").join(small.alias("b"), _meet("a", "b"), "left_semi")))
    met = met.join(_said(docs, met.select("key")), "key")
    once = F.col("b.large") | (F.col("a.key") < F.col("b.key"))
    return met.where("NOT large").alias("a").join(met.alias("b"), _meet("a", "b") & once & _few_edits("a", "b")).select("a.key", "b.key").toDF("a", "b")


def _meet(a: str, b: str) -> Column:
    """Whether two lines of different groups are alike, and this is the first place where they meet."""
    of = lambda name: (F.col(f"{a}.{name}"), F.col(f"{b}.{name}"))
    same = lambda name: F.col(f"{a}.{name}") == F.col(f"{b}.{name}")
    first = F.coalesce(*[F.when(same(f"r{i}"), F.lit(i)) for i in range(RUNS)])
    return (same("place") & ~same("component") & _alike(*of("sketch")) & _may_be_near(*of("bag"))
            & (first == _number(f"{a}.run")) & ~(F.col(f"{a}.next") & F.col(f"{b}.next")))


def _length(sketch: Column | str) -> Column:
    """The length class of a sketch, modulo 16."""
    return F.shiftrightunsigned(sketch, SKETCH_BITS * RUNS)


def _number(run: str) -> Column:
    return F.col(run).bitwiseAND(F.lit(15))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and lines, the numbers from 0 of its lines that repeat an earlier one. Others have no row."""
    found = stored(_lines(docs).select("doc_id", "line", "key"))
    distinct = stored(found.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "line")).alias("first")))
    groups = connected_components(near_lines(docs))
    grouped = distinct.join(groups.withColumnRenamed("node", "key"), "key", "left").select(
        "key", "n", "first", F.coalesce("component", "key").alias("component"))
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    again = grouped.select("key", "component").join(kept, "component").select("key", "kept")
    return (found.join(again, "key").where(F.struct("doc_id", "line") != F.col("kept"))
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text, ...) without the lines that repeat an earlier one, and removed_lines, their numbers.

    Every document stays, if only with an empty text. Null texts stay null.
    Rows with a null doc_id are left as they are and nothing is compared with
    them; rows with the same doc_id and text lose the same lines.
    """
    keep = [c for c in docs.columns if c.lower() != "removed_lines"]
    again = repeated_lines(docs).select(F.col("doc_id").alias("__id"), F.col("lines").alias("removed_lines"))

    def without_removed(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines")
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    # As the item of an array, the text is split once, not once for each of its lines.
    text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(
        F.get(F.transform(F.array(F.split("text", "\n")), without_removed), F.lit(0)))
    return (docs.select(*[F.col(f"`{c}`") for c in keep]).join(again, F.col("doc_id") == F.col("__id"), "left")
            .withColumn("text", text).select(*[F.col(f"`{c}`") for c in keep], F.coalesce(
                "removed_lines", F.array().cast("array<int>")).alias("removed_lines")))
