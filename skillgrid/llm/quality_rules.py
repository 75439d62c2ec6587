"""Quality rules: plain counts, and how far a document's make-up lies from its language's.

Each language's reference is measured over the corpus itself: the share of
each class of characters, and of each of its most common words. A document is
compared with it by the Jensen-Shannon distance, 0 for the same shares and 1
for nothing in common. Short documents stray by chance, so only those with
enough words are judged by distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.llm.common import SPACES, stored, words

#: Lower-case letters and white space come first; then these (the last are letters of scripts without case), then all other characters.
OTHER_CLASSES = (r"[.,;:?'()-]", r"\p{Lu}", r"\p{Nd}", r"[\p{Lo}\p{M}]")
COMMON_WORDS = 24
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Fewer words than this are not judged by distance.
MIN_WORDS_TO_COMPARE = 50
MAX_CHARACTER_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.4
#: References of more languages than this are joined by a shuffle instead of being sent to every task.
BROADCAST_LANGUAGES = 2000


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda a, x: a + x)


def _with_words(docs: DataFrame) -> DataFrame:
    """Adds __words, word_chars, n_symbols and __characters: how many characters of each class `text` has.

    Each class is taken out of what the ones before have left, so only the
    first, which covers most of a text in long runs, has to read all of it.
    """
    text = F.coalesce("text", F.lit(""))
    step = docs.withColumns({"__words": words(F.col("text")), "__length": F.length(text).cast("double"),
                             "__rest": F.regexp_replace(text, r"[a-z\s\p{Ll}]+", "")})
    step = step.withColumn("word_chars", F.length(F.array_join("__words", "")).cast("bigint"))
    spaces = F.col("__length") - F.col("word_chars")
    step = step.withColumns({"n_symbols": F.regexp_count("__rest", F.lit("[#*$%&|<>]")).cast("bigint"),
                             "__n0": F.col("word_chars") - F.length("__rest").cast("double"), "__n1": spaces})
    counts = ["__n0", "__n1"]
    for members in OTHER_CLASSES:
        counts.append(f"__n{len(counts)}")
        step = (step.withColumn("__less", F.regexp_replace("__rest", f"{members}+", ""))
                .withColumn(counts[-1], (F.length("__rest") - F.length("__less")).cast("double"))
                .drop("__rest").withColumnRenamed("__less", "__rest"))
    return step.withColumn("__characters", F.array(*counts, F.length("__rest").cast("double"))).drop("__rest", *counts)


def _distance(counts: Column, total: Column, shares: Column) -> Column:
    """Jensen-Shannon distance, in bits, between counts that sum to `total` and a reference's shares."""
    def part(p, q):
        middle = (p + q) / 2
        return (F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)
                + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0))

    ratios = F.transform(counts, lambda n: n / F.greatest(total, F.lit(1)))
    divergence = _total(F.zip_with(ratios, shares, part)) / 2
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def language_references(docs: DataFrame) -> DataFrame:
    """Per language of `docs` (text, lang): its character shares, common words and their shares.

    Returns language (null becomes ''), character_shares, common_words and
    word_shares, which ends with the share of all other words. A language
    without any word has no row.
    """
    texts = docs.select(F.coalesce("lang", F.lit("")).alias("language"), F.coalesce("text", F.lit("")).alias("text"))
    classes = range(len(OTHER_CLASSES) + 3)
    characters = _with_words(texts).groupBy("language").agg(
        F.array(*[F.sum(F.get("__characters", F.lit(i))) for i in classes]).alias("sums"),
        F.sum(F.size("__words")).alias("all_words"))
    counted = texts.select("language", F.explode(words(F.col("text"))).alias("word")).groupBy("language", "word").count()
    by_count = Window.partitionBy("language").orderBy(F.desc("count"), "word")
    top = counted.withColumn("nth", F.row_number().over(by_count)).where(F.col("nth") <= COMMON_WORDS)
    common = top.groupBy("language").agg(F.array_sort(F.collect_list(F.struct("nth", "word", "count"))).alias("top"))
    shares = F.transform("top", lambda t: t["count"] / F.col("all_words"))
    return (characters.join(common, "language").select(
        "language", F.transform("sums", lambda n: n / _total(F.col("sums"))).alias("character_shares"),
        F.col("top.word").alias("common_words"),
        F.concat(shares, F.array(F.greatest(F.lit(0.0), 1 - _total(shares)))).alias("word_shares")))


def _with_counts(docs: DataFrame) -> DataFrame:
    """Adds the words and the plain counts. Each step's arrays are used more than once in the
    next, which keeps the optimizer from building them anew for every use."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    step = _with_words(docs).withColumn("__lines", lines)
    pair, rest = (lambda a, b: F.xxhash64(a, b)), (lambda c, k: F.slice(c, k + 1, F.greatest(F.size(c) - k, F.lit(0))))
    step = step.withColumns({
        "n_words": F.size("__words").cast("bigint"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint"),
        "__pairs": F.zip_with("__words", rest("__words", 1), pair)}).drop("__lines")
    # Two pairs and a word make a window; the last few start too late to be whole.
    fours = F.zip_with("__pairs", rest("__pairs", 2), pair)
    fives = F.zip_with(fours, rest("__words", 4), pair)
    step = step.withColumn("__windows", F.slice(fives, 1, F.greatest(F.size("__words") - WINDOW + 1, F.lit(0)))).drop("__pairs")
    # Sorted by hash, windows that occur again lie side by side. Most texts have none and skip the sort.
    some_again = F.size(F.array_distinct("__windows")) < F.size("__windows")
    step = step.withColumn("__sorted", F.when(some_again, F.sort_array(F.transform(
        "__windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))).drop("__windows")
    again = F.filter("__sorted", lambda w, i: (
        F.coalesce(F.get("__sorted", i - 1)["hash"] == w["hash"], F.lit(False))
        | F.coalesce(F.get("__sorted", i + 1)["hash"] == w["hash"], F.lit(False))))
    step = step.withColumn("__starts", F.sort_array(F.transform(again, lambda w: w["at"]))).drop("__sorted")
    covered = F.transform("__starts", lambda start, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("__starts", i + 1) - start, F.lit(WINDOW))))
    return step.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0), lambda a, n: a + n), F.lit(0)).cast("bigint")).drop("__starts")


def judge_documents(docs: DataFrame, references: DataFrame | None = None) -> DataFrame:
    """`docs` (text, lang, ...) with its counts, distances and verdict.

    Adds n_words, word_chars (characters in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words in a
    five-word window that occurs again in the text), base_failed,
    character_distance, word_distance and kept. `references` are measured over
    `docs` unless given. A null text is empty and so fails; a document in a
    language without a reference is judged by its counts alone. Columns of
    `docs` with one of these names are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             "character_distance", "word_distance", "kept"]
    given = [c for c in docs.columns if c.lower() not in added]
    docs = docs.select(*[F.col(f"`{c}`") for c in given])
    known = stored(references if references is not None else language_references(docs)).select(
        F.struct("*").alias("__known"), F.col("language").alias("__language"))
    if known.count() <= BROADCAST_LANGUAGES:
        known = F.broadcast(known)
    counted = _with_counts(docs).join(known, F.coalesce("lang", F.lit("")) == F.col("__language"), "left")
    common = F.col("__known.common_words")
    counted = counted.withColumn("__common", F.filter("__words", lambda w: F.array_contains(common, w)))
    each = F.transform(common, lambda c: (F.size("__common") - F.size(F.array_remove("__common", c))).cast("double"))
    word_counts = F.concat(each, F.array((F.size("__words") - F.size("__common")).cast("double")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = (counted.withColumns({"__word_counts": word_counts})
              .withColumns({
                  "base_failed": failed,
                  "character_distance": _distance(F.col("__characters"), F.col("__length"), F.col("__known.character_shares")),
                  "word_distance": _distance(F.col("__word_counts"), F.col("n_words"), F.col("__known.word_shares"))}))
    strange = (F.col("n_words") >= MIN_WORDS_TO_COMPARE) & (
        (F.col("character_distance") > MAX_CHARACTER_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE))
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(strange, F.lit(False))).select(
        *[F.col(f"`{c}`") for c in given], *added)
