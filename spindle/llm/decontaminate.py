"""Find benchmark passages in training documents with a positional inverted index.

A benchmark item is cut into windows of consecutive words; windows that several items
share are one *phrase*.  A phrase can only occur where its rarest words do, so the index
stores the places of those words alone: one pass over the documents counts the benchmark's
vocabulary, a second one stores the postings (word, document, position) that are needed.
The lists of a phrase's two rarest words, shifted by their offsets, are intersected in a
join, and the words of the source text confirm what is left.  Items are joined last, once
for each set of phrases that documents hold.  Only DataFrame functions run.

With a ``slack`` of s, phrases also match nearly: their words may stand up to s positions off
their places, and s of a full window's words may be missing.  Of any s + 2 words two at least are
then there, so all pairs of the s + 2 rarest are looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.llm.storage import numbered, settled

WINDOW_WORDS = 10
#: Near matches look for the second word in the block of so many words where it should stand.
BLOCK_WORDS = 64
#: Digits, lower-case letters and everything beyond ASCII; A-Z are lower-cased before.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The lower-cased words of a text; none for null."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), F.expr("cast(array() as array<string>)"))


def benchmark_phrases(items: DataFrame, window: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """The distinct windows of all items (``w``, a number, and ``phrase``), and the items of each (``w``, ``item_id``).

    An item shorter than a window is one window, an empty one none.
    """
    listed = items.select("item_id", words(F.col("text")).alias("all")).where("size(all) > 0").distinct()
    at = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - window + 1)))
    windows = listed.select("item_id", "all", at.alias("at")).select("item_id", F.slice("all", F.col("at"), window).alias("phrase"))
    windows = settled(windows.distinct(), "windows")
    phrases = settled(windows.select("phrase").distinct().withColumn("w", F.monotonically_increasing_id()), "windows")
    return phrases, settled(windows.join(phrases, "phrase").select("w", "item_id"), "windows")


def _postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``row``, ``pos`` and ``term`` wherever a document has one of the ``terms``."""
    # the outer form, as Spark would add a filter that cuts every text into words once more
    return docs.select("row", F.posexplode_outer(words(F.col("text"))).alias("pos", "word")).join(
        terms, F.col("word") == F.col("term")
    ).select("row", "pos", "term")


def _may_miss(size: Column, window: int, slack: int) -> Column:
    """How many words of a phrase may be missing; two at least must be there, and all of a short one."""
    return F.greatest(F.lit(0), F.least(size - 2, F.floor(size * slack / window).cast("int")))


def _rare_pairs(phrases: DataFrame, counts: DataFrame, window: int, slack: int) -> DataFrame:
    """Pairs of rare words (``t1``, ``t2``, at ``o1``, ``o2``) of which every place of a phrase has one."""
    size = F.col("size")
    ranked = (
        phrases.select("w", F.size("phrase").alias("size"), F.posexplode("phrase").alias("offset", "term"))
        .join(counts, "term").groupBy("w", "size")
        .agg(F.sort_array(F.collect_list(F.struct("n", "term", "offset"))).alias("terms"))
        .withColumn("spare", _may_miss(size, window, slack) - size + F.size("terms"))  # less the words that no document has
        .where("spare >= 0")
    )
    rare = F.when(size == 1, F.array_repeat(F.col("terms")[0], 2)).otherwise(F.slice("terms", F.lit(1), F.col("spare") + 2))
    first = ranked.select("w", rare.alias("rare")).select("w", "rare", F.posexplode("rare").alias("i", "first"))
    return first.select("w", "first", F.explode(F.slice("rare", F.col("i") + 2, F.size("rare"))).alias("next")).select(
        "w", F.col("first.term").alias("t1"), F.col("first.offset").alias("o1"), F.col("next.term").alias("t2"), F.col("next.offset").alias("o2")
    )


def phrase_places(docs: DataFrame, phrases: DataFrame, window: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """Where ``phrases`` (``w``, ``phrase``) occur in ``docs`` (``row``, ``text``).

    Returns ``row``, ``w``, ``start`` (a word position from 0), ``size`` (words of the phrase) and ``exact``.
    With ``slack``, a phrase that a document holds only nearly comes back once, at the first such place.
    """
    vocabulary = settled(phrases.select(F.explode("phrase").alias("term")).distinct(), "windows")
    counts = settled(_postings(docs, vocabulary).groupBy("term").agg(F.count("*").alias("n")), "windows")
    lists = settled(_rare_pairs(phrases, counts, window, slack), "windows")
    terms = settled(lists.select(F.col("t1").alias("term")).union(lists.select("t2")).distinct(), "windows")
    postings = settled(_postings(docs, terms), "postings")

    # phrases that share both lists at the same distance are intersected once
    gap = F.col("o2") - F.col("o1")
    shapes = lists.select("t1", "t2", gap.alias("gap")).distinct()
    # two words that are each off by the slack are off by twice as much from each other; they meet by block of the text
    off, width = 2 * slack, BLOCK_WORDS if slack else 1
    place = F.col("pos") + F.col("gap")
    block = F.explode(F.sequence(F.floor((place - off) / width), F.floor((place + off) / width))) if slack else place
    first = postings.join(shapes, F.col("term") == F.col("t1")).select(
        F.col("row").alias("r1"), F.col("pos").alias("p1"), "t1", F.col("t2").alias("u2"), "gap", block.alias("b1")
    )
    second = postings.select("row", "pos", "term", (F.floor(F.col("pos") / width) if slack else F.col("pos")).alias("b2"))
    meets = first.join(
        second, (F.col("r1") == F.col("row")) & (F.col("u2") == F.col("term")) & (F.col("b1") == F.col("b2"))
        & (F.abs(F.col("pos") - F.col("p1") - F.col("gap")) <= off),
    ).select("row", "p1", F.col("t1").alias("v1"), F.col("u2").alias("v2"), F.col("gap").alias("g"))
    start = F.col("p1") - F.col("o1")
    found = meets.join(lists, (F.col("v1") == F.col("t1")) & (F.col("v2") == F.col("t2")) & (F.col("g") == gap)).select(
        "row", "w", (F.explode(F.sequence(start - slack, start + slack)) if slack else start).alias("start")
    )
    candidates = found.groupBy("row", "w").agg(F.collect_set("start").alias("starts")).join(phrases, "w").groupBy(
        F.col("row").alias("found")
    ).agg(F.collect_list(F.struct("w", "phrase", "starts")).alias("candidates"))

    def confirm(text_words: Column) -> Column:
        def exact(phrase: Column, at: Column) -> Column:
            return F.when(at >= 0, F.slice(text_words, F.greatest(at, F.lit(0)) + 1, F.size(phrase)) == phrase).otherwise(False)

        def near(phrase: Column, at: Column) -> Column:
            def in_reach(word: Column, i: Column) -> Column:
                begin = F.greatest(F.lit(1), at + i + 1 - slack)
                return F.array_contains(F.slice(text_words, begin, F.greatest(F.lit(0), at + i + 2 + slack - begin)), word)

            there = F.size(F.filter(F.transform(phrase, in_reach), lambda x: x))
            return there >= F.size(phrase) - _may_miss(F.size(phrase), window, slack)

        def places(c: Column) -> Column:
            def listed(starts: Column, is_exact: bool) -> Column:
                return F.transform(starts, lambda at: F.struct(
                    c["w"].alias("w"), at.alias("start"), F.size(c["phrase"]).alias("size"), F.lit(is_exact).alias("exact")))

            whole = listed(F.filter(c["starts"], lambda at: exact(c["phrase"], at)), True)
            if not slack:
                return whole
            nearly = listed(F.slice(F.sort_array(F.filter(c["starts"], lambda at: near(c["phrase"], at))), 1, 1), False)
            return F.when(F.size(whole) > 0, whole).otherwise(nearly)

        return F.flatten(F.transform("candidates", places))

    # as a lambda's argument the words are found once per text, not once per candidate
    confirmed = docs.join(candidates, F.col("row") == F.col("found")).select(
        "row", F.flatten(F.transform(F.array(words(F.col("text"))), confirm)).alias("matches")
    )
    return confirmed.select("row", F.inline_outer("matches")).where("start is not null")


def phrase_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """The places of :func:`phrase_places` with each ``item_id`` that has the phrase."""
    phrases, owners = benchmark_phrases(items, window)
    return phrase_places(docs, phrases, window, slack).join(owners, "w").select("row", "start", "size", "item_id", "exact")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """Which words of each document lie in a passage of the benchmark.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are left
    out.  Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the item ids,
    sorted as text and joined by commas), ``contaminated`` and ``n_near``: how many phrases the document
    holds only nearly, within ``slack``; these count nowhere else.  Null and empty texts have no words and
    never match.  Every row comes back, repeated ones each.
    """
    rows = numbered(docs)
    phrases, owners = benchmark_phrases(items, window)
    exact = F.col("exact")
    hits = settled(phrase_places(rows, phrases, window, slack).groupBy("row").agg(
        F.collect_set(F.when(exact, F.struct("start", "size"))).alias("spans"),
        F.sort_array(F.collect_set(F.when(exact, F.col("w")))).alias("held"), F.count_if(~exact).alias("n_near"),
    ).select(
        F.col("row").alias("hit"), "held", "n_near",
        F.size(F.array_distinct(F.flatten(F.transform(
            "spans", lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1))))).cast("long").alias("n_hit"),
    ), "hits")
    # documents that hold the same phrases have the same items
    ids = F.sort_array(F.collect_set(F.col("item_id").cast("string")))
    named = hits.select("held").distinct().select("held", F.explode("held").alias("w")).join(owners, "w").groupBy(
        F.col("held").alias("set")
    ).agg(ids.alias("ids")).select("set", F.size("ids").cast("long").alias("n_items"), F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("sha"))
    counted = rows.select("row", "doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    none = F.lit(0).cast("long")
    return counted.join(hits.join(named, F.col("held") == F.col("set"), "left"), F.col("row") == F.col("hit"), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", none).alias("n_hit"), F.coalesce("n_items", none).alias("n_items"),
        F.coalesce("sha", F.sha2(F.lit("").cast("binary"), 256)).alias("items_sha256"),
        (F.coalesce("n_hit", none) > 0).alias("contaminated"), F.coalesce("n_near", none).alias("n_near"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The same columns without the rows that hold a passage of the benchmark.

    Null and empty texts stay; of repeated rows either all stay or none.
    """
    rows = numbered(docs)
    hit = phrase_places(rows, benchmark_phrases(items, window)[0], window).select(F.col("row").alias("hit")).distinct()
    return rows.join(hit, F.col("row") == F.col("hit"), "left_anti").select("source.*")
