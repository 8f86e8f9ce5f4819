"""Finding benchmark passages in training text through a positional inverted index, with built-in functions only.

The index holds one posting for every word of the corpus. A phrase is found by intersecting the posting lists of its
terms, each shifted by the term's offset in the phrase. The two rarest terms go first. Few places survive them, so
the long lists of common words are only probed at those places, and no join is keyed on a common word alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downbeat.llm.corpus import document_key, lower_ascii, clean_text
from downbeat.operators.skew import apply_bloom_filter, lookup_join
from downbeat.session import materialize, new_scratch_path
from downbeat.sources.steps import IntermediateStore, write_table

TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Lists are joined on stretches of this many positions, which bounds a key even in a text that repeats one word.
POSITION_BUCKET_SIZE = 16
# A phrase's seed is its two rarest terms and the distance between them.
SEED_COLUMNS = ["rarest", "second", "gap"]


def build_postings(docs: DataFrame) -> DataFrame:
    """Return the index: `doc`, `position` and `term` for every word. Store it to search it more than once.

    `doc` is the document's key. A document without words has one row with a null position and term.
    """
    texts = docs.select(document_key().alias("doc"), _extract_terms().alias("terms"))
    return texts.select("doc", F.posexplode_outer("terms").alias("position", "term"))


def benchmark_windows(benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Return each `item_id` with each distinct `phrase` of `width` words in it. A shorter item is one phrase."""
    items = benchmark.select("item_id", _extract_terms().alias("terms")).filter(
        F.size("terms") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - width + 1, F.lit(1)))
    windows = items.withColumn("start", F.explode(starts))
    phrase = F.concat_ws(" ", F.slice("terms", F.col("start"), width))
    return windows.select("item_id", phrase.alias("phrase")).distinct()


def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return every match of each `phrase`, terms between single spaces: `doc`, `start`, `n_terms` and `exact`.

    The phrase's rarest term fixes `start`. In a proximity match, every other term lies within `slop` positions of
    where the phrase puts it. In an `exact` match, all lie right there.
    """
    if slop < 0:
        raise ValueError("slop must not be negative")
    with IntermediateStore(postings.sparkSession) as steps:
        slots = phrases.select("phrase").distinct()
        slots = slots.select(
            "phrase", F.posexplode(F.split("phrase", " ")).alias("offset", "term")
        )
        lists = postings.join(
            steps.save_lookup(slots.select("term").distinct()), "term", "left_semi"
        )
        plans = steps.save_lookup(
            _build_search_plans(slots, lists.groupBy("term").count())
        )
        places = steps.save(_find_seed_positions(postings, plans, slop, steps))
        matches = _verify_candidates(
            places.join(plans, SEED_COLUMNS),
            apply_bloom_filter(lists, places, ["doc"]),
            slop,
        )
        return materialize(
            matches.join(plans.select("plan", "phrase"), "plan").drop("plan")
        )


def _build_search_plans(slots: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Order each phrase's `slots` by rarity and name its seed. A phrase with a term that never occurs needs no plan."""
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "offset", "term")))
    ranked = (
        lookup_join(slots, frequencies, "term", "left")
        .groupBy("phrase")
        .agg(by_rarity.alias("slots"))
    )
    rarest = F.col("slots")[0]
    second = F.coalesce(F.get("slots", 1), rarest)
    seed = {
        "rarest": rarest["term"],
        "second": second["term"],
        "gap": second["offset"] - rarest["offset"],
    }
    return ranked.filter(rarest["count"].isNotNull()).withColumns(
        seed | {"plan": F.monotonically_increasing_id()}
    )


def _find_seed_positions(
    postings: DataFrame, plans: DataFrame, slop: int, steps: IntermediateStore
) -> DataFrame:
    """Intersect the two lists of each seed, once for all the overlapping phrases that share it."""
    seeds = steps.save_lookup(plans.select(*SEED_COLUMNS).distinct())
    terms = steps.save_lookup(
        seeds.select(F.explode(F.array("rarest", "second")).alias("term")).distinct()
    )
    lists = steps.save(postings.join(terms, "term", "left_semi"))
    anchors = lists.withColumnsRenamed({"position": "anchor", "term": "rarest"}).join(
        seeds, "rarest"
    )
    probes = anchors.withColumns(
        {"term": F.col("second"), "expected": F.col("anchor") + F.col("gap")}
    )
    return (
        _join_postings(probes, lists, slop, "left_semi")
        .select("doc", "anchor", *SEED_COLUMNS)
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Keep the places of a seed at which all terms of a plan are found."""
    start = (F.col("anchor") - F.col("slots")[0]["offset"]).alias("start")
    probes = candidates.select(
        "doc", "plan", start, F.size("slots").alias("n_terms"), F.inline("slots")
    )
    hits = _join_postings(
        probes.withColumn("expected", F.col("start") + F.col("offset")), postings, slop
    )
    in_place = F.when(F.col("position") == F.col("expected"), F.col("offset"))
    matches = hits.groupBy("doc", "plan", "start", "n_terms").agg(
        (F.size(F.collect_set("offset")) == F.col("n_terms")).alias("complete"),
        (F.size(F.collect_set(in_place)) == F.col("n_terms")).alias("exact"),
    )
    return matches.filter("complete").drop("complete")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 2
) -> DataFrame:
    """Return for every row of `docs` how much of it is taken from the benchmark.

    `n_hit` of its `n_words` lie in exact occurrences of windows of `width` words, and `item_ids` lists their items
    in order. `contaminated` tells whether there is any. `near_item_ids` lists the items that have proximity matches
    only, such as a quotation with a word put in.

    A null text has no words. An item without words matches nothing, and one with a null id hits words but isn't
    listed. Rows with a null, reused or repeated id each get their own text's result. Other columns are ignored.
    An empty corpus gives no rows, and an empty benchmark leaves every document clean.
    """
    with IntermediateStore(docs.sparkSession) as steps:
        postings = steps.save(build_postings(docs))
        windows = steps.save_lookup(benchmark_windows(benchmark, width))
        matches = find_phrases(postings, windows, slop)
        span = F.sequence("start", F.col("start") + F.col("n_terms") - 1)
        found = (
            matches.join(windows, "phrase")
            .groupBy("doc")
            .agg(
                F.size(
                    F.array_distinct(
                        F.flatten(F.collect_set(F.when(F.col("exact"), span)))
                    )
                ).alias("n_hit"),
                F.collect_set(F.when(F.col("exact"), F.col("item_id"))).alias(
                    "exact_items"
                ),
                F.collect_set("item_id").alias("all_items"),
            )
        )
        sizes = postings.groupBy("doc.doc_id", "doc.text_hash").agg(
            F.zeroifnull(F.max("position") + 1).cast("long").alias("n_words"),
            F.count_if(F.zeroifnull("position") == 0).alias("copies"),
        )
        judged = sizes.withColumn("doc", F.struct("doc_id", "text_hash")).join(
            found, "doc", "left"
        )
        report = judged.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        ).select(
            "doc_id",
            "n_words",
            F.zeroifnull("n_hit").cast("long").alias("n_hit"),
            F.sort_array(F.coalesce("exact_items", F.array())).alias("item_ids"),
            F.sort_array(
                F.coalesce(F.array_except("all_items", "exact_items"), F.array())
            ).alias("near_item_ids"),
        )
        return materialize(report.withColumn("contaminated", F.col("n_hit") > 0))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Return, with all their columns, the rows that `find_contamination` doesn't call contaminated."""
    with IntermediateStore(docs.sparkSession) as steps:
        matches = find_phrases(
            steps.save(build_postings(docs)), benchmark_windows(benchmark, width)
        )
    leaks = write_table(
        matches.select("doc").distinct(), new_scratch_path(docs.sparkSession, "leaks")
    )
    keyed = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    return keyed.join(leaks, "doc", "left_anti").select("row.*")


def _extract_terms() -> Column:
    return F.regexp_extract_all(lower_ascii(clean_text()), F.lit(TERM), 0)


def _join_postings(
    probes: DataFrame, postings: DataFrame, slop: int, how: str = "inner"
) -> DataFrame:
    """Join each probe to the postings of its `doc` and `term` within `slop` of its `expected` position."""
    expected = F.col("expected")
    position = F.col("position")
    stretches = F.sequence(
        F.floor((expected - slop) / POSITION_BUCKET_SIZE),
        F.floor((expected + slop) / POSITION_BUCKET_SIZE),
    )
    meets = [
        F.col("doc") == F.col("posted_doc"),
        F.col("term") == F.col("posted_term"),
        F.col("stretch") == F.floor(position / POSITION_BUCKET_SIZE),
        F.abs(position - expected) <= slop,
    ]
    posted = postings.withColumnsRenamed({"doc": "posted_doc", "term": "posted_term"})
    return probes.withColumn("stretch", F.explode(stretches)).join(posted, meets, how)
