"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Only connected components are needed, so the pairs within a bucket are never enumerated:

1. Documents with identical shingle sets are collapsed into one node.
2. The most representative node in each bucket becomes its leader, and each node is compared with its most frequent
   leader. This connects almost any cluster of near-duplicates with one comparison per node.
3. If a bucket still spans several components, its nodes go through an exact search with prefix filtering on their
   rarest shingles. No pair that shares a band is missed, and bucket sizes are not capped.

Every edge is verified against the full shingle sets of both texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downbeat.llm.batches import map_slices, lengths_to_offsets
from downbeat.llm.corpus import DOCUMENT_KEY, document_key, clean_text
from downbeat.llm.minhash import CirculantMinHash
from downbeat.operators.graphs import component_labels
from downbeat.operators.skew import apply_bloom_filter, lookup_join, salted_join
from downbeat.session import materialize
from downbeat.sources.steps import IntermediateStore

# Nodes probed per shingle in the first pass of the exact search, and the growth factor for each later pass.
PROBES = 16


def find_near_duplicates(
    docs: DataFrame,
    min_percent: int = 75,
    scheme: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    Documents are linked if their shingle sets have a Jaccard similarity of at least `min_percent` percent.
    `component_id` is the minimum id in a document's connected component, and `kept` is true if that is its own id.

    Texts that are null or have no words get no shingles and no links. Null ids sort last. Duplicate rows each get
    the same result, other columns are ignored, and empty input returns no rows.
    """
    grouped = _group_documents(docs, min_percent, scheme)
    components = grouped.select(
        "doc.doc_id", "n_shingles", F.col("keeper.doc_id").alias("component_id")
    )
    return components.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    min_percent: int = 75,
    scheme: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component: the one with the minimum id, with all its columns."""
    canonical_keys = (
        _group_documents(docs, min_percent, scheme)
        .filter("doc = keeper")
        .select("doc")
        .distinct()
    )
    keyed = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    return (
        keyed.dropDuplicates(["doc"])
        .join(canonical_keys.hint("shuffle_hash"), "doc", "left_semi")
        .select("row.*")
    )


def _group_documents(
    docs: DataFrame, min_percent: int, scheme: CirculantMinHash
) -> DataFrame:
    """Return each row's key (`doc`), its `n_shingles`, and the key of its component's canonical document (`keeper`)."""
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be 1 to 100")
    texts = docs.select(document_key().alias("doc"), clean_text().alias("text"))
    schema = (
        f"doc {DOCUMENT_KEY}, n_shingles long, set_digest binary, buckets array<long>"
    )
    with IntermediateStore(docs.sparkSession) as store:
        sketches = store.save(
            map_slices(texts, partial(_sketch_documents, scheme), schema)
        )
        min_doc = F.min(F.struct(F.isnull("doc.doc_id").alias("no_id"), "doc")).alias(
            "first"
        )
        shingle_sets = (
            sketches.filter("n_shingles > 0")
            .groupBy("set_digest")
            .agg(min_doc, F.first("buckets").alias("buckets"))
        )
        nodes = store.save(
            shingle_sets.withColumn("node", F.monotonically_increasing_id())
        )

        members = store.save(_bucket_members(nodes))
        candidates = nodes.join(members.select("node").distinct(), "node").select(
            "node", "first.doc"
        )
        with_text = (
            apply_bloom_filter(texts, candidates, ["doc"])
            .join(candidates, "doc")
            .select("node", "text")
        )
        linker = _ComponentLinker(
            store, store.save(with_text.dropDuplicates(["node"])), min_percent, scheme
        )

        labelled = nodes.join(linker.labels(members), "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )
        canonical_keys = labelled.groupBy("label").agg(
            F.min("first")["doc"].alias("keeper")
        )
        canonical_by_digest = lookup_join(labelled, canonical_keys, "label").select(
            "set_digest", "keeper"
        )
        grouped = sketches.join(canonical_by_digest, "set_digest", "left")
        return materialize(
            grouped.select(
                "doc", "n_shingles", F.coalesce("keeper", "doc").alias("keeper")
            )
        )


def _sketch_documents(scheme: CirculantMinHash, batch: pa.RecordBatch) -> dict:
    shingle_sets = list(scheme.hashed_shingles(batch["text"]))
    buckets = scheme.buckets(
        np.stack([scheme.signature(shingles) for shingles in shingle_sets])
    )
    return {
        "doc": batch["doc"],
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "set_digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "buckets": pa.ListArray.from_arrays(
            lengths_to_offsets([scheme.bands] * len(shingle_sets)), buckets.ravel()
        ),
    }


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `node`, the bucket's `leader` and the node's `partner` for buckets with multiple nodes.

    A cluster's most representative node falls in the largest bucket of nearly every band, so leaders are chosen by
    the total size of their buckets. Windows are partitioned by node, so each holds at most one row per band.
    """
    banded = nodes.select("node", F.explode("buckets").alias("bucket"))
    collisions = lookup_join(
        banded, banded.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    node_window = Window.partitionBy("node")
    scored = collisions.withColumn("company", F.sum("count").over(node_window))
    leaders = scored.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("leader")
    )
    partner = F.mode(F.nullif("leader", "node"), deterministic=True).over(node_window)
    return lookup_join(scored, leaders, "bucket").select(
        "bucket", "node", "leader", partner.alias("partner")
    )


@dataclass(frozen=True)
class _ComponentLinker:
    """Builds connected components over `texts` (`node`, `text`). Nodes known to be connected share a `label`."""

    steps: IntermediateStore
    texts: DataFrame
    min_percent: int
    scheme: CirculantMinHash

    def labels(self, members: DataFrame) -> DataFrame:
        """Return the final component `label` of every `node` that shares a bucket."""
        candidate_pairs = (
            members.dropna().select("node", F.col("partner").alias("other")).distinct()
        )
        labels = self._merged(
            self.texts.select("node", F.col("node").alias("label")), candidate_pairs
        )
        buckets = (
            members.join(labels, "node")
            .groupBy("bucket")
            .agg(
                _has_multiple_values("label").alias("mixed"),
                (
                    (F.count("*") == 2)
                    & F.bool_or(F.col("leader").eqNullSafe(F.col("partner")))
                ).alias("compared"),
            )
        )
        unresolved = (
            lookup_join(members, buckets.filter("mixed and not compared"), "bucket")
            .select("node")
            .distinct()
        )
        texts, count = self.steps.save_measuring(
            self.texts.join(unresolved, "node").join(labels, "node"), F.count("*")
        )
        return self._search(self._rare_shingles(texts), labels) if count else labels

    def _rare_shingles(self, texts: DataFrame) -> DataFrame:
        """Return prefix-filtered shingle postings for each node.

        A shingle is kept if it could be the rarest one the node shares with a similar node in another component.
        `rest` counts the node's cross-component shingles from that one onward, an upper bound on the overlap.
        """
        schema = "node long, label long, size long, shingle long"
        postings = self.steps.save(
            map_slices(texts, partial(_build_shingle_postings, self.scheme), schema)
        )
        stats = postings.groupBy("shingle").agg(
            F.count("*").alias("count"), _has_multiple_values("label").alias("mixed")
        )
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("count"), "shingle"
        )
        shared_postings = lookup_join(postings, stats.filter("mixed"), "shingle")
        ranked = shared_postings.withColumn(
            "rest", F.row_number().over(frequency_window)
        )
        return ranked.filter(
            100 * F.col("rest") >= self.min_percent * F.col("size")
        ).drop("count", "mixed")

    def _search(self, postings: DataFrame, labels: DataFrame) -> DataFrame:
        """Merge all linked components, comparing only nodes that appear in the same shingle's posting list.

        Each pass samples nodes outside each list's largest component, compares them with the list's other components
        and removes them. The sample size grows geometrically, so similar nodes merge before many are compared.
        """
        num_probes = PROBES
        while True:
            label_stats = postings.groupBy("shingle", "label").agg(
                F.count("*").alias("count"), F.min("size").alias("size")
            )
            shingle_stats = label_stats.groupBy("shingle").agg(
                F.max(F.struct("count", "label"))["label"].alias("largest"),
                (F.sum("count") - F.max("count")).alias("outsiders"),
                F.min("size").alias("least_size"),
            )
            active = lookup_join(
                postings, shingle_stats.filter("outsiders > 0"), "shingle"
            )
            active = active.filter(
                self._suffices(F.col("rest"), F.col("size") + F.col("least_size"))
            )
            is_eligible = F.col("label") != F.col("largest")
            is_sampled = (
                F.pmod(F.xxhash64("node", F.lit(num_probes)), F.lit(2**40))
                / 2**40
                * F.col("outsiders")
                < num_probes
            )
            postings, (num_sampled, num_pending) = self.steps.save_measuring(
                active.select(
                    "shingle",
                    "node",
                    "label",
                    "size",
                    "rest",
                    "largest",
                    (is_eligible & is_sampled).alias("probe"),
                ),
                F.array(F.count_if("probe"), F.count_if(is_eligible & ~F.col("probe"))),
            )
            postings = postings.drop("largest")
            if num_sampled:
                labels = self._merged(labels, self._probe_pairs(postings))
            if not num_pending:
                return labels
            postings = (
                postings.filter("not probe").drop("probe", "label").join(labels, "node")
            )
            num_probes = num_probes * PROBES

    def _probe_pairs(self, postings: DataFrame) -> DataFrame:
        probes = postings.filter("probe").select(
            "shingle", F.struct("node", "label", "size", "rest").alias("other")
        )
        pairs = salted_join(postings, probes, "shingle", ["node"]).filter(
            "label != other.label"
        )
        candidates = pairs.filter(
            self._suffices(
                F.least("rest", "other.rest"), F.col("size") + F.col("other.size")
            )
        )
        endpoints = F.least("node", "other.node").alias("node"), F.greatest(
            "node", "other.node"
        ).alias("other")
        return candidates.select(*endpoints).distinct()

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        return 100 * overlap >= self.min_percent * (total_size - overlap)

    def _merged(self, labels: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify each (`node`, `other`) candidate pair and merge the component labels of those that are similar."""
        with_text = self.steps.save(pairs).join(self.texts, "node")
        text_pairs = salted_join(
            with_text, self.texts.toDF("other", "other_text"), "other", ["node"]
        )
        similar = map_slices(
            text_pairs,
            partial(_filter_similar_pairs, self.scheme, self.min_percent),
            "node long, other long",
        )
        links, count = self.steps.save_measuring(similar, F.count("*"))
        if not count:
            return labels
        edges = links.join(labels.toDF("node", "source"), "node").join(
            labels.toDF("other", "target"), "other"
        )
        label_mapping = component_labels(
            edges.select("source", "target").distinct(), self.steps
        )
        relabelled = labels.join(label_mapping.toDF("label", "merged"), "label", "left")
        return self.steps.save(
            relabelled.select("node", F.coalesce("merged", "label").alias("label"))
        )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _build_shingle_postings(scheme: CirculantMinHash, batch: pa.RecordBatch) -> dict:
    shingle_sets = list(scheme.hashed_shingles(batch["text"]))
    sizes = [len(shingles) for shingles in shingle_sets]
    repeated = {
        name: np.repeat(batch[name].to_numpy(), sizes) for name in ("node", "label")
    }
    return repeated | {
        "size": np.repeat(sizes, sizes),
        "shingle": np.concatenate(shingle_sets).view(np.int64),
    }


def _filter_similar_pairs(
    scheme: CirculantMinHash, min_percent: int, batch: pa.RecordBatch
) -> dict:
    # Pairs arrive sorted by `other`, so its shingle set is built once and reused for all of its pairs.
    cached_shingles = lru_cache(maxsize=1)(scheme.shingles)

    def is_similar(text: pa.Scalar, other_text: pa.Scalar) -> bool:
        left = scheme.shingles(bytes(text.as_buffer()))
        right = cached_shingles(bytes(other_text.as_buffer()))
        overlap = len(left & right)
        return 100 * overlap >= min_percent * (len(left) + len(right) - overlap)

    mask = list(map(is_similar, batch["text"], batch["other_text"]))
    return {name: batch[name].filter(mask) for name in ("node", "other")}
