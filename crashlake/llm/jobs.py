"""Jobs over the tables ``documents``, ``pages``, ``embeddings`` and ``benchmark`` of one folder.

Each job has the signature ``job(spark, data_dir) -> DataFrame``, runs one operator over the whole
table and returns one row per input row unless it says otherwise.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.config import run_folder
from crashlake.llm.centroids import cluster_vectors
from crashlake.llm.decontamination import find_benchmark_passages
from crashlake.llm.exact_copies import group_exact_copies
from crashlake.llm.languages import identify_language, learn_languages
from crashlake.llm.mixing import mix_sources
from crashlake.llm.page_text import learn_pages, main_text
from crashlake.llm.personal_data import KINDS, personal_data_spans
from crashlake.llm.quality import learn_quality, quality_score
from crashlake.llm.repeated_passages import remove_repeated_passages
from crashlake.llm.sharding import number_in_shards, place_documents, record_bytes
from crashlake.llm.similar_documents import similar_groups
from crashlake.llm.storage import store
from crashlake.llm.top_vectors import top_vectors

CHECKED_KINDS = KINDS[:4]  # the kinds with a fixed pattern


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _of_kinds(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the spans with a fixed pattern, and all spans."""
    found = _table(spark, data_dir, "documents").select("doc_id", personal_data_spans(F.col("text")).alias("found"))
    checked = _of_kinds("found", *CHECKED_KINDS)
    return found.select(
        "doc_id", *(F.size(_of_kinds("found", kind)).cast("long").alias(f"n_{kind}") for kind in CHECKED_KINDS),
        F.sha2(_listed(checked), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"),
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mix_sources(_table(spark, data_dir, "documents"))


def find_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and benchmark item of which it holds a passage."""
    return find_benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's main language. A quarter of the documents, by ID, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = _table(spark, data_dir, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = learn_languages(documents.where("not held_out"))
    found = documents.select("doc_id", "held_out", identify_language(spark, model, F.col("text")).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.languages", "found.shares",
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies."""
    return similar_groups(_table(spark, data_dir, "documents"))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier document, and a digest of the words that stay."""
    kept = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard, out of eight with nearly equal bytes, and its place there."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    placed = place_documents(documents).select(
        "doc_id", record_bytes(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "virtual_slot", "map_version",
    )
    placed = number_in_shards(store(placed, run_folder(spark, "placed"), "documents"), ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def cluster_all_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's cluster and distance, with the sum of distances per cluster and over all, and a digest of the centroid."""
    assigned, centroids = cluster_vectors(_table(spark, data_dir, "embeddings"))
    assigned = store(assigned, run_folder(spark, "clusters"), "assigned")
    digests = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in centroids]
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # one row per centroid
    inertia = sum(x.cluster_inertia for x in sums)
    clusters = spark.createDataFrame(
        [(x.cluster, x.cluster_inertia, inertia, digests[x.cluster]) for x in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def group_equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of those with the same text, and a digest of every text."""
    return group_exact_copies(_table(spark, data_dir, "documents"), digest_all=True)


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text(spark, learn_pages(pages), F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being good text, and whether to keep it."""
    documents = _table(spark, data_dir, "documents")
    scored = documents.select("doc_id", quality_score(spark, learn_quality(documents), F.col("text")).alias("quality_score"))
    return scored.withColumn("keep", F.col("quality_score") >= 0.5)
