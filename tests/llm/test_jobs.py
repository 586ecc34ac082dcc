"""Jobs over stored tables and the five-stage pipeline, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

import corpus_pipeline
from crashlake.llm import jobs

VOCABULARY = {
    "en": "the of and to in is that for with was his they this have from one had word but what all were when your can said there use each which she how their will other about out many then them these some her would make like him into time has look two more write see number way could people".split(),
    "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie einem einen so zum war haben nur oder aber vor zur bis mehr durch man sein wurde sei".split(),
}


def prose(seed: int, lang: str = "en", n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with columns that clash with names the operators use."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [(prose(i, "de" if i % 3 == 0 else "en"), "de" if i % 3 == 0 else "en") for i in range(40)]
    near = prose(1).split()
    item = prose(500, n=25)
    texts += [(" ".join(near[:-1] + ["changed"]), "en"), (f"{prose(600)} {item} {prose(601)}", "en"), (None, None), ("123 456", None)]
    rows = [(i, text, lang, f"s{i % 2}", len(text or ""), "a", "b", "c") for i, (text, lang) in enumerate(texts)]
    rows.append((None, prose(700), "en", None, 9, "a", "b", "c"))
    schema = "doc_id long, text string, lang string, source string, n_chars int, copies string, copy string, component_id string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_pipeline_drops_what_its_stages_reject(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    kept = {x.doc_id for x in found.collect()}
    assert not kept & {40, 41, 42, 43}  # a near copy, a benchmark passage, no text, no letter
    assert {x.source for x in found.collect()} == {"s0", "s1", None}
    assert found.columns[: len(docs.columns)] == docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).schema.names == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_filtering_stages_keep_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = set(range(40)) | {None}
    for gone, (_, stage) in zip(({42, 43}, {40}, {41}), corpus_pipeline.STAGES):
        kept = {x.doc_id for x in stage(spark, docs, folder).collect()}
        assert clean <= kept and not kept & gone


def test_job_digests_match_the_texts(spark, folder):
    texts = {x.doc_id: x.text or "" for x in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    shards = jobs.shard_documents(spark, folder).collect()
    assert {(x.doc_id, x.size, x.text_crc32) for x in shards} == {(i, len(x.encode()) + 1, zlib.crc32(x.encode())) for i, x in texts.items()}
    copies = jobs.group_equal_documents(spark, folder).collect()
    assert {(x.doc_id, x.text_sha256) for x in copies} == {(i, hashlib.sha256(x.lower().encode()).hexdigest()) for i, x in texts.items()}
    languages = jobs.identify_document_languages(spark, folder).collect()
    assert {x.doc_id for x in languages if x.held_out} == {i for i in texts if i is not None and zlib.crc32(str(i).encode()) % 4 == 2}
    kept = {x.doc_id: x for x in jobs.cut_repeated_passages(spark, folder).collect()}
    assert kept[0].n_removed == 0 and kept[0].kept_sha256 == hashlib.sha256(texts[0].encode()).hexdigest()
