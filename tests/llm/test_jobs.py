"""The corpus jobs over stored tables: columns, splits and digests, on made-up documents with odd rows."""

import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from pennant.llm import jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, score string, kept string"


def prose(seed, n):
    """Invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiounrst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def store(spark, folder, texts, labels=()):
    docs = [(i, t, "en", "s", len(t or ""), "x", "y") for i, t in texts]
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts():
    found = [(i, prose(i, 60) + (" zorgle" if i % 3 == 0 else "") + (" ##" * 40 if i % 2 else "")) for i in range(240)]
    return [*found, (500, None), (501, ""), (502, prose(3, 60)), (503, " " + prose(3, 60)), (None, "no id")]


def labels(texts, held_out):
    """Made-up labels; those of held-out rows are turned round."""
    return [(i, int((i % 2 == 0) != held_out(i)), int((i % 3 == 0) != held_out(i))) for i, _ in texts[:240]]


@pytest.mark.parametrize("name,parts,rest,column", [("toxicity_scores", 4, 2, 2), ("quality_scores", 5, 0, 1)])
def test_scores_never_learn_from_held_out_rows(spark, texts, tmp_path, name, parts, rest, column):
    def held_out(i):
        return zlib.crc32(b"" if i is None else str(i).encode()) % parts == rest
    job, scores = getattr(jobs, name), []
    for k, turned in enumerate((held_out, lambda i: False)):
        found = job(spark, store(spark, tmp_path / str(k), texts, labels(texts, turned)))
        assert found.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
        rows = found.collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert r.held_out == held_out(r.doc_id) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
        scores.append({r.doc_id: round(r.score, 6) for r in rows})
    assert scores[0] == scores[1]
    right = [(r.predicted == true[column]) for r in rows if r.held_out for true in labels(texts, lambda i: False) if true[0] == r.doc_id]
    assert sum(right) > 0.9 * len(right) > 30


def test_exact_duplicates_and_repeats_list_every_document(spark, texts, tmp_path):
    folder = store(spark, tmp_path, texts)
    squeezed = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in texts}
    found = jobs.exact_duplicates(spark, folder)
    assert found.columns[:5] == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    by_text = {}
    for i, t in texts:
        by_text.setdefault(squeezed[i], []).append((-len(t or ""), i))
    for r in found.collect():
        group = by_text[squeezed[r.doc_id]]
        keep = min(group)[1] if len(group) > 1 else group[0][1]
        assert tuple(r)[1:] == (keep, len(group), r.doc_id == keep, hashlib.sha256(squeezed[r.doc_id].encode()).hexdigest())
    passages = jobs.unrepeated_documents(spark, folder)
    assert passages.columns[:5] == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    for r in passages.collect():
        text = dict(texts)[r.doc_id] or ""
        assert r.n_bytes == len(text.encode()) and r.n_removed == len(text.encode()) - len(r.text.encode())
        assert r.kept_sha256 == hashlib.sha256(r.text.encode()).hexdigest() and (r.n_removed > 0) == (r.n_spans > 0)


def test_token_files_cover_the_corpus(spark, texts, tmp_path):
    found = jobs.stored_tokens(spark, store(spark, tmp_path, texts))
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    rows = found.orderBy("start").collect()
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:k]) for k in range(len(rows))] and len(rows) == len(texts)
    empty = zlib.crc32((2).to_bytes(4, "little"))
    assert {r.doc_id for r in rows if r.ids_crc32 == empty and r.n_tokens == 1} == {500, 501}


def test_jobs_accept_empty_tables(spark, tmp_path):
    folder = store(spark, tmp_path, [])
    for name in ("pack_documents", "exact_duplicates", "near_duplicates", "toxicity_scores", "secret_scan", "quality_scores",
                 "unrepeated_documents", "mixed_documents", "quality_rule_verdicts", "stored_tokens"):
        assert getattr(jobs, name)(spark, folder).count() == 0, name
