"""Tests that run the corpus jobs against the sample tables."""

import math
import re
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallygate.llm import jobs, jobs_sql
from tallygate.llm.tokens import Encoding, vocabulary_path
from tests.llm.support import reference_token_ids
from tests.support import to_multiset, get_executed_plan, run_sql

REFERENCE_SQL_BY_JOB = {
    jobs.near_duplicates: jobs_sql.NEAR_DUPLICATES,
    jobs.benchmark_contamination: jobs_sql.BENCHMARK_CONTAMINATION,
    jobs.repeated_lines: jobs_sql.REPEATED_LINES,
    jobs.page_archives: jobs_sql.PAGE_ARCHIVES,
    jobs.exact_duplicates: jobs_sql.EXACT_DUPLICATES,
}


def read(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet")).sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def compute_crc32(token_ids: list[int]) -> int:
    return zlib.crc32(
        b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
    )


def assign_fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, small_sample, job):
    actual = job(spark, small_sample).toArrow()
    expected = run_sql(REFERENCE_SQL_BY_JOB[job], small_sample)
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)


def test_token_shards_match_reference_tokenizer(spark, small_sample):
    texts = read(small_sample, "documents", "text")
    encoding = Encoding(vocabulary_path("byte_bpe_50k.json"), 2)
    expected, offset = [], 0
    for doc_id, ids in zip(texts, reference_token_ids(texts.values(), encoding)):
        expected.append((doc_id, offset, len(ids), compute_crc32(ids)))
        offset += len(ids)
    assert sorted(jobs.token_shards(spark, small_sample).collect()) == expected


def test_packing_preserves_all_chunks_and_is_near_optimal(spark, medium_sample):
    texts = read(medium_sample, "documents", "text")
    encoding = Encoding(vocabulary_path("word_bpe_49k.json"), 1)
    expected = [
        (
            doc_id,
            index,
            start,
            len(ids[start : start + 4096]),
            compute_crc32(ids[start : start + 4096]),
        )
        for doc_id, ids in zip(texts, reference_token_ids(texts.values(), encoding))
        for index, start in enumerate(range(0, len(ids), 4096))
    ]
    chunks = jobs.pack_sequences(spark, medium_sample).collect()
    assert sorted(chunk[:5] for chunk in chunks) == expected
    min_sequences = math.ceil(sum(chunk.length for chunk in chunks) / 4096)
    assert len({chunk.sequence_id for chunk in chunks}) <= min_sequences + 1


def test_detects_toxicity_in_held_out_documents(spark, medium_sample):
    labels = read(medium_sample, "labels", "toxic")
    rows = jobs.score_toxicity(spark, medium_sample).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id) == 0) and 0 <= row.score <= 1
        for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    confusion = Counter((labels[row.doc_id], row.predicted) for row in eval_rows)
    assert (
        confusion[1, 1] >= 2 * confusion[1, 0]
        and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )


def test_unigram_baseline_uses_only_training_documents(spark, small_sample):
    tokens = {
        doc_id: [*text.encode().lower().split(), b""]
        for doc_id, text in read(small_sample, "documents", "text").items()
    }
    train_counts = Counter(
        token for id_ in tokens if assign_fold(id_) != 1 for token in tokens[id_]
    )
    smoothed_total = train_counts.total() + 0.5 * (len(train_counts) + 1)
    rows = jobs.score_document_likelihoods(spark, small_sample).collect()
    assert len(rows) == len(tokens)
    for row in rows:
        counts = [train_counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            assign_fold(row.doc_id) == 1,
            len(counts),
            sum(map(bool, counts)),
            train_counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in counts)
        )
        assert -math.inf < row.score < 0


@pytest.mark.parametrize("job", [jobs.benchmark_contamination, jobs.url_verdicts])
def test_row_level_jobs_do_not_shuffle(spark, small_sample, job):
    assert not re.search(r"\bExchange", get_executed_plan(job(spark, small_sample)))
