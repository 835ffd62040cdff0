"""Jobs that run each corpus operator on its full input table with production settings.

Every job takes ``(spark, data_dir)`` and returns row-level results. Large outputs are represented
by a digest so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.llm.decontamination import find_benchmark_overlaps
from tallygate.llm.exact_dedup import find_exact_duplicate_groups
from tallygate.llm.line_dedup import dedup_lines
from tallygate.llm.lm_scoring import SubwordModel, WordCounts
from tallygate.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from tallygate.llm.packing import PackingResult, pack_documents
from tallygate.llm.tables import Corpus
from tallygate.llm.token_shards import TokenShards
from tallygate.llm.tokens import Encoding, vocabulary_path
from tallygate.llm.toxicity import ToxicityModel
from tallygate.llm.url_filter import ALLOW, BLOCK, Rule, UrlFilter, apply_rules
from tallygate.llm.warc import read_warc, resolve_revisits, write_warc
from tallygate.storage import resolve_output_folder

SEQUENCE_TOKENS = 4096
URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
_TOXICITY_TEST_FOLD = 0
_LIKELIHOOD_TEST_FOLD = 1


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by 3-word shingle Jaccard similarity >= 0.85, keeping the smallest id."""
    similarity = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicate_groups(Corpus(spark, data_dir).documents, similarity)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word-level 10-gram overlap with the benchmark."""
    corpus = Corpus(spark, data_dir)
    return find_benchmark_overlaps(corpus.documents, corpus.benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block pages by URL rule, falling back to a model trained on rule-labelled URLs."""
    pages = Corpus(spark, data_dir).pages.select("page_id", "url")
    classified_df = UrlFilter.fit(apply_rules(pages, URL_RULES)).judge(pages, URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels for testing."""
    corpus = Corpus(spark, data_dir)
    scored_df = train_toxicity_model(corpus).score(
        corpus.documents.select("doc_id", "text")
    )
    return scored_df.select(
        "doc_id",
        _in_fold(_TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with Jaccard similarity >= 0.8 to an earlier line in the corpus."""
    return dedup_lines(Corpus(spark, data_dir).documents.select("doc_id", "text"))


def token_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tokenised corpus as wavelet-matrix shards and read back per-document summaries."""
    encoding = Encoding(vocabulary_path("byte_bpe_50k.json"), end_id=2)
    shards = TokenShards(resolve_output_folder(spark, output_dir))
    stored_df = shards.write(Corpus(spark, data_dir).documents, encoding).documents()
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages as Zstandard WARC files and read back per-page summaries."""
    folder = resolve_output_folder(spark, output_dir)
    write_warc(Corpus(spark, data_dir).pages, folder)
    return resolve_revisits(read_warc(folder))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical texts, keeping the one with the largest id."""
    return find_exact_duplicate_groups(
        Corpus(spark, data_dir).documents, keep="largest"
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all documents into training sequences and return each chunk's placement."""
    return pack_for_training(Corpus(spark, data_dir).documents).pieces().drop("ids")


def score_document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a subword model and a word baseline, trained on an 80% split."""
    held_out = _in_fold(_LIKELIHOOD_TEST_FOLD).alias("held_out")
    documents = Corpus(spark, data_dir).documents.select("doc_id", held_out, "text")
    counts = WordCounts.of(documents.filter("NOT held_out"))
    model = SubwordModel.from_vocabulary(
        vocabulary_path("piece_bpe_32k.model")
    ).adapted_to(counts)
    train_tokens = F.lit(counts.tokens).cast("bigint").alias("train_tokens")
    return counts.score(model.score(documents)).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def train_toxicity_model(corpus: Corpus) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the test fold."""
    return ToxicityModel.fit(
        corpus.documents, corpus.labels.filter(~_in_fold(_TOXICITY_TEST_FOLD))
    )


def pack_for_training(documents: DataFrame) -> PackingResult:
    """Pack documents using the training vocabulary and sequence length."""
    encoding = Encoding(vocabulary_path("word_bpe_49k.json"), end_id=1)
    return pack_documents(documents, encoding, SEQUENCE_TOKENS)


def _in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, one of five folds. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)
