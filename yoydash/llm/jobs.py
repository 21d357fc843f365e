"""One function of (spark, folder) for each corpus operator, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yoydash.llm.knn_join import top_inner_products
from yoydash.llm.language_crf import predict_languages, train_languages
from yoydash.llm.language_model import score_texts
from yoydash.llm.lexical_search import rank_documents
from yoydash.llm.line_dedup import remove_repeated_lines
from yoydash.llm.mixing import mix_sources
from yoydash.llm.packing import pack_documents
from yoydash.llm.piece_tokens import decode_ids, encode_texts
from yoydash.llm.simhash import near_duplicates
from yoydash.llm.url_filter import UrlRule, judge_urls
from yoydash.llm.whitening import whiten
from yoydash.sources.tables import read_table

#: Path rules of the crawl: a host with its subdomains and the start of the path.
CRAWL_RULES = [
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
]


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(folds: int) -> Column:
    """A document's fold, from the check sum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; fold 2 of 7 is held out from training."""
    docs = read_table(spark, folder, "documents")
    return (score_texts(docs, fold(7) != 2)
            .select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl keeps each page, by the rules or else by its address template."""
    return judge_urls(read_table(spark, folder, "pages"), CRAWL_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; fold 2 of 4 is held out from training."""
    docs = read_table(spark, folder, "documents")
    predicted = predict_languages(docs, train_languages(docs, fold(4) != 2))
    return predicted.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "shares")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path())


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document or place already has."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training mix takes from each document."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item, to find leaked test material."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again, to compare tokenized copies of a corpus."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_ids(encode_texts(read_table(spark, folder, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def white_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of all embeddings along their first four principal components, with unit variance."""
    return whiten(read_table(spark, folder, "embeddings"))
