"""Queries that run each corpus operator over a full table in a data directory and return compact, comparable results.

The tables are ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

import hashlib
import itertools
import logging
import os
from collections.abc import Iterator
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from tillwise.errors import SettingError
from tillwise.llm import (
    bpe,
    chat,
    credentials,
    decontamination,
    jaccard,
    language,
    licenses,
    neighbours,
    urls,
)
from tillwise.llm.surrogates import replace_personal_data
from tillwise.sources.tables import inline_table, table_path

logger = logging.getLogger(__name__)

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Spark config key for the secret used to generate PII surrogates. With the public default, anyone can reproduce them.
KEY_SETTING = "spark.tillwise.surrogates.secret"
PUBLIC_KEY = "public key for trials"

# Explicit URL rules as (host, path, verdict).
LISTED_URL_RULES = (
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
)

_DIGEST_BATCH_SIZE = 1000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret for PII surrogates, falling back to the public default with a warning."""
    key = spark.conf.get(KEY_SETTING, PUBLIC_KEY)
    if key == PUBLIC_KEY:
        logger.warning(
            "Anyone can replay these surrogates. Set %s to a key of your own.",
            KEY_SETTING,
        )
    return key


def load_multilingual_codec(tokenizer_dir: str | None = None) -> bpe.BytePairCodec:
    """Load the multilingual BPE codec from ``tokenizer_dir``, or else the ``TOKENIZER_DIR`` environment variable."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise SettingError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return bpe.BytePairCodec.from_file(Path(vocab_dir, VOCABULARY_FILE))


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and count the replaced mentions."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark), count_col="n_replaced")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark passages, with the number of matched items and the longest match in words."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.flag_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree at 85% Jaccard similarity over four-word shingles."""
    return jaccard.find_similarity_components(
        read_corpus_table(spark, data_dir, "documents"), width=4, percent=85
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts and a digest of pattern matches, all spans, and the maximum log-odds."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned_docs = credentials.find_secrets(
        docs, credentials.learn_formats(credentials.label_tokens(docs))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    return scanned_docs.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in credentials.SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*credentials.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        array_max("secrets.log_odds").alias("log_odds"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize licenses per document: mention positions, all labels, and the highest notice coverage (0 if none)."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    mentions = F.filter("licenses", lambda match: ~match["is_notice"])
    notices = F.filter("licenses", lambda match: match["is_notice"])
    return licenses.find_licenses(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["first_word"]).alias("first_word"),
        array_max(mentions["first_word"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max(notices["coverage"]), lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using the listed rules, falling back to rules mined from the pages of labelled documents.

    Pages join to documents on the last number in the URL path. Toxic or low-quality documents are labelled as blocked.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(urls.extract_path(col("url")), r"/(\d+)\D*$", 1).try_cast(
        "long"
    )
    should_block = (col("toxic") == 1) | (col("quality") == 0)
    verdict = (
        when(should_block, urls.BLOCK).when(~should_block, urls.ALLOW).alias("verdict")
    )
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", verdict)
    mined_rules = urls.mine_url_rules(
        pages.withColumn("doc_id", doc_id).join(labels, "doc_id")
    )
    listed_rules = inline_table(
        spark, "host string, path string, verdict string", LISTED_URL_RULES
    )
    return urls.classify_urls(pages, listed_rules, mined_rules).drop("url")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and span count, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = language.identify_languages(
        docs.select("doc_id", "text"),
        language.train_language_model(docs.filter(~is_held_out)),
    )
    num_spans = size("lang_spans").cast("long").alias("n_spans")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", num_spans
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    round_trip = (
        load_multilingual_codec(tokenizer_dir)
        .round_trip("text", packed=True)
        .alias("both")
    )
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", round_trip)
        .select(
            "doc_id",
            (length("both.ids") / 4).cast("long").alias("n_tokens"),
            *(
                sha2(f"both.{name}", 256).alias(f"{name}_sha256")
                for name in ("ids", "decoded")
            ),
        )
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th vector, with the calibrated leaf visit count and its recall."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    queries = vectors.filter(col("vec_id") % 50 == 0)
    calibration = neighbours.calibrate(index, queries, k=5)
    results = neighbours.nearest_neighbours(
        index, queries, k=5, num_visits=calibration.num_visits
    )
    return results.withColumns(
        {name: lit(value) for name, value in calibration._asdict().items()}
    )


def chat_round_trip(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations, parse the windows back, and return counts and digests of each one's turns and targets.

    Digests require each conversation's windows in order. They are hashed incrementally, so a whole conversation
    never has to be held in memory.
    """
    codec = load_multilingual_codec(tokenizer_dir)
    windows = chat.parse_windows(
        chat.format_conversations(
            turns, lambda text: size(codec.encode(text)), in_order=True
        )
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    digest_inputs = windows.select(
        col("conv_id").cast("long"),
        size("turns").alias("n_turns"),
        array_join(lines, "").alias("turns"),
        array_join("targets", "").alias("loss"),
        length("text").alias("formatted_chars"),
    )
    base_schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string"
    return digest_inputs.mapInArrow(
        _iter_digest_batches, f"{base_schema}, formatted_chars bigint, n_windows bigint"
    )


def _iter_digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    windows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
    digests = itertools.starmap(
        _digest_conversation, itertools.groupby(windows, itemgetter("conv_id"))
    )
    while rows := list(itertools.islice(digests, _DIGEST_BATCH_SIZE)):
        batch = pa.RecordBatch.from_pylist(rows)
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _digest_conversation(conv_id: int | None, windows: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    num_turns = loss_chars = formatted_chars = num_windows = 0
    for window in windows:
        turns_hash.update(window["turns"].encode())
        loss_hash.update(window["loss"].encode())
        num_turns += window["n_turns"]
        loss_chars += len(window["loss"])
        formatted_chars += window["formatted_chars"]
        num_windows += 1
    return {
        "conv_id": conv_id,
        "n_turns": num_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "n_windows": num_windows,
    }
