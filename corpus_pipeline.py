"""Five-stage pipeline from raw documents to token ids. Each stage consumes the full output of the previous one.

Each stage takes the Spark session, the current documents and the data directory. All but the last preserve the input
columns, including any extra ones. Empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tillwise.llm import decontamination, jaccard, language, surrogates
from tillwise.llm.columns import sanitize_utf8
from tillwise.llm.queries import (
    load_multilingual_codec,
    read_corpus_table,
    get_surrogate_key,
)
from tillwise.scratch import spool
from tillwise.session import build_session
from tillwise.sources.tables import save_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and keep documents at least 50% in one known language.

    Documents whose text is null, empty or has no letters are dropped. A null ``lang`` does not exclude a document.
    """
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per connected component at 80% Jaccard similarity of five-word shingles."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the data directory's benchmark table."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars``. No documents are dropped."""
    pseudonymized_df = surrogates.replace_personal_data(docs, get_surrogate_key(spark))
    return pseudonymized_df.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode back to the text)."""
    codec_result = load_multilingual_codec().round_trip("text")
    round_trips = codec_result["decoded"] == sanitize_utf8("text").cast("binary")
    num_tokens = size(codec_result["ids"]).cast("long")
    return docs.withColumns(
        {
            "token_ids": codec_result["ids"],
            "n_tokens": num_tokens,
            "round_trips": round_trips,
        }
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spool(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a data folder, and write its result as the table ``tokens``."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir")
    args = parser.parse_args()
    save_table(
        run(build_session("corpus-pipeline"), args.data_dir), args.output_dir, "tokens"
    )


if __name__ == "__main__":
    main()
