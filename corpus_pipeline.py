"""From raw documents to token records for training: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve the input schema, including any extra columns, and
every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ringledger.llm import queries
from ringledger.llm.decontamination import drop_contaminated
from ringledger.llm.mixing import mix_documents
from ringledger.llm.quality import drop_low_quality
from ringledger.llm.simhash import drop_near_duplicates
from ringledger.llm.token_records import write_token_records
from ringledger.llm.tokenization import Vocabulary
from ringledger.session import build_session
from ringledger.sources.workspace import ScratchSpace, materialise, new_run_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    Classification depends only on the text, so duplicates get the same result. Null and blank texts are dropped.
    """
    return drop_low_quality(docs, queries.quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` (nulls last) in each SimHash group.

    Exact duplicate rows are removed too. Null and blank texts form a single group.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and blank texts are kept."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its exact word budget.

    A document appears once per epoch, and one document per source may be truncated. A null source
    is treated as a separate source, and a null text counts as zero words.
    """
    return mix_documents(docs, queries.MIX_RECIPE)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a record of token ids for every row, including duplicates, and read the records back.

    A null text is encoded as just the end token, and rows with a null ``doc_id`` are written last.
    """
    output_path = output_dir or new_run_path(spark, "tokens")
    return write_token_records(docs, output_path, Vocabulary(spark)).read(
        with_ids=False
    )


STAGES = [
    ("quality_filter", filter_quality),
    ("simhash_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing to ``output_dir`` or the shared directory.

    Each stage's output is checkpointed to Parquet, so losing an executor only reruns one task of
    one stage. Each checkpoint is deleted as soon as the next one is complete.
    """
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for _, stage in preprocessing_stages:
            docs = scratch.advance(docs, stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir, output_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token records")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    args = parser.parse_args()
    records = run(build_session(args.master), args.data, args.output)
    record_count, token_count = records.selectExpr(
        "count(*)", "zeroifnull(sum(n_tokens))"
    ).first()
    print(f"wrote {record_count} records with {token_count} tokens to {args.output}")


if __name__ == "__main__":
    main()
