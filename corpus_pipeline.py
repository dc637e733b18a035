"""Turn raw documents into packed training sequences: quality filtering, line dedup, near dedup, mixing and packing.

Each stage takes a session, the previous stage's output and the source directory. Every stage except the last returns
documents, with ``n_chars`` recomputed wherever text was removed.
"""

import argparse
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmart.llm.line_chunks import remove_repeated_chunks
from campusmart.llm.mixing import mix_sources, mixture_report
from campusmart.llm.near_duplicates import drop_near_duplicates
from campusmart.llm.packing import assemble_sequences
from campusmart.llm.quality import apply_quality_rules
from campusmart.llm.queries import (
    MIXTURE,
    SEQUENCE_LENGTH,
    build_packing_manifest,
    read_table,
    prepare_mixing_input,
)
from campusmart.session import build_session
from campusmart.sources.scratch import save, new_scratch_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Upsampling would reintroduce duplicates, so by default the mixture only downsamples overrepresented domains.
SINGLE_PASS_MIXTURE = replace(MIXTURE, corpus_share=None, max_epochs=1)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that fail the quality rules.

    Null and empty texts are rejected. Null or duplicate ids, null sources and duplicate rows get no special handling.
    In every stage, long texts are not truncated, extra columns are dropped and empty input produces empty output.
    """
    return _to_documents(
        apply_quality_rules(docs.select(DOCUMENT_COLUMNS)).filter("kept")
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove multi-line chunks that already occur earlier in the corpus, and drop documents left blank as a result.

    Unmodified documents are kept, even if their text is null or empty. Rows with a null id are ordered last, and
    duplicate rows have the same lines removed. Long texts simply produce more chunks.
    """
    deduped = remove_repeated_chunks(docs.select(DOCUMENT_COLUMNS))
    return _to_documents(
        deduped.filter((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S"))
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, collapsing duplicate rows to one.

    Null and empty texts form a single cluster. A row with a null id is kept only if all ids in its cluster are null.
    Long texts are sketched and aligned without truncation.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_to_weights(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    tokens: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Sample whole documents without replacement to fill a budget of ``tokens``, by domain, language and source.

    A domain's shortfall is redistributed to the other domains. Without a budget, overrepresented domains are
    downsampled and at least 75% of the tokens are retained. Target and actual token counts per domain are written to
    ``mixture`` in ``output_dir``.

    Texts with no tokens are dropped. A null language or source gets the default weight, and rows with the same source,
    language and id are kept or dropped together. The document that crosses a budget is kept in full, however long.
    """
    mixing_input = prepare_mixing_input(
        docs.select(DOCUMENT_COLUMNS), *DOCUMENT_COLUMNS
    )
    config = replace(SINGLE_PASS_MIXTURE, tokens=tokens)
    mixed = mix_sources(mixing_input, config)
    if output_dir:
        mixture_report(mixing_input, mixed, config).write.parquet(
            f"{output_dir}/mixture.parquet"
        )
    return mixed.select(DOCUMENT_COLUMNS)


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the manifest of each document piece's position, and write the ``sequences`` to ``output_dir`` if given.

    Every row is packed regardless of its id. A null or empty text yields only the end-of-document token, and a long
    text spans multiple sequences.
    """
    if not output_dir:
        return build_packing_manifest(docs)
    manifest = save(build_packing_manifest(docs, with_ids=True), "placed-pieces").rows
    assemble_sequences(manifest, SEQUENCE_LENGTH).write.parquet(
        f"{output_dir}/sequences.parquet"
    )
    return manifest.drop("ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    tokens: int | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each to Parquet, and return the manifest.

    ``tokens`` is the mixture's token budget. ``output_dir`` must be a new directory. It receives the training
    ``sequences``, the ``documents`` they were built from, the per-domain ``mixture`` report and, last, the
    ``manifest``. Without ``output_dir`` this is a dry run with no persistent output.
    """
    options = {
        "source_mixing": {"tokens": tokens, "output_dir": output_dir},
        "packing": {"output_dir": output_dir},
    }
    output_names = (
        {"source_mixing": "documents", "packing": "manifest"} if output_dir else {}
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = (
            f"{output_dir}/{output_names[name]}.parquet"
            if name in output_names
            else new_scratch_path(spark, name)
        )
        result = stage(spark, docs, sf_dir, **options.get(name, {}))
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Clean, mix and pack a corpus.")
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="new folder for the sequences, their documents and their manifest",
    )
    parser.add_argument(
        "--tokens",
        type=int,
        help="size of the mixture; default: all but the domains' surplus",
    )
    args = parser.parse_args()
    run(build_session(), args.source, args.output, args.tokens)


def _to_documents(df: DataFrame) -> DataFrame:
    return df.select(DOCUMENT_COLUMNS).withColumn(
        "n_chars", F.length("text").cast("long")
    )


if __name__ == "__main__":
    main()
