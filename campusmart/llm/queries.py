"""Queries that run the corpus operators with production settings on full tables from a source folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmart.functions.text import map_labels
from campusmart.llm.best_fit import SequenceCapacity, pack_best_fit
from campusmart.llm.centroids import KMeansConfig, cluster_vectors
from campusmart.llm.embeddings import CosineSearchConfig, find_embedding_near_duplicates
from campusmart.llm.line_chunks import remove_repeated_chunks
from campusmart.llm.mixing import MixtureLevel, MixtureConfig, mix_sources
from campusmart.llm.near_duplicates import assign_near_duplicate_classes
from campusmart.llm.packing import tokenize_and_split, place_pieces
from campusmart.llm.quality import TEXT_METRICS, apply_quality_rules
from campusmart.llm.search import rank_documents
from campusmart.llm.sharding import shuffle_into_shards
from campusmart.llm.substrings import remove_repeated_passages
from campusmart.llm.token_trees import apply_edits, build_token_trees
from campusmart.llm.tokenizing import get_tokenizer_path, with_token_counts
from campusmart.llm.warc import read_archives, resolve_revisits, write_archives
from campusmart.sources.scratch import save, new_scratch_path
from campusmart.sources.stored import StoredTable

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
SHARDS = 16
SEED = 42

# Curated sources by domain. Unlisted sources default to the "web" domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "science": ("src5", "src6", "src7"),
    "forums": ("src8", "src9", "src10", "src11", "src12"),
}
MIXTURE = MixtureConfig(
    levels=(
        MixtureLevel("domain", {"web": 40, "books": 25, "science": 20, "forums": 15}),
        MixtureLevel("lang", {"en": 55, "de": 15, "es": 15, "fr": 15}, default=5),
        MixtureLevel("source"),
    ),
    corpus_share=1.0,
    max_epochs=2,
    seed=SEED,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a source folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of 20+ words; return word counts and the SHA-256 of the space-joined remaining words."""
    deduped_df = remove_repeated_passages(
        read_table(spark, folder, "documents"), min_words=20
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC and read them back, returning each page's payload size, SHA-1 and revisit target."""
    archives = write_archives(
        read_table(spark, folder, "pages"),
        new_scratch_path(spark, "archives"),
        datetime.now(UTC),
    )
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records_df = read_archives(archives).withColumns(payload_cols)
    metadata_df = save(
        records_df.select(
            "page_id", "record_id", "record_type", "refers_to_record", *payload_cols
        ),
        "records",
    ).rows
    return resolve_revisits(metadata_df, ["page_id", *payload_cols]).select(
        "page_id",
        *(F.coalesce(name, f"original.{name}").alias(name) for name in payload_cols),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    return build_packing_manifest(read_table(spark, folder, "documents"))


def build_packing_manifest(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Pack documents into sequences of ``SEQUENCE_LENGTH`` and list each piece with a CRC-32 of its token ids."""
    pieces_df = tokenize_and_split(
        docs, get_tokenizer_path(), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    manifest_df = pieces_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
    return place_pieces(
        manifest_df if with_ids else manifest_df.drop("ids"), SEQUENCE_LENGTH
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a mixture the size of the corpus, with one row per document for each epoch that includes it."""
    return mix_sources(
        prepare_mixing_input(
            read_table(spark, folder, "documents"), "doc_id", "lang", "source"
        ),
        MIXTURE,
    )


def prepare_mixing_input(docs: DataFrame, *kept: str) -> DataFrame:
    """Materialise the ``kept`` columns with ``n_tokens`` and each source's ``domain`` from ``DOMAIN_SOURCES``."""
    source_to_domain = {
        source: domain
        for domain, sources in DOMAIN_SOURCES.items()
        for source in sources
    }
    domain = F.coalesce(map_labels("source", source_to_domain), F.lit("web")).alias(
        "domain"
    )
    return save(
        with_token_counts(docs, get_tokenizer_path()).select(*kept, "n_tokens", domain),
        "counted-documents",
    ).rows


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence, and return the cleaned text and removed chunks.

    Only exact whole-chunk matches are removed. Single lines, most short repeats and the edges of longer ones remain.
    """
    deduped_df = remove_repeated_chunks(read_table(spark, folder, "documents"))
    return deduped_df.select("doc_id", "text", "n_removed_lines", "removed_chunks")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, counts of per-source boilerplate removed, and ``kept`` flag."""
    quality_df = apply_quality_rules(
        read_table(spark, folder, "documents"), host="source"
    )
    return quality_df.select(
        "doc_id",
        *TEXT_METRICS,
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "depleted",
    )


def feistel_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum after a seeded shuffle into shards of equal row count."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metric_cols = (F.length(text_bytes).cast("long") + 1).alias("size"), F.crc32(
        text_bytes
    ).alias("text_crc32")
    return shuffle_into_shards(
        read_table(spark, folder, "documents").select("doc_id", *metric_cols),
        SHARDS,
        SEED,
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Link same-label vectors at a cosine threshold of 0.98; return link count, component and representative flag."""
    components_df = find_embedding_near_duplicates(
        read_table(spark, folder, "embeddings"),
        CosineSearchConfig(threshold=0.98, seed=SEED),
    )
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def token_counts_after_edits(
    docs: DataFrame, edits: DataFrame, tree_folder: str | None = None
) -> DataFrame:
    """Return each document's token count before (``n_tokens``) and after the edits, and the characters re-encoded.

    If ``tree_folder`` is set, the edited trees are persisted there and later calls edit them instead of ``docs``.
    """
    tokenizer_path = get_tokenizer_path()
    edited_df = apply_edits(
        build_token_trees(docs, tokenizer_path), edits, tokenizer_path
    )
    if tree_folder is not None:
        tree_table = StoredTable(docs.sparkSession, tree_folder, edited_df.schema)
        tree_table.full_refresh(
            apply_edits(tree_table.read(), edits, tokenizer_path)
            if tree_table.versions()
            else edited_df
        )
        edited_df = tree_table.read()
    n_tokens_before = (F.col("n_tokens") - F.col("token_change")).alias("n_tokens")
    return edited_df.select(
        "doc_id",
        n_tokens_before,
        F.col("n_tokens").alias("n_tokens_edited"),
        "n_encoded_chars",
    )


def order_minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class, identified by its minimum id, and its ``kept`` flag."""
    return assign_near_duplicate_classes(read_table(spark, folder, "documents")).select(
        "doc_id", "class_id", "kept"
    )


def centroid_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Run k-means (8 clusters, 10 iterations) and return each vector's assignment, inertias and centroid digest."""
    vectors_df = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    clustering = cluster_vectors(
        vectors_df, KMeansConfig(clusters=8, dimensions=64, rounds=10, seed=3)
    )
    clusters_df = clustering.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        clustering.clusters.agg(F.sum("inertia")).scalar().alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    enriched_df = clustering.assigned.join(F.broadcast(clusters_df), "cluster")
    return enriched_df.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by integer BM25 score."""
    return rank_documents(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"),
        k=50,
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Best-fit pack documents, splitting only oversized ones; return each piece's position and token id checksum."""
    docs = read_table(spark, folder, "documents")
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    pieces_df = tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_LENGTH, end_id=0, rest_first=True
    )
    piece_index = F.ceil(F.col("start") / SEQUENCE_LENGTH).cast("int")
    manifest_df = pieces_df.select(
        "doc_id",
        piece_index.alias("piece"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
    )
    return pack_best_fit(
        manifest_df,
        SequenceCapacity(
            tokens=SEQUENCE_LENGTH, documents=256, attention=SEQUENCE_LENGTH**2
        ),
    )
