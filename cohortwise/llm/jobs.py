"""Jobs that run the text operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr, length

from cohortwise.functions.sql import aggregate, is_in, project
from cohortwise.llm import chat, extraction, lines, pii, quality, sharding, simhash
from cohortwise.llm.bpe import ByteBpe
from cohortwise.llm.decontamination import find_contamination
from cohortwise.llm.toxicity import train_toxicity
from cohortwise.sources.tables import read_with_stored_schema
from cohortwise.workspace import checkpoint, resolve_output_dir

DEFAULT_NUM_SHARDS = 24
NUM_FOLDS = 5

_IS_HELD_OUT = f"coalesce(crc32(string(doc_id)) % {NUM_FOLDS} = 0, false)"

# DuckDB reference query for `benchmark_contamination`.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 13) AS size,
        unnest([array_to_string(words[i:i + 12], ' ')
            FOR i IN generate_series(1, greatest(len(words) - 12, 1))]) AS phrase
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts WHERE doc_id IS NOT NULL
), stretches AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS ahead
    FROM words
), phrases AS MATERIALIZED (
    SELECT doc_id, place, size, array_to_string(ahead[1:size], ' ') AS phrase
    FROM stretches, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + size)) AS hit
    FROM phrases JOIN windows USING (size, phrase)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_with_stored_schema(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def kd_tree_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_shards: int = DEFAULT_NUM_SHARDS,
) -> DataFrame:
    """Write the documents to shards of roughly equal byte size and return a manifest.

    ``law`` names the balancing metric. ``grown_shard`` is null because the tree does not guarantee
    stable shard assignments when a leaf is added.
    """
    sharded = sharding.assign_shards(
        read_with_stored_schema(spark, data_dir, "documents"), num_shards
    )
    written = sharding.write_shards(
        sharded, f"{resolve_output_dir(spark, output_dir)}/shards"
    )
    return project(
        written,
        "doc_id",
        "size",
        text_crc32="crc32(coalesce(text, ''))",
        law="'bytes'",
        shard="shard",
        slot="slot",
        grown_shard="int(NULL)",
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, ads, comments and markup."""
    pages = read_with_stored_schema(spark, data_dir, "pages")
    model = extraction.train_extractor(checkpoint(extraction.label_by_markup(pages)))
    extracted = pages.select(
        "page_id", "url", extraction.main_text("html", model).alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning hashes of the token IDs and the decoded text."""
    round_trip = ByteBpe(spark, rank_file).encode_and_decode("text", packed=True)
    return project(
        read_with_stored_schema(spark, data_dir, "documents").select(
            "doc_id", round_trip.alias("coded")
        ),
        "doc_id",
        n_tokens="length(coded.ids) DIV 4",
        ids_sha256="sha2(coded.ids, 256)",
        decoded_sha256="sha2(coded.decoded, 256)",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the PII spans in each document and list them as ``kind:start:end``."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base_spans = f"filter(found, s -> {is_in('s.kind', pii.BASE_KINDS)})"
    docs = read_with_stored_schema(spark, data_dir, "documents")
    return project(
        docs.select("doc_id", pii.find_pii_spans("text").alias("found")),
        "doc_id",
        **{
            f"n_{k}": f"bigint(size(filter(found, s -> s.kind = '{k}')))"
            for k in pii.BASE_KINDS
        },
        base_sha256=f"sha2({format_spans(base_spans)}, 256)",
        spans=format_spans("found"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from a benchmark item."""
    docs, benchmark = (
        read_with_stored_schema(spark, data_dir, name)
        for name in ("documents", "benchmark")
    )
    return project(
        find_contamination(docs, benchmark),
        "doc_id",
        "n_words",
        "n_hit",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using a model trained without the ``held_out`` labels."""
    docs, labels = (
        read_with_stored_schema(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    model = train_toxicity(docs, labels.filter(f"NOT {_IS_HELD_OUT}"))
    return project(
        docs.select("doc_id", model.score("text").alias("score")),
        "doc_id",
        held_out=_IS_HELD_OUT,
        score="score",
        predicted="int(score >= 0.5)",
    )


def line_template_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return lines.drop_recurring_lines(
        read_with_stored_schema(spark, data_dir, "documents")
    )


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's quality metrics against the thresholds for its language and source."""
    assessed = quality.assess_quality(
        read_with_stored_schema(spark, data_dir, "documents")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with a loss mask over the assistant's messages."""
    return chat.format_conversations(
        read_with_stored_schema(spark, data_dir, "conversations")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, returning hashes for verifying the round trip.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers the text selected by the loss mask. Hashing needs the whole input in one row, so unlike
    formatting, this reassembles the chunks of long conversations.
    """
    chunks = project(
        chat.parse_conversations(chat.format_conversations(turns)),
        "conv_id",
        "piece",
        n_turns="bigint(size(turns))",
        transcript=r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')",
        loss_text="loss_text",
        formatted_chars="bigint(length(formatted))",
    )
    reassembled = aggregate(
        chunks.filter("piece IS NOT NULL"),
        ["conv_id"],
        n_turns="sum(n_turns)",
        formatted_chars="sum(formatted_chars)",
        **{
            name: f"array_join(sort_array(collect_list(struct(piece, {name}))).{name}, '')"
            for name in ("transcript", "loss_text")
        },
    )
    return project(
        chunks.filter("piece IS NULL").drop("piece").unionByName(reassembled),
        "conv_id",
        "n_turns",
        turns_sha256="sha2(transcript, 256)",
        loss_chars="bigint(length(loss_text))",
        loss_sha256="sha2(loss_text, 256)",
        formatted_chars="formatted_chars",
    )
