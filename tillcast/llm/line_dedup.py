"""Remove boilerplate by deduplicating long lines across documents. Runs entirely in the JVM."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.documents import (
    WHITE_SPACE,
    digest,
    document_key,
    evaluate_once,
    rewrite,
    text_or_empty,
)
from tillcast.operators.hot_keys import lookup_join
from tillcast.sources.scratch import held, materialize


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Deduplicate lines in ``text``, and add ``n_lines`` (the original count) and ``n_dropped``.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
    A-Z. A normalised line of at least ``min_chars`` code points that appears in at least
    ``min_documents`` documents is removed from all but the document with the largest id, which
    keeps every occurrence.

    Null or empty text counts as one empty line and is returned as an empty string. Rows sharing an
    id count as one document, but each is returned with its own text. Rows with a null id do not
    count towards ``min_documents`` but still have duplicate lines removed. Runtime is linear in
    text length. Other columns pass through unless they share a name with an output column. Empty
    input yields empty output.
    """
    return rewrite(
        docs, _positions_to_drop(docs, min_chars, min_documents), _reassemble_text
    )


def without_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Deduplicate lines like :func:`drop_repeated_lines`, but update only the ``text`` column."""
    edits = _positions_to_drop(docs, min_chars, min_documents)
    return rewrite(
        docs, edits, lambda edit: F.struct(_reassemble_text(edit)["text"].alias("text"))
    )


def _positions_to_drop(
    docs: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    with held(_extract_candidate_lines(docs, min_chars)) as lines:
        line_stats = lines.groupBy("line").agg(
            F.count_distinct("doc.doc_id").alias("documents"),
            F.max("doc.doc_id").alias("keeper"),
        )
        with held(
            line_stats.filter(F.col("documents") >= min_documents)
        ) as duplicate_lines:
            return materialize(
                lookup_join(lines, duplicate_lines, ["line"], "inner")
                .filter("NOT doc.doc_id <=> keeper")
                .groupBy("doc")
                .agg(F.collect_set("position").alias("edit"))
            )


def _extract_candidate_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the document key, position and digest of each line long enough to deduplicate."""
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    return (
        docs.select(document_key().alias("doc"), "text")
        .select("doc", F.posexplode(_split_lines()).alias("position", "line"))
        .filter(F.length(trimmed) >= min_chars)
        .withColumn("line", trimmed)
        .withColumn("line", digest(_ascii_lower(F.col("line"))))
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _ascii_lower(text: Column) -> Column:
    # lower() is several times faster than translate(), but also lowercases non-ASCII letters.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _reassemble_text(dropped: Column) -> Column:
    def build_result(lines: Column) -> Column:
        positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        deduped_text = F.array_join(
            F.transform(positions, lambda position: lines[position]), "\n"
        )
        return F.struct(
            F.when(dropped.isNull(), text_or_empty())
            .otherwise(deduped_text)
            .alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            F.coalesce(F.array_size(dropped), F.lit(0)).cast("long").alias("n_dropped"),
        )

    return evaluate_once(_split_lines(), build_result)
