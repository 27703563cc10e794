"""Pseudonymize PII with keyed surrogates, keeping texts natural and preserving referential integrity.

Across the corpus, all mentions of an entity map to one surrogate, and distinct entities map to distinct surrogates.
Collisions are resolved explicitly: if several entities generate the same surrogate, one keeps it and the rest retry. An
entity also retries if its surrogate matches a real value in the corpus. Only given names, which identify nobody on
their own, may be replaced with other given names from the corpus.

Texts without PII are never shuffled or materialized. Detection runs on them again when the result is read.

Null and empty texts are preserved. Every row gets a result regardless of its id, and duplicate rows get identical
results. Invalid UTF-8 becomes U+FFFD in rewritten texts. Texts are scanned in full regardless of length, other columns
are unchanged, and empty input produces empty output.
"""

from functools import partial
from itertools import count

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from deedflow.llm import documents, pii_surrogates
from deedflow.llm.batches import make_row_udf
from deedflow.llm.person_names import NAME_KINDS
from deedflow.llm.pii_detection import Mention, find_mentions
from deedflow.scaling.joins import lookup, salted_lookup
from deedflow.sources.scratch import materialize, materialize_and_count
from deedflow.tables import union_all

_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, value: string>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "value": pa.string(),
        }
    )
)
_DRAWS_PER_RETRY = 8

# Maximum gazetteer size, since every Python worker holds a copy in memory.
MAX_GAZETTEER_NAMES = 1_000_000


def pseudonymize_texts(
    docs: DataFrame, key: bytes, gazetteer: DataFrame | None = None
) -> DataFrame:
    """Return ``(row, new_text, entities)`` for each row. ``entities`` holds the span, kind and value of each surrogate
    in the new text, with zero-based code point offsets. The result is deterministic for a given key and corpus. Keep
    the key secret.

    An optional ``gazetteer`` of ``(name, kind)`` rows adds known single-word names, with kinds from ``NAME_KINDS``.
    """
    packed = docs.select(struct("*").alias("row"))
    gazetteer_bc = docs.sparkSession.sparkContext.broadcast(
        {} if gazetteer is None else _collect_gazetteer(gazetteer)
    )
    mentions_col = make_row_udf(
        partial(_detect_mentions, gazetteer=gazetteer_bc),
        _SPANS_SCHEMA,
        _SPANS_ARROW_TYPE,
    )(documents.utf8("row.text"))
    scanned = packed.withColumn("entities", mentions_col)
    pii_docs = materialize(
        scanned.where(size("entities") > 0).withColumn(
            "serial", monotonically_increasing_id()
        )
    )

    mentions = pii_docs.select("serial", inline("entities")).withColumn(
        "entity", concat_ws(":", "kind", "value")
    )
    surrogates = assign_surrogates(mentions.select("kind", "value"), key)
    surrogates = surrogates.select(
        concat_ws(":", "kind", "value").alias("entity"), "surrogate"
    )
    edit = struct("start", "end", "kind", "value", "surrogate")
    edits = salted_lookup(mentions, surrogates, "entity", row_id="serial").groupBy(
        "serial"
    )
    edits = edits.agg(sort_array(collect_list(edit)).alias("edits"))

    result_type = pa.struct({"new_text": pa.string(), "entities": _SPANS_ARROW_TYPE})
    rewrite_udf = make_row_udf(
        _apply_edits,
        f"struct<new_text: string, entities: {_SPANS_SCHEMA}>",
        result_type,
    )
    rewritten = pii_docs.join(edits.hint("shuffle_hash"), "serial").select(
        "row", rewrite_udf(documents.utf8("row.text"), "edits").alias("result")
    )
    clean_docs = scanned.where(size("entities") == 0).select(
        "row", col("row.text").cast("string"), "entities"
    )
    return rewritten.select("row", "result.*").union(clean_docs)


def replace_personal_data(
    docs: DataFrame, key: bytes, gazetteer: DataFrame | None = None
) -> DataFrame:
    """Replace PII in the texts of ``docs`` with surrogates, preserving all rows and columns."""
    return documents.unpack_rows(
        pseudonymize_texts(docs, key, gazetteer), col("new_text")
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Return ``(kind, value, surrogate)`` for each distinct entity. Surrogates are unique within a kind."""
    entities, n_pending = materialize_and_count(entities.distinct())
    namespace = when(col("kind").endswith("name"), "name").otherwise(col("kind"))
    collision_key = concat_ws(":", namespace, "surrogate").alias("claim")
    reserved = (
        entities.where(~col("kind").endswith("_name"))
        .withColumnRenamed("value", "surrogate")
        .select(collision_key)
    )
    surrogate_udf = make_row_udf(
        partial(pii_surrogates.invent, key), "string", pa.string()
    )

    assignments = []
    for retry in count():
        attempts = sequence(
            lit(max(0, (retry - 1) * _DRAWS_PER_RETRY + 1)),
            lit(retry * _DRAWS_PER_RETRY),
        )
        candidates = entities.select(
            "kind", "value", explode(attempts).alias("attempt")
        )
        candidates = candidates.withColumn(
            "surrogate", surrogate_udf("kind", "value", "attempt")
        ).where("surrogate <> value")
        candidates = candidates.select(
            collision_key, struct("attempt", "kind", "value", "surrogate").alias("draw")
        )
        available = lookup(candidates, reserved, "claim", "left_anti")
        accepted = (
            available.groupBy("claim").agg(F.min("draw").alias("draw")).select("draw.*")
        )
        accepted = accepted.groupBy("kind", "value").agg(
            min_by("surrogate", "attempt").alias("surrogate")
        )
        accepted, n_accepted = materialize_and_count(accepted)
        assignments.append(accepted)
        if not (n_pending := n_pending - n_accepted):
            return union_all(*assignments)
        entities = materialize(entities.join(accepted, ["kind", "value"], "left_anti"))
        reserved = reserved.union(accepted.select(collision_key))


def _collect_gazetteer(gazetteer: DataFrame) -> dict[str, str]:
    """Collect a name-to-kind mapping, ignoring rows with nulls. A name with several kinds gets the one that sorts last."""
    rows = (
        gazetteer.select("name", "kind")
        .dropna()
        .distinct()
        .take(MAX_GAZETTEER_NAMES + 1)
    )
    if len(rows) > MAX_GAZETTEER_NAMES or any(
        kind not in NAME_KINDS for _, kind in rows
    ):
        raise ValueError(
            f"a gazetteer has at most {MAX_GAZETTEER_NAMES} names, whose kinds are among {NAME_KINDS}"
        )
    return dict(sorted((name.lower(), kind) for name, kind in rows))


def _detect_mentions(text: bytes, gazetteer: Broadcast) -> list[Mention]:
    return find_mentions(text.decode(errors="replace"), gazetteer.value)


def _apply_edits(original: bytes, edits: list[dict]) -> tuple[str, list[Mention]]:
    text = original.decode(errors="replace")
    parts = []
    entities = []
    position = 0
    offset_shift = 0
    for start, end, kind, value, surrogate in (edit.values() for edit in edits):
        if kind in NAME_KINDS:
            surrogate = pii_surrogates.match_declension(
                text[start:end], value, surrogate
            )
        replacement = pii_surrogates.match_format(text[start:end], kind, surrogate)
        parts += text[position:start], replacement
        entities.append(
            Mention(
                start + offset_shift,
                start + offset_shift + len(replacement),
                kind,
                replacement,
            )
        )
        position = end
        offset_shift = offset_shift + len(replacement) - (end - start)
    return "".join(parts) + text[position:], entities
