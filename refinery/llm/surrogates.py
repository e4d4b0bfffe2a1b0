"""Pseudonymise PII with realistic surrogates that keep the text readable and useful for training.

A surrogate is derived from only a secret key and the entity, so mentions are replaced consistently
across documents without a shared lookup table. Spark then checks the corpus's distinct entities
for collisions. Only the few that need a retry are joined back to their documents.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, lit, struct, xxhash64

from refinery.llm import arrays
from refinery.llm.documents import join_annotations, unpack_doc
from refinery.llm.entities import find_mentions, generate_surrogate, match_format
from refinery.operators.lookup import matching
from refinery.sources.scratch import stage, stage_with_cleanup


def replace_personal_data(docs: DataFrame, secret: bytes) -> DataFrame:
    """Replace PII in `text` with surrogates and add `n_replaced`, the number of mentions.

    Covers names, e-mail and IP addresses, phone, card, bank account and social security numbers,
    and secrets that contain a digit and are assigned to a sensitive name or have a known issuer's
    prefix. Surrogates preserve the entity's type, script and format, and a name's gender.
    Distinct entities get distinct surrogates that match no real value in the corpus, except that
    listed given names are permuted. If a format's values are exhausted, the surrogate gets longer.

    Null text stays null. Ids are not used, so every row is rewritten, including duplicates. Other
    columns pass through, but `n_replaced` is overwritten. Empty input produces empty output.
    Entities are stored in the shared scratch directory only during the collision check.
    """
    join_key = xxhash64("text")

    def find_retries() -> DataFrame:
        mentions = stage(
            _entities_by_text(docs.select(join_key.alias("key"), "text"))
        ).rows
        entities = (
            mentions.select("entity")
            .filter(col("entity.kind") != "given_name")
            .distinct()
        )
        retried = (
            assign_surrogates(entities, secret)
            .filter(col("attempt") > 0)
            .drop("surrogate")
        )
        retries = collect_set(struct("entity.*", "attempt")).alias("retries")
        return matching(mentions, retried, "entity").groupBy("key").agg(retries)

    df = join_annotations(
        docs, stage_with_cleanup(docs.sparkSession, find_retries), join_key
    )
    df = df.withColumn(
        "new", _apply_surrogates(col("doc.text"), col("retries"), secret)
    )
    return unpack_doc(df, text=col("new.text"), n_replaced=col("new.count"))


def assign_surrogates(entities: DataFrame, secret: bytes) -> DataFrame:
    """Return a unique `surrogate` and its `attempt` for each distinct `entity` (kind, value).

    A candidate is rejected if it collides with a real value, an assigned surrogate or the candidate
    of an entity that sorts earlier. Rejected entities, a small fraction of each pass, are retried.
    """

    @arrow_udf("string")
    def generate_candidates(batch: pa.Array, attempts: pa.Array) -> pa.Array:
        pairs = zip(batch.to_pylist(), attempts.to_pylist())
        return pa.array(
            [generate_surrogate(secret, **entity, attempt=n) for entity, n in pairs],
            pa.string(),
        )

    pending = stage(entities).rows
    reserved = pending.select(col("entity.value").alias("surrogate"))
    assignments = []
    for attempt in count():
        candidates = pending.withColumn(
            "surrogate", generate_candidates("entity", lit(attempt))
        )
        unused = candidates.join(reserved, "surrogate", "left_anti").groupBy(
            "surrogate"
        )
        assigned = stage(
            unused.agg(F.min("entity").alias("entity"), lit(attempt).alias("attempt"))
        ).rows
        assignments.append(assigned)
        pending = stage(pending.join(assigned, "entity", "left_anti")).rows
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)
        reserved = reserved.union(assigned.select("surrogate"))


def _entities_by_text(texts: DataFrame) -> DataFrame:
    def detect_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            rows = zip(
                batch["key"].to_pylist(), batch["text"].fill_null("").to_pylist()
            )
            entities = {
                (key, m.kind, m.value)
                for key, text in rows
                for m in find_mentions(text)
            }
            if entities:
                yield pa.record_batch(
                    list(map(list, zip(*entities))), ["key", "kind", "value"]
                )

    entities_df = texts.mapInArrow(
        detect_entities, "key long, kind string, value string"
    )
    return entities_df.select("key", struct("kind", "value").alias("entity"))


def _apply_surrogates(text: Column, retries: Column, secret: bytes) -> Column:
    result_type = pa.struct([("text", pa.string()), ("count", pa.int64())])

    def rewrite(text: str | None, retried: list[dict] | None) -> tuple[str | None, int]:
        if not text or not (mentions := find_mentions(text)):
            return text, 0
        attempts = {
            (entry["kind"], entry["value"]): entry["attempt"] for entry in retried or []
        }
        parts, cursor = [], 0
        for start, end, *entity in mentions:
            surrogate = generate_surrogate(
                secret, *entity, attempts.get(tuple(entity), 0)
            )
            parts += text[cursor:start], match_format(
                text[start:end], entity[0], surrogate
            )
            cursor = end
        return "".join([*parts, text[cursor:]]), len(mentions)

    @arrow_udf("text string, count long")
    def rewrite_batch(texts: pa.Array, retried: pa.Array) -> pa.Array:
        results = [pa.array([], result_type)]
        for batch in arrays.slices(
            [pa.record_batch([texts, retried], ["text", "retried"])]
        ):
            results.append(
                pa.array([rewrite(**row) for row in batch.to_pylist()], result_type)
            )
        return pa.concat_arrays(results)

    return rewrite_batch(text, retries)
